"""Entry point for ``python -m matchlake`` and ``spark-submit``."""

import sys

from matchlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
