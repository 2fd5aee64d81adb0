"""Helpers for injecting failures into a job and checking which files it wrote."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: object,
    name: str,
    after: bool = False,
    when: Callable[..., bool] = lambda *_: True,
) -> Iterator[None]:
    """Inject a failure before (or ``after``) ``owner.name`` runs and expect the block to raise."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def data_files(base_dir: Path) -> set[str]:
    """Return the data files under ``base_dir``. Spark never reuses names, so rewrites show up."""
    return {str(path.relative_to(base_dir)) for path in base_dir.rglob("part-*")}
