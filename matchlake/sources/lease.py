"""A file-based lease that prevents concurrent runs from rebuilding the same tables."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from matchlake.errors import AlreadyRunningError
from matchlake.sources.filesystem import FileSystem


@contextmanager
def exclusive_run(
    spark: SparkSession, root: str, lapse_seconds: float = 120
) -> Iterator[None]:
    """Hold the lease on ``root`` until the context exits, or raise if another run holds it.

    Each run writes its marker file before checking for others, so at least one of two concurrent
    runs detects the conflict. A heartbeat thread renews the marker while the lease is held. A
    marker left by a killed run expires after ``lapse_seconds`` and needs no cleanup.
    """
    fs = FileSystem(spark, root)
    with fs.work_folder(root, "lease") as lease_dir:
        marker = fs.qualify(f"{lease_dir}/alive")
        fs.touch(marker)
        renewal_times = fs.modified_at(root, "_lease-*/alive")
        now = renewal_times.pop(marker)
        if any(
            now - renewed_at < lapse_seconds for renewed_at in renewal_times.values()
        ):
            raise AlreadyRunningError(f"Another run is working on {root}.")

        released = threading.Event()

        def renew_lease() -> None:
            while not released.wait(lapse_seconds / 4):
                fs.touch(marker)

        heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            released.set()
            heartbeat_thread.join()
