"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from matchlake.errors import JobError
from matchlake.session import is_local
from matchlake.sources.filesystem import FileSystem
from matchlake.sources.tables import write_and_read

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise JobError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="matchlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/matchlake-{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table.

    Unlike a checkpoint, the result has accurate size statistics, so Spark broadcasts it in joins
    when it is small and avoids shuffling the other side.
    """
    return write_and_read(frame, make_scratch_path(frame.sparkSession, label))


@contextmanager
def materialized(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete it on exit, so streams do not accumulate scratch files."""
    shared_dir = get_shared_dir(frame.sparkSession)
    with FileSystem(frame.sparkSession, shared_dir).work_folder(
        shared_dir, label
    ) as scratch_dir:
        yield write_and_read(frame, f"{scratch_dir}/rows")


@contextmanager
def successive_tables(label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes each iteration's result, then deletes the previous one.

    The last table is deleted on exit, so persist the final result before leaving the block.
    """
    with ExitStack() as stack:

        def materialize_next(frame: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(materialized(frame, label))

        yield materialize_next
