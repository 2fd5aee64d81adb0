"""Read file streams and run streaming queries until all available data is processed.

These streams have no watermark. Matches can arrive months late and must still be counted, so
state is never evicted; it is stored on disk in RocksDB instead of on the executor heap.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchlake.operators.joins import key_filter
from matchlake.session import is_local, session_settings
from matchlake.sources.filesystem import FileSystem
from matchlake.sources.partitioned import PartitionedTable, write_partitioned
from matchlake.sources.schemas import Columns, to_ddl
from matchlake.sources.tables import read_parquet

BatchHandler = Callable[[DataFrame, int], None]

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default the file source skips files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    columns: Columns,
    max_batch_bytes: int = 256 * 2**30,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``, splitting any backlog into batches."""
    return (
        spark.readStream.schema(to_ddl(columns))
        .option("recursiveFileLookup", True)
        .option("maxFileAge", _MAX_FILE_AGE)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(input_dir)
    )


def process_available_batches(
    stream_df: DataFrame, checkpoint: str, handler: BatchHandler, mode: str = "append"
) -> None:
    """Process all data that has arrived since the last run in micro-batches, then return.

    On restart, an unfinished batch is retried with the same batch id, so ``handler`` must be
    idempotent.
    """
    (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def process_available_updates(
    stream_df: DataFrame, checkpoint: str, handler: BatchHandler
) -> None:
    """Run ``process_available_batches`` on a stateful stream, emitting only new or changed rows.

    Each batch is staged to Parquet first. This updates the state exactly once however often
    ``handler`` reads the batch, and restores adaptive query execution, which is disabled for
    stateful batches.
    """
    spark = stream_df.sparkSession

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with FileSystem(spark, checkpoint).work_folder(
            checkpoint, "batch"
        ) as staging_dir:
            batch_df.write.parquet(f"{staging_dir}/rows")
            handler(
                read_parquet(spark, f"{staging_dir}/rows", dict(batch_df.dtypes)),
                batch_id,
            )

    settings = dict(_ROCKSDB_STATE_CONF)
    if is_local(spark):
        # Each shuffle partition has its own state store; local mode needs only one per core.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with session_settings(spark, settings):
        process_available_batches(
            stream_df, checkpoint, stage_and_process, mode="update"
        )


class IdempotentAppendTable:
    """A streaming sink that appends exactly once by writing each batch to its own partitions."""

    def __init__(
        self, spark: SparkSession, path: str, columns: Columns, *partition_by: str
    ):
        self._table = PartitionedTable(
            spark, path, {**columns, "batch_id": "bigint"}, "batch_id"
        )
        self._partition_by = (*partition_by, "batch_id")

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only ``batch_ids`` if the table has no other partition columns."""
        return self._table.read(batch_ids).drop("batch_id")

    def batch_ids(self) -> list[int]:
        """List the batches that appended rows. The table must have no other partition columns."""
        fs = FileSystem(self._table.spark, self._table.path)
        return [
            int(name.partition("=")[2])
            for name in fs.names(self._table.path, "batch_id=*")
        ]

    def touched_by(self, batch_id: int, key: str) -> DataFrame:
        """Return the rows from all batches whose ``key`` appears in the given batch.

        File statistics are used to skip files outside the batch's key range.
        """
        keys_df = self.read([batch_id]).select(key).distinct()
        return key_filter(keys_df)(self.read()).join(keys_df, key, "left_semi")

    def before(self, batch_id: int) -> DataFrame:
        """Return rows from earlier batches, excluding output from failed attempts at this one."""
        return self._table.read().filter(col("batch_id") < batch_id).drop("batch_id")

    def append(self, df: DataFrame, batch_id: int) -> None:
        write_partitioned(
            df.withColumn("batch_id", lit(batch_id)).select(*self._table.columns),
            self._table.path,
            *self._partition_by,
            mode="overwrite",
            only_present_partitions=True,
        )
