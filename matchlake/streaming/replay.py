"""Replay a stored table into a stream's input directory to backfill or test a streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_seconds, when

from matchlake.sources.filesystem import FileSystem
from matchlake.streaming.runner import read_parquet_stream

NUM_REPLAY_BATCHES = 3


class Replay:
    """Split a table by arrival time into batches of roughly equal size, leaving rows unchanged."""

    def __init__(
        self,
        table: DataFrame,
        arrival_time_col: str,
        base_dir: str,
        num_batches: int = NUM_REPLAY_BATCHES,
    ):
        spark = table.sparkSession
        self._files = FileSystem(spark, base_dir)
        self._waiting = f"{base_dir}/waiting"
        self._inbox = f"{base_dir}/inbox"

        arrival_seconds = unix_seconds(arrival_time_col)
        probabilities = [i / num_batches for i in range(1, num_batches)]
        boundaries = table.select(arrival_seconds.alias("time")).approxQuantile(
            "time", probabilities, 0.01
        )
        batch_index = sum(
            (
                when(arrival_seconds > boundary, 1).otherwise(0)
                for boundary in boundaries
            ),
            lit(0),
        )
        table.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            self._waiting
        )
        partition_names = self._files.names(self._waiting, "delivery=*")
        self._pending = sorted(
            int(name.removeprefix("delivery=")) for name in partition_names
        )

        self._files.touch(f"{self._inbox}/_open")
        self.stream = read_parquet_stream(spark, self._inbox, dict(table.dtypes))

    def deliver(self) -> bool:
        """Move the next batch into the input directory. Return False if none remain."""
        if not self._pending:
            return False
        batch_index = self._pending.pop(0)
        return self._files.rename_if_free(
            f"{self._waiting}/delivery={batch_index}",
            f"{self._inbox}/delivery-{batch_index}",
        )
