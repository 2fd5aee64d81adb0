"""Running totals over a stream with late and duplicate rows.

Spark's state store tracks the keys seen so far to deduplicate rows. The increments from new rows
are then merged into a stored table, exactly once per batch.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from matchlake.errors import JobError
from matchlake.operators.joins import union_by_name
from matchlake.sources.partitioned import PartitionedTable, collect_partition_values
from matchlake.sources.schemas import Columns
from matchlake.sources.scratch import materialized


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row to arrive for each ``key``, storing only the distinct keys in state.

    A stream cannot aggregate before its shuffle without state, so each task first drops identical
    rows in Arrow. This stops a heavily duplicated row from skewing the task that owns its key.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates(list(key))


class RunningTotals:
    """A partitioned table with one row per ``key``, tied to a single stream and its checkpoint.

    ``merge_fn`` aggregates each key's existing row and increments, grouped together, into the
    updated row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: Sequence[str],
        partition_col: str,
        merge_fn: Callable[[GroupedData], DataFrame],
    ):
        self._table = PartitionedTable(
            spark, path, {**columns, "batch_id": "bigint"}, partition_col
        )
        self._key = list(dict.fromkeys([*key, partition_col]))
        self._merge = merge_fn

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Merge increments into the table, rewriting only the affected partitions.

        Rows store the batch id, so a batch that was already applied is skipped.
        """
        with materialized(increments_df, "gains") as staged_df:
            affected_partitions = collect_partition_values(
                staged_df, self._table.partition
            )
            existing_df = self._table.read_for_update(affected_partitions)
            (last_batch_id,) = existing_df.agg(
                coalesce(F.max("batch_id"), lit(-1))
            ).first()
            if last_batch_id > batch_id:
                raise JobError(f"{self._table.path} was built from another checkpoint.")
            if affected_partitions and last_batch_id < batch_id:
                merged_df = self._merge(
                    union_by_name(existing_df, staged_df).groupBy(*self._key)
                )
                self._table.rewrite(
                    merged_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
                )
