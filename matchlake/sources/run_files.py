"""Write raw documents in the layout that ingestion produces: small files, separate for each run."""

from collections.abc import Iterator
from itertools import count, groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from matchlake.functions.ratios import integer_divide
from matchlake.functions.times import utc_date
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.ordering import SlicedGroups
from matchlake.sources import schemas
from matchlake.sources.filesystem import FileSystem
from matchlake.sources.partitioned import NULL_PARTITION
from matchlake.sources.scratch import materialized

DOCUMENTS_PER_FILE = 10_000
_APPEND = ("ingest_date", "run_id")


def write_run_files(documents: DataFrame, output_dir: str) -> None:
    """Write one file per run, partitioned by ingest date. Large runs span multiple files.

    On a mounted filesystem, Hadoop may fork a process for each file it creates, which takes far
    longer than writing a few documents. In that case, tasks write their files with PyArrow.
    """
    dated_df = documents.select(
        *schemas.BRONZE_MATCHES, utc_date("ingested_at").alias("ingest_date")
    )
    scheme, _, path = (
        FileSystem(documents.sparkSession, output_dir)
        .qualify(output_dir)
        .partition(":")
    )
    if scheme == "file":
        _write_mounted(dated_df, path)
    else:
        _write_remote(dated_df, output_dir)


def _write_mounted(documents: DataFrame, output_dir: str) -> None:
    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = LocalFileSystem()
        task_context = TaskContext.get()
        file_counter = count()
        for batch in batches:
            remaining_rows = pa.table(batch).drop_columns("ingest_date")
            for (ingest_date, _), run_group in groupby(
                zip(*(batch[name].to_pylist() for name in _APPEND))
            ):
                num_rows = len(list(run_group))
                partition_dir = (
                    f"{output_dir}/ingest_date={ingest_date or NULL_PARTITION}"
                )
                # Retries are idempotent: file names are deterministic and replacement is atomic.
                name = f"part-{task_context.partitionId()}-{next(file_counter)}.parquet"
                temp_path = f"{partition_dir}/.attempt-{task_context.taskAttemptId()}"
                fs.create_dir(partition_dir)
                pq.write_table(
                    remaining_rows[:num_rows],
                    temp_path,
                    filesystem=fs,
                    write_statistics=False,
                )
                fs.move(temp_path, f"{partition_dir}/{name}")
                remaining_rows = remaining_rows[num_rows:]
            yield pa.record_batch({"documents": [batch.num_rows]})

    sorted_df = documents.hint("rebalance", *_APPEND).sortWithinPartitions(
        *_APPEND, "match_key"
    )
    sorted_df.mapInArrow(write_batches, "documents bigint").agg(
        F.sum("documents")
    ).collect()


def _write_remote(documents: DataFrame, output_dir: str) -> None:
    """Write each date's runs from separate tasks, since a task writes one file per date."""
    num_files = (integer_divide(col("count") - 1, DOCUMENTS_PER_FILE) + 1).alias(
        "files"
    )
    runs = documents.groupBy(*_APPEND).count().select(*_APPEND, num_files)
    runs = SlicedGroups.of(runs, ["ingest_date"], ["run_id"]).running_total(
        "end", col("files")
    )
    with materialized(runs.rows, "runs") as run_offsets:
        (num_partitions,) = run_offsets.agg(F.max("end")).first()
        partition_id = col("end") - 1 - pmod(xxhash64("match_key"), "files")
        (
            skew_safe_join(documents, run_offsets, _APPEND)
            .repartitionById(num_partitions or 1, partition_id.cast("int"))
            .select(*documents.columns)
            .write.parquet(output_dir, partitionBy="ingest_date")
        )
