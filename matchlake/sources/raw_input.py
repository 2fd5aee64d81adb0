"""Read raw documents from a table or JSON files as ``(source_key, payload)`` rows.

``source_key`` identifies a stored document. When copies of a match conflict, the lowest key takes
precedence.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    format_string,
    lit,
    ltrim,
    pmod,
    sha2,
    substring_index,
)

from matchlake.errors import NoDataError
from matchlake.sources import schemas
from matchlake.sources.filesystem import FileSystem
from matchlake.sources.raw_store import AppendOnlyTable
from matchlake.sources.tables import read_parquet

BYTE_ORDER_MARK = "\ufeff"
# Compression codec by file extension.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}


def select_keyed_payloads(raw_df: DataFrame) -> DataFrame:
    """Select the key and payload from either raw table. Run copies are keyed by object name."""
    key_columns = [
        name for name in ("object_name", "match_key") if name in raw_df.columns
    ]
    return raw_df.select(coalesce(*key_columns).alias("source_key"), "payload")


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read ``path``, which may be a glob, into one row per non-blank file.

    Compressed files are decompressed and byte-order marks stripped. A file that fails to
    decompress gets a null payload. The binary reader is used because the whole-text reader is
    several times slower per file, and either fails on a corrupt archive or silently drops it.
    """
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    suffix = substring_index("_metadata.file_name", ".", -1)
    contents_df = files_df.filter(~suffix.isin(*CODECS)).select("path", "content")
    compressed_df = files_df.filter(suffix.isin(*CODECS))
    if not compressed_df.select("path").isEmpty():
        contents_df = contents_df.union(
            compressed_df.select("path", _decompress(suffix, col("content")))
        )
    payload = ltrim(col("content").cast("string"), lit(BYTE_ORDER_MARK))
    documents = contents_df.select(
        col("path").alias("source_key"), payload.alias("payload")
    )
    return documents.filter(coalesce(col("payload").rlike(r"\S"), lit(True)))


def read_raw_input(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from a raw Parquet table or from a JSON file, directory or glob."""
    fs = FileSystem(spark, path)
    first_file = next(fs.data_files(path), None)
    if first_file is None:
        raise NoDataError(f"There are no raw documents at {path}.")
    if not first_file.endswith(".parquet"):
        return read_json_files(spark, path)
    if fs.exists(f"{path}/commit=1"):
        return select_keyed_payloads(
            AppendOnlyTable(spark, path, schemas.BRONZE_RUN_COPIES, []).read()
        )
    return select_keyed_payloads(read_parquet(spark, path, schemas.BRONZE_RUN_COPIES))


def write_json_files(raw_df: DataFrame, output_dir: str, num_subdirs: int = 16) -> int:
    """Export each payload, byte for byte, to its own file and return the file count."""
    subdir = pmod(F.hash("source_key"), lit(num_subdirs))
    relative_path = format_string("%d/%s.json", subdir, sha2("source_key", 256))
    return write_files(
        raw_df.select(relative_path.alias("name"), "payload"), output_dir
    )


def write_files(files_df: DataFrame, output_dir: str) -> int:
    """Write each ``payload`` to the relative path in ``name``, compressing by file extension.

    Spark's text writer would append a newline, so tasks write the files directly with PyArrow.
    ``output_dir`` must therefore be on HDFS, an object store or a mount shared by all executors.
    Task retries are idempotent because they overwrite the same files.
    """
    fs = FileSystem(files_df.sparkSession, output_dir)
    uri = fs.qualify(output_dir).removeprefix("file:").replace("s3a://", "s3://", 1)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = ArrowFileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{root}/{name}" for name in batch["name"].to_pylist()]
            for parent in {path.rpartition("/")[0] for path in paths}:
                arrow_fs.create_dir(parent)
            for path, content in zip(paths, batch["payload"]):
                with arrow_fs.open_output_stream(path, compression="detect") as file:
                    file.write(content.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    contents_df = files_df.select("name", col("payload").cast("binary"))
    file_count = (
        contents_df.mapInArrow(write_batches, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )
    fs.touch(f"{output_dir}/_SUCCESS")
    return file_count


def _decompress(suffix: Column, content: Column) -> Column:
    def try_decompress(suffix: pa.Scalar, content: pa.Scalar) -> bytes | None:
        try:
            return pa.input_stream(content.as_buffer(), CODECS[suffix.as_py()]).read()
        except OSError:
            return None

    @arrow_udf("binary")
    def decompress_batch(suffixes: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array(map(try_decompress, suffixes, contents), pa.binary())

    # Mark the UDF non-deterministic so the blank-file filter does not decompress everything twice.
    return decompress_batch.asNondeterministic()(suffix, content)
