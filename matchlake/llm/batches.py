"""Helpers for converting columns between Spark, Arrow and NumPy in bounded-size batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from matchlake.session import is_local

Batches = Iterable[pa.RecordBatch]

# NumPy needs several temporaries per byte of text; at this size they fit in the CPU cache.
SLICE_BYTES = 1 << 19


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package importable on local workers."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package to the worker ``PYTHONPATH`` in local mode. Clusters use ``--py-files``."""
    if is_local(spark):
        environment = spark.sparkContext.environment
        paths = environment.get("PYTHONPATH", "").split(os.pathsep)
        paths.append(str(Path(__file__).resolve().parents[2]))
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys(paths)))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def encode_utf8(text: Column) -> Column:
    """Encode text as a binary column named ``utf8``, replacing null with empty bytes."""
    return coalesce(text.cast("binary"), lit(b"")).alias("utf8")


def split_text_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of ``utf8``. An oversized row gets its own batch."""
    for batch in batches:
        _, offsets = flatten_binary_array(batch["utf8"])
        start = 0
        while start < batch.num_rows:
            end_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            )
            end = max(int(end_within_limit), start + 1)
            yield batch.slice(start, end - start)
            start = end


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer ``key`` so that no key spans two output tables.

    The caller must ensure that all rows for any single key fit in memory.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def iter_groups(batches: Batches, key: str) -> Iterator[tuple[int, pa.Table]]:
    """Yield each key with its rows in input order. Same requirements as ``rebatch_by_key``."""
    for table in rebatch_by_key(batches, key):
        keys = table[key].to_numpy()
        for start, end in pairwise([*np.flatnonzero(run_start_mask(keys)), len(keys)]):
            yield int(keys[start]), table.slice(start, end - start)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes and the offsets delimiting its values."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, dtype, len(values) + 1, values.offset * dtype().itemsize
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_binary_array``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent offsets into ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``numpy.unique`` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]
