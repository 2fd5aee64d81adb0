"""Helpers for validating embedding columns and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column) -> Column:
    """Return whether an array is non-null and contains only finite numbers."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width`` or the longest vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    width = lengths.max(initial=0) if width is None else width
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row in double precision."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))
