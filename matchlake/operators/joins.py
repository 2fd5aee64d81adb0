"""Join and union helpers that tolerate key skew."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

MAX_BROADCAST_KEYS = 500_000


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join possibly skewed ``rows`` to a lookup ``table`` with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, not if one is an aggregate already partitioned by the join key. Null-safe keys hash
    differently from plain ones, so this join's plan is always eligible for skew splitting.
    Spark still broadcasts ``table`` when its runtime size is small.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in lookup_keys.items()]
    return rows.join(table.withColumnsRenamed(lookup_keys), condition, how).drop(
        *lookup_keys.values()
    )


def key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a cheap prefilter that drops rows whose key is not in the single-column ``keys``.

    The filter may return false positives. It never shuffles its input, so it suits payload tables.
    The key range is pushed down to the scan, which skips most row groups when ids grow with time.
    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast directly. Larger sets are broadcast as a hash
    bitmap of at most that many 64-bit words.
    """
    (key_col,) = keys.columns
    key_count, min_key, max_key = keys.agg(
        count(key_col), F.min(key_col), F.max(key_col)
    ).first()
    word_index = pmod(shiftright(xxhash64(key_col), 6), lit(MAX_BROADCAST_KEYS))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), F.hash(key_col))

    def apply_filter(table: DataFrame) -> DataFrame:
        in_range = table.filter(col(key_col).between(min_key, max_key))
        if key_count <= MAX_BROADCAST_KEYS:
            return in_range.join(broadcast(keys), key_col, "left_semi")
        bitmap = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        is_bit_set = (col("_word") == word_index) & (
            col("_bits").bitwiseAND(bit_mask) != 0
        )
        return in_range.join(broadcast(bitmap), is_bit_set, "left_semi")

    return apply_filter


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by replaces a chain of outer joins with one pre-aggregated shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
