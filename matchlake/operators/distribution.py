"""Exact percentile ranks and quantiles, without sorting a whole group in one task.

Equal values are pre-aggregated into counts before any shuffle. The counts are sorted in evenly
sized slices regardless of skew, and the running totals are joined back to the input rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from matchlake.operators.joins import skew_safe_join
from matchlake.operators.ordering import SlicedGroups
from matchlake.sources.scratch import checkpoint, materialize


def with_cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """For each value column, add ``<value>_at_or_below`` and the group's ``<value>_total``.

    Rows are weighted by the ``weight`` column, if given. Null values are not counted and get a
    null cumulative count. The value columns must have a common type.
    """
    df = checkpoint(df)
    counts = value_counts(df, keys, value_cols, weight)
    cumulative = materialize(
        counts.running_total("_through", col("_count")).rows, "places"
    )
    totals = cumulative.groupBy(*keys).agg(
        *[
            F.max(when(col("_column") == name, col("_through"))).alias(f"{name}_total")
            for name in value_cols
        ]
    )
    ranked = skew_safe_join(df, totals, keys, "left")
    for name in value_cols:
        lookup = cumulative.filter(col("_column") == name).select(
            *keys, "_value", "_through"
        )
        ranked = skew_safe_join(
            ranked,
            lookup.toDF(*keys, name, f"{name}_at_or_below"),
            [*keys, name],
            "left",
        )
    added_cols = [
        f"{name}_{suffix}" for name in value_cols for suffix in ("at_or_below", "total")
    ]
    return ranked.select(*df.columns, *added_cols)


def value_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    weight: str | None = None,
) -> SlicedGroups:
    """Return the ``_count`` of each ``_value`` per group and ``_column``, by ascending value."""
    counts = (
        df.withColumn("_rows", col(weight) if weight else lit(1))
        .unpivot([*keys, "_rows"], list(value_cols), "_column", "_value")
        .filter(isnotnull("_value"))
        .groupBy(*keys, "_column", "_value")
        .agg(F.sum("_rows").alias("_count"))
    )
    return SlicedGroups.of(counts, ["_column", *keys], ["_value"])


def percentile_rank(value_col: str) -> Column:
    """Return the fraction of the group at or below the row's value.

    Requires the columns added by ``with_cumulative_counts``.
    """
    return col(f"{value_col}_at_or_below") / col(f"{value_col}_total")


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent``% of the group at or below it.

    Requires the columns added by ``with_cumulative_counts``.
    """
    meets_threshold = (
        col(f"{value_col}_at_or_below") * 100 >= col(f"{value_col}_total") * percent
    )
    return F.min(when(meets_threshold, col(value_col)))
