"""Skew-safe ranking, running totals and lookback windows.

A plain window sends all rows for a key to a single task. That is fine for a match's participants,
but not for the account shared by all bots or for a global ranking.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from matchlake.operators.joins import skew_safe_join
from matchlake.sources.scratch import checkpoint

Order = Sequence[Column | str]
WindowColumns = Callable[[WindowSpec], dict[str, Column]]

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"
# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_POSITIONS_PER_SLICE = 2**33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies limits of up to 1000 before the shuffle, so each task sends at most
    ``limit`` rows for a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


@dataclass(frozen=True)
class UnslicedGroups:
    """Plain-window versions of the ``SlicedGroups`` operations, for groups verified to be small."""

    rows: DataFrame
    window: WindowSpec

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Order) -> Self:
        return cls(df, Window.partitionBy(*keys).orderBy(*order_by))

    def running_total(self, output_col: str, value: Column) -> Self:
        total = F.sum(value).over(self.window.rowsBetween(Window.unboundedPreceding, 0))
        return replace(self, rows=self.rows.withColumn(output_col, total))

    def look_back(self, max_lag: int, build_columns: WindowColumns) -> Self:
        return replace(self, rows=self.rows.withColumns(build_columns(self.window)))


@dataclass(frozen=True)
class SlicedGroups:
    """Rows sorted by group and sort key, range-partitioned into slices of roughly equal size.

    A large group spans many slices. Windows run within each slice, and the state needed across
    slice boundaries (a subtotal or the last few rows) is propagated separately.
    """

    sliced: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Order) -> Self:
        """Range-partition and sort ``df``, checkpointing to keep the sampled boundaries stable."""
        sliced = (
            df.repartitionByRange(*keys, *order_by)
            .sortWithinPartitions(*keys, *order_by)
            .withColumns(
                {
                    _SLICE_COLUMN: spark_partition_id(),
                    _POSITION_COLUMN: monotonically_increasing_id(),
                }
            )
        )
        return cls(checkpoint(sliced), keys)

    @property
    def rows(self) -> DataFrame:
        """The current result, without the internal slice and position columns."""
        return self.sliced.drop(_SLICE_COLUMN, _POSITION_COLUMN)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(_POSITION_COLUMN)

    def running_total(self, output_col: str, value: Column) -> Self:
        """Add the cumulative sum of a non-null ``value`` per group, including the current row."""
        local_total = F.sum(value).over(
            self._window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._continued(output_col, value, local_total)

    def row_numbers(self, output_col: str) -> Self:
        """Number each group's rows from 1. Without group keys, no window or shuffle is needed."""
        if self.keys:
            return self.running_total(output_col, lit(1))
        return self._continued(
            output_col, lit(1), col(_POSITION_COLUMN) % _POSITIONS_PER_SLICE + 1
        )

    def _continued(self, output_col: str, value: Column, local_total: Column) -> Self:
        """Offset a slice's ``local_total`` by the group's sum of ``value`` in preceding slices."""
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            self.sliced.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(F.sum(value).alias("_subtotal"))
            .select(
                *self.keys,
                _SLICE_COLUMN,
                F.sum("_subtotal").over(preceding_slices).alias("_carried")
            )
            .filter(col("_carried").isNotNull())
        )
        # Only a slice's first group can start earlier, so at most one row per slice is broadcast.
        joined = skew_safe_join(
            self.sliced, broadcast(offsets), [*self.keys, _SLICE_COLUMN], "left"
        )
        total = local_total + coalesce("_carried", lit(0))
        return replace(
            self, sliced=joined.withColumn(output_col, total).drop("_carried")
        )

    def look_back(self, max_lag: int, build_columns: WindowColumns) -> Self:
        """Add window expressions that read at most ``max_lag`` preceding rows.

        Each slice is padded with the trailing rows of preceding slices. Every slice has at least
        one row, so the overlap never needs to span more than ``max_lag`` slices.
        """
        tail_rows = top_per_group(
            self.sliced, [_SLICE_COLUMN], [desc(_POSITION_COLUMN)], max_lag, "_from_end"
        )
        target_slices = explode(
            sequence(col(_SLICE_COLUMN) + 1, col(_SLICE_COLUMN) + max_lag)
        )
        overlap_rows = tail_rows.withColumn(_SLICE_COLUMN, target_slices)
        windowed = (
            self.sliced.unionByName(overlap_rows, allowMissingColumns=True)
            .withColumns(build_columns(self._window))
            .filter(col("_from_end").isNull())
            .drop("_from_end")
        )
        return replace(self, sliced=windowed)


Groups = UnslicedGroups | SlicedGroups


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1 within each group, or globally if ``keys`` is empty."""
    return SlicedGroups.of(df, keys, order_by).row_numbers(output_col).rows


def with_run_number(groups: Groups, value_col: str) -> Groups:
    """Add ``run_no``, numbering each group's runs of consecutive equal values from 1.

    ``opens_run`` flags the first row of each run. ``value_col`` must not contain nulls.
    """

    def flag_run_start(window: WindowSpec) -> dict[str, Column]:
        return {"opens_run": ~lag(value_col).over(window).eqNullSafe(col(value_col))}

    return groups.look_back(1, flag_run_start).running_total(
        "run_no", col("opens_run").cast("int")
    )
