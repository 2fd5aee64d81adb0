"""Exact top-k inner product search using a Voronoi-partitioned kNN join (Lu et al., 2012).

Queries and data rows are assigned to the cell of their nearest pivot. Per-cell statistics give each
query cell a lower bound on its k-th best score. A data row is replicated only to the query groups
where it could reach that bound. Each task then computes an exact local top-k, pruning cells that
cannot improve a query's current results.

Pruning efficiency depends on how clustered the vectors are; the result is always exact.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    size,
    transform,
    when,
    xxhash64,
)

from matchlake.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from matchlake.llm.vectors import is_finite, to_padded_matrix, norms
from matchlake.operators.joins import union_by_name
from matchlake.operators.ordering import top_per_group
from matchlake.sources.scratch import materialize

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_ROWS_PER_BATCH = 256
_SAMPLES_PER_PIVOT = 16
_REFINEMENT_ITERATIONS = 4
# Bounds are widened by this fraction of the maximum possible score to absorb floating-point error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PartitioningConfig:
    """Task sizing: about ``group_rows`` queries and at most about ``slice_rows`` data rows each.

    The pivot count is the square root of the data row count, capped at ``max_pivots``. It bounds
    everything collected and broadcast: a sample of 16 rows per pivot and the cell statistics.
    """

    max_pivots: int = 1024
    group_rows: int = 4096
    slice_rows: int = 8192


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all components are finite."""
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), quantized)


def find_top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    partitioning: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Return the top ``k`` data rows per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Data rows
    with the query's own id are excluded, and ties go to the smaller id. Rows with a null id,
    vector or component are dropped, short vectors are zero-padded, and duplicate rows are
    removed. Scores are exact and saturate at the limits of the 64-bit range.
    """
    routed_queries, routed_data, join = replicate_to_partitions(
        queries, data, k, partitioning
    )
    cogrouped = routed_queries.groupBy("group", "slice").cogroup(
        routed_data.groupBy("group", "slice")
    )
    local_top_k = cogrouped.applyInArrow(
        lambda query_table, data_table: join.value.solve(query_table, data_table),
        "query_id long, vec_id long, score long",
    )
    ranked = top_per_group(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def replicate_to_partitions(
    queries: DataFrame, data: DataFrame, k: int, partitioning: PartitioningConfig
) -> tuple[DataFrame, DataFrame, Broadcast]:
    """Return queries and data keyed by task (``group``, ``slice``), and the broadcast bounds."""
    queries = _filter_valid_vectors(queries)
    data = _filter_valid_vectors(data)
    all_vectors = union_by_name(queries, data.withColumn("offered", lit(True)))
    data_count, width = all_vectors.agg(count("offered"), F.max(size("vector"))).first()
    sc = data.sparkSession.sparkContext
    pivots = _choose_pivots(
        data, max(1, data_count), width or 0, partitioning.max_pivots
    )
    broadcast_pivots = sc.broadcast(pivots)
    queries = _with_cells(queries, broadcast_pivots)
    data = _with_cells(data, broadcast_pivots)

    query_cells = _Cells.of(queries, len(pivots), partitioning.group_rows)
    rows_per_partition = data_count // int(
        data.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slice_rows = min(partitioning.slice_rows, max(_ROWS_PER_BATCH, rows_per_partition))
    data_cells = _Cells.of(data, len(pivots), slice_rows)
    lower_bounds = _compute_score_lower_bounds(pivots, query_cells, data, k)
    join = sc.broadcast(_TopKJoin(pivots, query_cells, data_cells, lower_bounds, k))
    schema = "group long, slice long, vec_id long, cell int, vector array<long>"
    return (
        map_batches(queries, partial(_route_queries, join), schema),
        map_batches(data, partial(_route_data, join), schema),
        join,
    )


@dataclass(frozen=True)
class _Cells:
    """Per-cell statistics and row-to-block assignment for one side of the join.

    Cells are laid out consecutively and split into fixed-size blocks. A row's position within its
    cell is hash-based, so small cells share a block and a skewed cell spans several.
    """

    counts: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    block_rows: int

    @classmethod
    def of(cls, df: DataFrame, pivots: int, block_rows: int) -> "_Cells":
        stats = (
            df.groupBy("cell")
            .agg(count("*"), F.max("distance"), F.max("norm"))
            .toArrow()
        )
        cells, *columns = (column.to_numpy() for column in stats.columns)
        summary = np.zeros((3, pivots))
        summary[:, cells] = columns
        return cls(summary[0].astype(np.int64), summary[1], summary[2], block_rows)

    def block_of(self, batch: pa.RecordBatch) -> np.ndarray:
        cells = batch["cell"].to_numpy()
        positions = (
            lengths_to_offsets(self.counts)[cells]
            + batch["hash"].to_numpy() % self.counts[cells]
        )
        return positions // self.block_rows

    def blocks_reached(self, cell_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a row-by-cell mask into the (row, block) pairs covering the selected cells."""
        rows, cells = np.nonzero(cell_mask & (self.counts > 0))
        ends = np.cumsum(self.counts)[cells]
        first = (ends - self.counts[cells]) // self.block_rows
        last = (ends - 1) // self.block_rows
        first[1:] += (rows[1:] == rows[:-1]) & (first[1:] == last[:-1])
        return np.repeat(rows, last + 1 - first), concat_ranges(first, last + 1 - first)


@dataclass(frozen=True)
class _TopKJoin:
    pivots: np.ndarray
    queries: _Cells
    data: _Cells
    floors: np.ndarray
    k: int

    def vectors(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return to_padded_matrix(rows["vector"], self.pivots.shape[1])

    def cells_that_need(self, vectors: np.ndarray) -> np.ndarray:
        """Return a mask of whether each data row could reach each query cell's lower bound."""
        padded_radii = self.queries.radii + _TOLERANCE * (
            norms(self.pivots) + self.queries.radii
        )
        return (
            vectors @ self.pivots.T + np.outer(norms(vectors), padded_radii)
            >= self.floors
        )

    def ceilings(self, vectors: np.ndarray, cells: np.ndarray | slice) -> np.ndarray:
        """Return a matrix of score upper bounds, indexed by query and data cell."""
        query_norms = norms(vectors)
        pivots = self.pivots[cells]
        radii = self.data.radii[cells]
        ball_bounds = vectors @ pivots.T + np.outer(
            query_norms, radii + _TOLERANCE * (norms(pivots) + radii)
        )
        norm_bounds = np.outer(query_norms, self.data.norms[cells] * (1 + _TOLERANCE))
        return np.minimum(ball_bounds, norm_bounds).clip(min=_LOWEST)

    def solve(self, query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        """Return the top ``k`` rows of one data slice for each query in one group."""
        data_table = data_table.sort_by(
            [("cell", "ascending"), ("vec_id", "ascending")]
        )
        query_ids = query_table["vec_id"].to_numpy()
        data_ids = data_table["vec_id"].to_numpy()
        queries = self.vectors(query_table)
        data = self.vectors(data_table)
        cells = data_table["cell"].to_numpy()
        starts = np.flatnonzero(
            run_start_mask(cells) | (np.arange(len(cells)) % _ROWS_PER_BATCH == 0)
        )
        ends = np.append(starts[1:], len(cells))
        upper_bounds = self.ceilings(queries, cells[starts])
        lower_bounds = self.floors[query_table["cell"].to_numpy()]
        best = np.full((len(queries), self.k), _LOWEST)
        matches = [np.empty((3, 0), np.int64)]
        for chunk in np.argsort(-upper_bounds.sum(axis=0)):
            rows = slice(starts[chunk], ends[chunk])
            active = np.flatnonzero(
                upper_bounds[:, chunk] >= np.maximum(lower_bounds, best[:, 0])
            )
            scores = _inner_products(queries[active], data[rows])
            scores[query_ids[active, None] == data_ids[rows]] = _LOWEST
            best[active] = np.partition(np.hstack([best[active], scores]), -self.k)[
                :, -self.k :
            ]
            tied = (scores == best[active, :1]) & (scores > _LOWEST)
            active_idx, row_idx = np.nonzero(
                (scores > best[active, :1]) | tied & (tied.cumsum(1) <= self.k)
            )
            matches.append(
                np.stack(
                    [
                        active[active_idx],
                        data_ids[rows][row_idx],
                        scores[active_idx, row_idx],
                    ]
                )
            )
        query_idx, ids, scores = np.concatenate(matches, axis=1)
        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
        candidates = pa.table(
            {"query_id": query_ids[query_idx], "vec_id": ids, "score": scores}
        )
        return candidates.take(order[ranks < self.k])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ pivots.T - norms(pivots) ** 2 / 2, axis=1)


def _choose_pivots(
    data: DataFrame, data_count: int, width: int, max_pivots: int
) -> np.ndarray:
    """Return k-means centroids of a bounded sample, ordered to keep nearby centroids together."""
    num_pivots = min(math.isqrt(data_count), max_pivots)
    sample_size = num_pivots * _SAMPLES_PER_PIVOT
    hashed = data.select(xxhash64("vec_id", "vector").alias("hash"), "vector")
    sample = hashed.filter(
        col("hash") % max(1, data_count // (2 * sample_size)) == 0
    ).distinct()
    sample = to_padded_matrix(
        sample.orderBy("hash").limit(sample_size).toArrow()["vector"], width
    ).astype(float)
    pivots = sample[:num_pivots].copy() if len(sample) else np.zeros((1, width))
    for _ in range(_REFINEMENT_ITERATIONS):
        chunks = np.array_split(sample, _SAMPLES_PER_PIVOT)
        cells = np.concatenate(
            [_find_nearest_pivots(chunk, pivots) for chunk in chunks]
        )
        for cell in np.unique(cells):
            pivots[cell] = sample[cells == cell].mean(axis=0)
    for i in range(1, len(pivots)):
        closest = i + _find_nearest_pivots(pivots[i - 1 : i], pivots[i:])[0]
        pivots[[i, closest]] = pivots[[closest, i]]
    return pivots


def _with_cells(df: DataFrame, pivots: Broadcast) -> DataFrame:
    hashed = df.distinct().withColumn("hash", xxhash64("vector", "vec_id"))
    schema = "vec_id long, vector array<long>, hash long, cell int, distance double, norm double"
    return materialize(
        map_batches(hashed, partial(_assign_cells, pivots), schema), "cells"
    )


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for offset in range(0, batch.num_rows, 4 * _ROWS_PER_BATCH):
            yield batch.slice(offset, 4 * _ROWS_PER_BATCH)


def _assign_cells(pivots: Broadcast, batches: Batches) -> Batches:
    for batch in _split_batches(batches):
        vectors = to_padded_matrix(batch["vector"], pivots.value.shape[1]).astype(float)
        cells = _find_nearest_pivots(vectors, pivots.value)
        new_columns = [
            cells.astype(np.int32),
            norms(vectors - pivots.value[cells]),
            norms(vectors),
        ]
        names = [*batch.column_names, "cell", "distance", "norm"]
        yield pa.record_batch([*batch.columns, *new_columns], names)


def _compute_score_lower_bounds(
    pivots: np.ndarray, query_cells: _Cells, data: DataFrame, k: int
) -> np.ndarray:
    """Return, per query cell, a score that ``k + 1`` data ids reach for every query in the cell.

    The extra id allows for a self-match. Bounds come from the rows nearest each data cell's pivot,
    using only their pivot distance and norm.
    """
    nearest = top_per_group(
        data.drop("vector"), ["cell"], ["distance", "vec_id"], k + 1, "place"
    )
    candidates = nearest.toArrow()
    candidates = candidates.take(
        np.unique(candidates["vec_id"].to_numpy(), return_index=True)[1]
    )
    lower_bounds = np.full(len(pivots), -np.inf)
    if candidates.num_rows > k:
        cells, distances, data_norms = (
            candidates[name].to_numpy() for name in ("cell", "distance", "norm")
        )
        for cell, pivot_norm in enumerate(norms(pivots)):
            max_error = pivot_norm * distances + query_cells.radii[cell] * data_norms
            max_error += _TOLERANCE * (
                max_error + pivot_norm * (distances + data_norms)
            )
            lower_bounds[cell] = np.partition(
                (pivots @ pivots[cell])[cells] - max_error, -k - 1
            )[-k - 1]
    # Scores saturate and tie outside the 64-bit range, so a bound there cannot distinguish them.
    return np.where(lower_bounds <= _LOWEST, -np.inf, lower_bounds.clip(max=_HIGHEST))


def _build_routed_batches(
    batch: pa.RecordBatch, rows: np.ndarray, groups: np.ndarray, slices: np.ndarray
) -> Batches:
    for routes in _split_batches(
        [pa.record_batch({"group": groups, "slice": slices, "row": rows})]
    ):
        replicated = {
            name: batch[name].take(routes["row"])
            for name in ("vec_id", "cell", "vector")
        }
        yield pa.record_batch(
            {"group": routes["group"], "slice": routes["slice"], **replicated}
        )


def _route_data(shared: Broadcast, batches: Batches) -> Batches:
    join = shared.value
    for batch in _split_batches(batches):
        rows, groups = join.queries.blocks_reached(
            join.cells_that_need(join.vectors(batch))
        )
        yield from _build_routed_batches(
            batch, rows, groups, join.data.block_of(batch)[rows]
        )


def _route_queries(shared: Broadcast, batches: Batches) -> Batches:
    join = shared.value
    for batch in _split_batches(batches):
        lower_bounds = join.floors[batch["cell"].to_numpy(), None]
        cell_mask = join.ceilings(join.vectors(batch), slice(None)) >= lower_bounds
        rows, slices = join.data.blocks_reached(cell_mask)
        yield from _build_routed_batches(
            batch, rows, join.queries.block_of(batch)[rows], slices
        )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, falling back to integers if sums could reach 2 ** 53."""
    float_scores = left.astype(float) @ right.astype(float).T
    if norms(left).max(initial=0) * norms(right).max(initial=0) < 2.0**52:
        return float_scores.astype(np.int64)
    return np.select(
        [float_scores >= 2.0**63, -float_scores >= 2.0**63],
        [_HIGHEST, -_HIGHEST],
        left @ right.T,
    )
