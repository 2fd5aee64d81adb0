"""Near-duplicate detection for embeddings, using binary codes to prefilter candidate pairs.

Identical vectors are deduplicated first. Vectors with the same label are then compared in tiles of
bounded size. Within a tile, each pair's cosine similarity is estimated from a binary code and is
recomputed in double precision only if its upper confidence bound reaches the threshold. A tile
emits link counts and a spanning forest instead of individual pairs.

A label too large for a few tiles is first bucketed with random-hyperplane locality-sensitive
hashing (LSH), using enough independent bands that a pair at the threshold almost certainly
collides. Each pair is counted only in the first band where it collides. Skewed buckets are tiled
like labels, so no bucket is truncated.

A large group of near duplicates would need a quadratic number of tiles, so it is treated as a
*clique*: its internal links are counted directly, and members are compared only with non-members.
"""

import math
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from matchlake.llm import binary_codes
from matchlake.llm.batches import (
    Batches,
    binary_array,
    flatten_binary_array,
    list_array,
    map_batches,
)
from matchlake.llm.cliques import Cliques
from matchlake.llm.components import UnionFind, with_component_id
from matchlake.llm.vectors import is_finite, to_padded_matrix, norms
from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.sources.scratch import materialize

_BUCKET = ["label", "width", "band", "bucket"]
_CLIQUE = ["label", "width", "clique"]
_TILES_WITHOUT_BANDS = 8
_PAIRS_AT_ONCE = 4096


@dataclass(frozen=True)
class PairSearchConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    ``sigmas`` is the width of the estimates' confidence bound. ``miss`` is the maximum probability
    that a linked pair shares no bucket. A tile compares ``tile_rows`` by ``tile_rows`` vectors.
    Cliques are detected from at most ``sample_rows`` vectors; undetected ones are tiled in full.
    """

    threshold: float = 0.98
    sigmas: float = 8.0
    miss: float = 1e-9
    tile_rows: int = 2048
    sample_rows: int = 2048

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie strictly between 0 and 1.")

    def banding(self, rows: int) -> tuple[int, int]:
        """Return the LSH band count and bits per band for a label of ``rows`` distinct vectors."""
        if rows <= _TILES_WITHOUT_BANDS * self.tile_rows:
            return 1, 0
        bits = math.ceil(math.log2(2 * rows / self.tile_rows))
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return math.ceil(math.log(self.miss) / math.log1p(-collision_prob)), bits


def find_embedding_components(
    embeddings: DataFrame, search: PairSearchConfig = PairSearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows are linked if they share a non-null ``label`` and their ``embedding`` similarity meets the
    threshold. Vectors that are null, empty or zero, or contain a null or non-finite element, are
    never linked, nor are vectors of different lengths. ``component_id`` is the minimum id in the
    connected component, and the row with that id is kept. Duplicate rows count as separate vectors
    linked to each other. A row with a null id can connect other rows but is never kept. Other
    columns are ignored.
    """
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    )
    digest = struct(
        *(xxhash64(lit(salt), "label", vector).alias(salt) for salt in "ab")
    )
    rows = embeddings.select(
        col("vec_id").cast("long"),
        "label",
        vector,
        when(is_valid, digest).alias("digest"),
    )
    coded = _encode_distinct_vectors(rows.filter(col("digest").isNotNull()), search)
    links = _tiles(coded, search).groupBy(*_BUCKET, "low", "high")
    links = links.applyInArrow(
        lambda key, tile: _link_tile(tile, key[-2].as_py(), key[-1].as_py(), search),
        "node long, root long, n_links long",
    )
    links = materialize(union_by_name(links, _build_clique_links(coded)), "links")

    duplicate_counts = coded.select(
        "node", "digest", (col("copies") - 1).alias("n_links")
    )
    nodes = union_by_name(duplicate_counts, links.drop("root")).groupBy("node")
    nodes = nodes.agg(
        F.max("digest").alias("digest"), F.sum("n_links").alias("n_links")
    )
    members = skew_safe_join(
        rows.select("vec_id", "digest"), nodes, ["digest"], "left"
    ).drop("digest")
    members = materialize(members, "members")
    clustered = with_component_id(
        members.filter("node IS NOT NULL"), links, "node", "vec_id"
    )
    singletons = members.filter("node IS NULL").withColumn(
        "component_id", col("vec_id")
    )
    return union_by_name(clustered, singletons).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        coalesce(col("vec_id") == col("component_id"), lit(False)).alias("kept"),
    )


def _encode_distinct_vectors(rows: DataFrame, search: PairSearchConfig) -> DataFrame:
    """Materialize a ``node`` per distinct label and vector, with code, factor, clique and buckets."""
    distinct = rows.groupBy("label", size("embedding").alias("width"), "digest").agg(
        first("embedding").alias("embedding"), F.count("*").alias("copies")
    )
    label_counts = distinct.groupBy("label", "width").agg(
        F.count("*").alias("label_rows")
    )
    label_counts = materialize(label_counts, "labels")
    with_counts = skew_safe_join(distinct, label_counts, ["label", "width"])
    cliques = rows.sparkSession.sparkContext.broadcast(
        _find_cliques(rows, label_counts, search)
    )
    extra_fields = "code binary, factor double, clique long, buckets array<long>"
    schema = f"{with_counts.schema.toNullable().toDDL()}, {extra_fields}"
    coded = map_batches(with_counts, partial(_encode_batches, search, cliques), schema)
    return materialize(coded.withColumn("node", monotonically_increasing_id()), "codes")


def _find_cliques(
    rows: DataFrame, label_counts: DataFrame, search: PairSearchConfig
) -> Cliques:
    """Find near-duplicate groups whose size, estimated from a sample, exceeds one tile."""
    count = label_counts.agg(F.sum("label_rows")).first()[0] or 1
    downsampled = rows.filter(
        col("digest.b") % math.ceil(count / search.sample_rows) == 0
    )
    sample = (
        downsampled.dropDuplicates(["digest"])
        .orderBy("digest")
        .limit(search.sample_rows)
    )
    sample = sample.select(size("embedding").alias("width"), "embedding").toArrow()
    return Cliques.of(
        sample, search.threshold, max(2, search.tile_rows * len(sample) / count)
    )


def _build_clique_links(coded: DataFrame) -> DataFrame:
    """Link each clique member to the clique's minimum node and count its intra-clique links."""
    members = coded.filter("clique > 0").select(*_CLIQUE, "node", "copies")
    totals = members.groupBy(*_CLIQUE)
    totals = totals.agg(F.min("node").alias("root"), F.sum("copies").alias("total"))
    link_count = (col("total") - col("copies")).alias("n_links")
    return skew_safe_join(members, totals, _CLIQUE).select("node", "root", link_count)


def _find_skewed_buckets(banded: DataFrame, tile_rows: int) -> DataFrame:
    """Find buckets larger than one tile and compute how many ``parts`` to split each into.

    ``main`` is the bucket's largest clique if it exceeds one tile, and gets dedicated parts.
    ``mixed`` is the number of parts for all remaining vectors.
    """
    clique_counts = banded.groupBy(*_BUCKET, "clique").count()
    large_clique_size = when(
        (col("clique") > 0) & (col("count") > tile_rows), col("count")
    )
    main_clique_size = coalesce(F.max(large_clique_size), lit(0))
    mixed_parts = greatest(
        ceil((F.sum("count") - main_clique_size) / tile_rows), lit(1)
    )
    buckets = clique_counts.groupBy(*_BUCKET).agg(
        max_by("clique", large_clique_size).alias("main"),
        mixed_parts.alias("mixed"),
        (mixed_parts + ceil(main_clique_size / tile_rows)).alias("parts"),
    )
    return materialize(buckets.filter("parts > 1"), "buckets")


def _tiles(coded: DataFrame, search: PairSearchConfig) -> DataFrame:
    """Replicate each vector into its buckets, once per part it must be compared with."""
    banded = coded.select("*", posexplode("buckets").alias("band", "bucket"))
    mixed_parts = col("mixed")
    total_parts = col("parts")
    in_main = col("clique") == col("main")
    part = when(in_main, mixed_parts + pmod("digest.a", total_parts - mixed_parts))
    num_replicas = when(in_main, mixed_parts).otherwise(total_parts)
    return (
        skew_safe_join(
            banded, _find_skewed_buckets(banded, search.tile_rows), _BUCKET, "left"
        )
        .fillna({"mixed": 1, "parts": 1})
        .withColumn("part", part.otherwise(pmod("digest.a", mixed_parts)))
        .withColumn("other", explode(sequence(lit(0), num_replicas - 1)))
        .select(
            *_BUCKET,
            least("part", "other").alias("low"),
            greatest("part", "other").alias("high"),
            F.slice("buckets", 1, col("band")).alias("earlier_buckets"),
            *("part", "node", "copies", "code", "factor", "clique", "embedding"),
        )
    )


@lru_cache(maxsize=8)
def _random_hyperplanes(width: int, count: int) -> np.ndarray:
    return np.random.default_rng([binary_codes.SEED, count]).normal(size=(width, count))


def _encode_batches(
    search: PairSearchConfig, cliques: Broadcast, batches: Batches
) -> Batches:
    for batch in batches:
        label_counts = batch["label_rows"].to_numpy().tolist()
        shapes = np.column_stack(
            [batch["width"], [search.banding(rows) for rows in label_counts]]
        )
        for shape in np.unique(shapes, axis=0):
            (width, bands, bits), rows = shape.tolist(), batch.filter(
                (shapes == shape).all(axis=1)
            )
            vectors = to_padded_matrix(rows["embedding"])
            unit_vectors = vectors / norms(vectors)[:, None]
            codes, factors = binary_codes.encode(unit_vectors)
            hyperplanes = np.hsplit(_random_hyperplanes(width, bands * bits), bands)
            buckets = [
                (vectors @ band > 0) @ (1 << np.arange(bits)) for band in hyperplanes
            ]
            row_offsets = np.arange(len(vectors) + 1)
            extra_columns = [
                binary_array(codes.ravel(), row_offsets * codes.shape[1]),
                factors,
                cliques.value.numbers(unit_vectors),
                list_array(np.stack(buckets, axis=1).ravel(), row_offsets * bands),
            ]
            names = [*rows.column_names, "code", "factor", "clique", "buckets"]
            yield pa.record_batch([*rows.columns, *extra_columns], names)


def _link_tile(
    tile: pa.Table, low: int, high: int, search: PairSearchConfig
) -> pa.Table:
    """Return the link count and union-find root of each vector with a link in this tile."""
    vectors = to_padded_matrix(tile["embedding"]).astype(float)
    earlier_buckets = to_padded_matrix(tile["earlier_buckets"])
    l2_norms = norms(vectors)
    copies = tile["copies"].to_numpy()
    cliques = tile["clique"].to_numpy()
    union_find = UnionFind(len(vectors))
    link_counts = np.zeros(len(vectors), np.int64)
    for left, right in _iter_candidate_pairs(
        tile, vectors / l2_norms[:, None], low, high, search
    ):
        is_new = (earlier_buckets[left] != earlier_buckets[right]).all(axis=1)
        is_new &= (cliques[left] == 0) | (cliques[left] != cliques[right])
        left, right = left[is_new], right[is_new]
        dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
        is_similar = (
            dot_products / (l2_norms[left] * l2_norms[right]) >= search.threshold
        )
        left, right = left[is_similar], right[is_similar]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.link(left, right)
    nodes = tile["node"].to_numpy()
    links = pa.table(
        {"node": nodes, "root": nodes[union_find.roots], "n_links": link_counts}
    )
    return links.filter(link_counts > 0)


def _iter_candidate_pairs(
    tile: pa.Table,
    unit_vectors: np.ndarray,
    low: int,
    high: int,
    search: PairSearchConfig,
):
    """Yield batches of pairs from two parts whose upper confidence bound reaches the threshold."""
    codes = flatten_binary_array(tile["code"].combine_chunks())[0].reshape(
        len(unit_vectors), -1
    )
    factors = tile["factor"].to_numpy()
    parts = tile["part"].to_numpy()
    error_bounds = binary_codes.compute_error_bounds(
        factors, unit_vectors.shape[1], search.threshold, search.sigmas
    )
    low_rows = np.flatnonzero(parts == low)
    high_rows = np.flatnonzero(parts == high)
    estimates = binary_codes.estimate_cosines(
        codes[low_rows], factors[low_rows], unit_vectors[high_rows]
    )
    is_candidate = estimates >= (
        search.threshold - error_bounds[low_rows, None]
    ).astype(np.float32)
    pairs = np.flatnonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    for start in range(0, len(pairs), _PAIRS_AT_ONCE):
        left, right = np.divmod(pairs[start : start + _PAIRS_AT_ONCE], len(high_rows))
        yield low_rows[left], high_rows[right]
