"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from matchlake.llm import binary_codes, embedding_dedup
from matchlake.llm.embedding_dedup import PairSearchConfig, find_embedding_components
from tests.llm.samples import compute_min_component_ids, sort_rows, table


def collect_components(spark, rows, config=PairSearchConfig()):
    df = table(spark, rows, "vec_id long, embedding array<float>, label int")
    return sort_rows(find_embedding_components(df, config).collect())


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assert_matches_all_pairs(spark, embeddings, labels, config):
    unit_vectors = normalize_rows(embeddings.astype(float))
    ids = list(range(len(embeddings)))
    edges = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
        )
    )
    degrees = Counter(edges.ravel().tolist())
    component_ids = compute_min_component_ids(ids, edges.tolist())
    expected = [(n, degrees[n], component_ids[n], component_ids[n] == n) for n in ids]
    rows = list(zip(ids, embeddings.tolist(), labels.tolist()))
    assert collect_components(spark, rows, config) == sort_rows(expected)


@pytest.mark.parametrize(
    "tile_rows", [2048, 40, 24], ids=["one tile", "many tiles", "bands"]
)
def test_neighbor_counts_and_components_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(30, 16))[np.maximum(0, rng.integers(-15, 30, 300))]
    embeddings = (centroids + rng.normal(0, 0.13, centroids.shape)).astype(np.float32)
    embeddings[::11] = embeddings[0]
    labels = (np.arange(300) % 5 == 4).astype(int)
    assert_matches_all_pairs(
        spark, embeddings, labels, PairSearchConfig(tile_rows=tile_rows)
    )


@pytest.mark.parametrize("count", [240, 1500], ids=["tiles", "bands"])
def test_clique_members_are_counted_exactly_without_pairwise_comparison(
    spark, monkeypatch, count
):
    """A third of the vectors form a dense cluster, some lie near it and the rest are random."""
    rng = np.random.default_rng(5)
    indices = np.arange(count)
    noise = np.select([indices % 3 == 0, indices % 50 == 1], [0.03, 0.2], 100)
    embeddings = (1 + noise[:, None] * rng.normal(size=(count, 16))).astype(np.float32)
    embeddings[3:30:3] = embeddings[0]
    captured, build_tiles = [], embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: captured.append(build_tiles(*args)) or captured[0],
    )
    config = PairSearchConfig(tile_rows=32, sample_rows=100)
    assert_matches_all_pairs(spark, embeddings, (indices % 20 == 9).astype(int), config)

    clique_by_tile = (
        captured[0]
        .filter("label = 0 AND clique = 1")
        .groupBy("band", "bucket", "low", "high")
    )
    tiles_df = clique_by_tile.agg(
        count_distinct("part").alias("parts"), F.count("*").alias("rows")
    )
    assert tiles_df.count() > 1
    assert tiles_df.filter(f"parts > 1 AND rows > {config.tile_rows}").isEmpty()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (32, [1.0, 2.0, 0.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (2, [1.0, 2.0], 1),
        (2, [1.0, 2.0], 1),
        (None, [2e30, 4e30], 1),
        (3, [0.5, 1.0], 1),
    ]
    expected += [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (None, 3, 2, False),
        (3, 3, 2, False),
    ]
    assert collect_components(spark, rows) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_components(spark, []) == []


def test_cosine_estimates_are_unbiased_and_error_bound_prunes_non_matches():
    rng = np.random.default_rng(4)
    unit_vectors = normalize_rows(rng.normal(size=(2000, 256)))
    perturbed = normalize_rows(unit_vectors + rng.normal(0, 0.01, unit_vectors.shape))
    codes, factors = binary_codes.encode(unit_vectors)
    estimated = binary_codes.estimate_cosines(codes, factors, perturbed)
    assert (
        abs((estimated.diagonal() - (unit_vectors * perturbed).sum(axis=1)).mean())
        < 1e-3
    )
    is_candidate = (
        estimated + binary_codes.compute_error_bounds(factors, 256, 0.98, 8.0)[:, None]
        >= 0.98
    )
    assert np.array_equal(is_candidate, np.eye(2000, dtype=bool))
