"""Tests for the Voronoi-partitioned top-k join against brute-force pairwise scoring."""

from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import col

from matchlake.llm.top_k import (
    PartitioningConfig,
    quantize,
    replicate_to_partitions,
    find_top_k_inner_products,
)
from tests.llm.samples import sort_rows, table

SMALL_TASK_PARTITIONING = PartitioningConfig(max_pivots=16, group_rows=8, slice_rows=64)


def vectors(spark, rows):
    return table(spark, rows, "vec_id long, vector array<long>")


def brute_force_top_k(queries, data, k):
    def get_distinct_valid_rows(rows):
        return {
            (i, tuple(v))
            for i, v in rows
            if i is not None and v is not None and None not in v
        }

    results = []
    for query_id, query in get_distinct_valid_rows(queries):
        scores = [
            (sum(map(mul, query, v)), i)
            for i, v in get_distinct_valid_rows(data)
            if i != query_id
        ]
        scores = sorted(
            (-max(1 - 2**63, min(score, 2**63 - 1)), i) for score, i in scores
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        ]
    return sort_rows(results)


def collect_top_k(spark, queries, data, k, config=SMALL_TASK_PARTITIONING):
    top_k_df = find_top_k_inner_products(
        vectors(spark, queries), vectors(spark, data), k, config
    )
    return sort_rows(top_k_df.collect())


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    points = 1000 * np.eye(8)[rng.integers(8, size=count)] + rng.normal(
        0, 20, (count, 8)
    )
    return list(enumerate(points.astype(int).tolist()))


@pytest.mark.parametrize(
    "data",
    [
        generate_clustered_vectors(400),
        list(enumerate(np.random.default_rng(2).integers(-2, 3, (300, 3)).tolist())),
        [(n, [7, 7] if n % 3 else [n * (-1) ** n, 50 - n]) for n in range(300)],
    ],
    ids=["clusters", "many ties", "a hot vector among uneven norms"],
)
def test_top_k_matches_brute_force(spark, data):
    assert collect_top_k(spark, data[::10], data, 5) == brute_force_top_k(
        data[::10], data, 5
    )


def test_clustered_data_is_replicated_to_few_query_groups(spark):
    data = generate_clustered_vectors(800)
    queries_df, candidates_df, _ = replicate_to_partitions(
        vectors(spark, data[::10]), vectors(spark, data), 3, SMALL_TASK_PARTITIONING
    )
    group_count = queries_df.select("group").distinct().count()
    assert group_count >= 8
    assert candidates_df.count() < 0.4 * group_count * len(data)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    data = [
        *[(1, [3, 4]), (1, [3, 4]), (2, [0, 0]), (3, []), (4, [1, 1, 5]), (5, None)],
        *[(6, [1, None]), (None, [9, 9]), (7, [2**55 + 1, -3]), (8, [-(2**55), 1])],
    ]
    assert collect_top_k(spark, data, data, 10) == brute_force_top_k(data, data, 10)


def test_empty_queries_or_data_return_no_rows(spark):
    assert (
        collect_top_k(spark, [], [(1, [1])], 3)
        == collect_top_k(spark, [(1, [1])], [], 3)
        == []
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    input_vectors = [[0.5, -0.0001], [1.0, None], [float("nan")], [float("-inf")], None]
    df = spark.createDataFrame(
        [(vector,) for vector in input_vectors], "vector array<float>"
    )
    actual = [row[0] for row in df.select(quantize(col("vector"), 1024)).collect()]
    assert actual == [[512, -1], None, None, None, None]
