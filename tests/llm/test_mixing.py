"""Tests for source mixing against hand-computed targets and a per-source sort by hash."""

import random
from collections import defaultdict

from pyspark.sql.functions import lit

from matchlake.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    sampling_hash,
    plan_mix,
    with_copy_counts,
)
from tests.llm.samples import sort_rows, table


def make_sizes_df(spark, rows):
    return table(spark, rows, "doc_id long, source string, size long")


def run_mixing(sizes_df, budgets=(1.5,), **options):
    plan = plan_mix(
        sizes_df, assign_cyclic_weights(sizes_df, (3, 1, 2)), budgets, 2, **options
    )
    return with_copy_counts(sizes_df, plan)


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Weights 3, 1, 2, 3, 1 split a budget of 1500. 'Z' and 'é' are capped first, 'b' only after redistribution.
    rows = [(1, "Z", 50), (2, "a", 400), (3, "b", 250), (4, "é", 0), (5, None, 300)]
    actual = run_mixing(make_sizes_df(spark, rows)).collect()
    assert {r.source: r.target for r in actual} == {
        "Z": 100,
        "a": 450,
        "b": 500,
        "é": 0,
        None: 450,
    }
    assert {r.source: r.copies for r in actual} == {
        "Z": 2,
        "a": 1,
        "b": 2,
        "é": 0,
        None: 2,
    }


def test_thresholds_select_optimal_prefix_and_samples_nest_across_budgets(spark):
    rng = random.Random(7)
    rows = [(n, rng.choice("aaabcd"), int(rng.expovariate(0.05))) for n in range(1500)]
    mixed_df = run_mixing(
        make_sizes_df(spark, rows), budgets=(0.2, 0.9, 1.5), bucket_bits=4
    )
    rows_by_mix = defaultdict(list)
    sampled_sizes_by_doc = defaultdict(list)
    for row in mixed_df.orderBy("budget", sampling_hash()).collect():
        rows_by_mix[row.source, row.budget, row.target].append(row)
        sampled_sizes_by_doc[row.doc_id].append(row.copies * row.size)
    for (_, _, target), mix_rows in rows_by_mix.items():
        prefix_sums = [0]
        for row in mix_rows * 2:
            prefix_sums.append(prefix_sums[-1] + row.size)
        sampled_size = sum(row.copies * row.size for row in mix_rows)
        assert abs(sampled_size - target) == min(
            abs(total - target) for total in prefix_sums
        )
        copies = [row.copies for row in mix_rows]
        assert copies == sorted(copies, reverse=True) and copies[0] <= min(
            2, copies[-1] + 1
        )
    assert len(rows_by_mix) == 12 and len(sampled_sizes_by_doc) == 1500
    assert all(sizes == sorted(sizes) for sizes in sampled_sizes_by_doc.values())


def test_handles_edge_case_rows(spark):
    rows = [
        *[
            (1, None, "a"),
            (2, "", None),
            (3, " a\x0bb\xa0c\n", "a"),
            (None, "x y", None),
        ],
        *[(4, "w " * 300_000, "b"), (5, "p q r", "b"), (5, "p q r", "b")],
    ]
    actual = run_mixing(
        compute_document_sizes(
            table(spark, rows, "doc_id long, text string, source string")
        )
    )
    actual = actual.collect()
    expected = [(1, 0), (2, 0), (3, 2), (None, 2), (4, 300_000), (5, 3), (5, 3)]
    assert sort_rows((row.doc_id, row.size) for row in actual) == sort_rows(expected)
    assert all(0 <= row.copies <= 2 for row in actual)


def test_source_without_weight_gets_zero_copies(spark):
    sizes_df = make_sizes_df(spark, [(1, "a", 10), (2, "b", 10)])
    weights_df = sizes_df.filter("source = 'a'").withColumn("weight", lit(1))
    actual = with_copy_counts(
        sizes_df, plan_mix(sizes_df, weights_df, [5], 2)
    ).collect()
    assert {row.source: row.copies for row in actual} == {"a": 2, "b": 0}


def test_empty_input_returns_no_rows(spark):
    assert run_mixing(make_sizes_df(spark, [])).collect() == []
