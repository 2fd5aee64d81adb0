"""Test that skew-handling operators split large groups and match standard window results."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, spark_partition_id, when, xxhash64

from matchlake.analytics import timelines
from matchlake.operators import joins
from matchlake.operators.distribution import with_cumulative_counts, value_counts
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.ordering import SlicedGroups, with_run_number
from matchlake.queries.index import all_queries
from matchlake.session import session_settings
from matchlake.sources.partitioned import write_partitioned
from tests.builders import make_df
from tests.compare import (
    assert_same_result,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)
from tests.faults import data_files

# Lower the thresholds so that Spark treats a few megabytes as a large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(scope="module")
def events(spark):
    rng = Random(3)
    keys = ["hot"] * 4 + ["warm", "warm", None, *"abcde"]
    values = [None, 0, 0, 0, 0, *range(-5, 40), 2**62, 2**62 + 1]
    rows = [
        (rng.choice(keys), n, rng.randint(0, 1), rng.choice(values)) for n in range(300)
    ]
    return make_df(
        spark, {"key": "string", "time": "int", "flag": "int", "value": "bigint"}, rows
    )


@pytest.fixture
def many_slices(spark):
    """Use many shuffle partitions without coalescing, so groups split as they would at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "37",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def in_order(spark):
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture
def one_third_hot(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 64)
    with session_settings(spark, LARGE_TABLE_CONF):
        yield spark.range(0, 90_000, numPartitions=8).select(
            key.alias("key"), xxhash64("id")
        )


def test_lookbacks_and_running_totals_span_partition_boundaries(
    events, in_order, many_slices
):
    def sum_preceding_flags(window):
        return {"earlier": F.sum("flag").over(window.rowsBetween(-20, -1))}

    groups = SlicedGroups.of(events, ["key"], ["time"])
    partition_sizes = collect_sorted_rows(
        groups.rows.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < (20,)

    result_df = (
        groups.look_back(20, sum_preceding_flags)
        .running_total("total", col("flag"))
        .rows
    )
    expected_df = events.withColumns(
        {**sum_preceding_flags(in_order), "total": F.sum("flag").over(in_order)}
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_run_numbers_continue_across_partition_boundaries(
    events, in_order, many_slices
):
    is_run_start = ~lag("flag").over(in_order).eqNullSafe(col("flag"))
    expected_df = events.withColumn("opens", is_run_start).withColumn(
        "run", count_if("opens").over(in_order)
    )
    groups = SlicedGroups.of(events, ["key"], ["time"])
    assert collect_sorted_rows(
        with_run_number(groups, "flag").rows
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "name",
    [
        "player_recent_form",
        "player_streaks",
        "player_name_history",
        "champion_learning_curve",
        "pending_downloads",
    ],
)
def test_sliced_queries_match_reference_sql(
    spark, awkward_dir, many_slices, monkeypatch, name
):
    monkeypatch.setattr(timelines, "LONG_TIMELINE", 35)
    query = all_queries()[name]
    assert_same_result(
        query(spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(query))
    )


def test_cumulative_counts_are_exact_with_many_ties(events, many_slices):
    rows = collect_sorted_rows(events)

    def compute_expected_counts(row, column_index):
        peers = [
            peer
            for peer in rows
            if peer[0] == row[0] and peer[column_index] is not None
        ]
        total = sum(peer[1] for peer in peers)
        if row[column_index] is None:
            return None, total
        return (
            sum(peer[1] for peer in peers if peer[column_index] <= row[column_index]),
            total,
        )

    result_df = with_cumulative_counts(events, ["key"], ["value", "flag"], "time")
    assert collect_sorted_rows(result_df) == [
        (*row, *compute_expected_counts(row, 3), *compute_expected_counts(row, 2))
        for row in rows
    ]


@pytest.mark.parametrize(
    ("value", "at_or_below"),
    [("greatest(id, 29999)", "value + 1"), ("5184000 + id", "value - 5183999")],
    ids=["a third tied", "a narrow range far from zero"],
)
def test_large_group_is_counted_in_balanced_partitions(
    spark, many_slices, value, at_or_below
):
    input_df = spark.range(90_000).selectExpr("'only' AS key", f"{value} AS value")
    counts_df = with_cumulative_counts(input_df, ["key"], ["value"])
    correct_df = counts_df.filter(
        f"value_at_or_below = {at_or_below} AND value_total = 90000"
    )
    assert correct_df.count() == 90_000
    partition_sizes_df = (
        value_counts(input_df, ["key"], ["value"])
        .rows.groupBy(spark_partition_id())
        .count()
    )
    assert max(collect_sorted_rows(partition_sizes_df, "count")) < (2 * 90_000 / 37,)


def test_key_filter_prunes_rows_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 500)
    filtered_df = joins.key_filter(spark.range(0, 100_000, 100))(spark.range(100_000))
    assert filtered_df.filter("id % 100 = 0").count() == 1000
    assert filtered_df.count() < 5000


def test_join_with_aggregate_splits_skewed_partition(one_third_hot):
    joined_df = skew_safe_join(
        one_third_hot, one_third_hot.groupBy("key").count(), ["key"]
    )
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_query_plan(joined_df)


def test_skewed_partition_is_written_by_multiple_tasks(one_third_hot, tmp_path):
    write_partitioned(one_third_hot, str(tmp_path / "table"), "key")
    assert len(data_files(tmp_path / "table" / "key=-1")) == 8
