"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest
from pyspark.sql.functions import col

from matchlake.analytics.premades import duos
from matchlake.analytics.schema_drift import extract_variant_leaves
from matchlake.operators import silver
from matchlake.plans.transform import load_tables
from matchlake.queries.index import all_queries
from matchlake.queries.inputs import read_raw_documents
from matchlake.session import session_settings
from matchlake.sources.documents import parse_documents
from matchlake.sources.partitioned import PartitionedTable
from tests.builders import date_at_offset, make_df, players, make_participant_row
from tests.compare import get_query_plan, collect_sorted_rows

# Maximum number of shuffles allowed per query, including small ones.
SHUFFLE_BUDGET = {
    "team_contribution": 1,
    "check_participant_key": 1,
    "match_lineage": 1,
    "lane_matchups": 2,
    "check_match_integrity": 2,
    "win_rate_by_patch": 2,
    "player_sessions": 4,
    "item_win_rates": 4,
    "pick_ban_rates": 4,
}


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_query_plan(all_queries()[name](spark, sample_dir(0.001)))


@pytest.mark.parametrize("name", SHUFFLE_BUDGET)
def test_reports_run_in_jvm_within_shuffle_budget(plan, name):
    plan_text = plan(name)
    assert plan_text.count("- Exchange ") <= SHUFFLE_BUDGET[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_text)


def test_silver_parses_each_document_once_and_aggregates_before_shuffle(
    spark, sample_dir
):
    documents_df = parse_documents(read_raw_documents(spark, sample_dir(0.001)))
    plan_text = get_query_plan(
        silver.build_participant_rows(silver.merge_match_documents(documents_df))
    )
    unconditional_parses = [
        line
        for line in plan_text.splitlines()
        if "from_json(" in line and "ELSE" not in line
    ]
    assert "".join(unconditional_parses).count("from_json(") == 1
    assert re.search(
        r"WHEN isnull\(strict#\d+\.misfit\) THEN strict#\d+\.\w+ ELSE", plan_text
    )
    assert plan_text.count("- Exchange ") == 2
    assert "Join" not in plan_text
    assert plan_text.rindex("- Exchange ") < plan_text.rindex("partial_min(player")


def test_gold_queries_prune_unused_columns(plan):
    plan_text = plan("top_win_rate")
    assert "IsNotNull(champion_id)" in plan_text
    assert not re.search("match_id|kills|damage", plan_text)


def test_recent_matches_pushes_down_filter_and_limits_before_shuffle(plan):
    plan_text = plan("recent_matches_per_player")
    assert "EqualTo(queue_id,420)" in plan_text
    assert re.search(r"WindowGroupLimit .*, 20, Partial", plan_text)


def test_count_raw_uses_single_shuffle(plan):
    assert plan("count_raw").count("- Exchange ") == 1


@pytest.mark.parametrize("name", ["champion_synergy", "approx_frequent_trios"])
def test_pair_and_trio_reports_read_materialized_counts(plan, name):
    assert "match_id" not in plan(name)


def test_variant_leaf_extraction_handles_valid_documents_in_jvm_without_shuffle(
    spark, sample_dir
):
    leaves_df = extract_variant_leaves(read_raw_documents(spark, sample_dir(0.001)))
    assert not re.search("Python|Arrow|Exchange", get_query_plan(leaves_df))
    unprocessed_df = leaves_df.select(col("unwalked").alias("payload"))
    assert (
        parse_documents(unprocessed_df, player_columns=None)
        .filter("readable")
        .isEmpty()
    )


def test_duos_join_oversized_matches_on_less_frequent_account(spark):
    plan_text = get_query_plan(
        duos(
            players(
                spark,
                [
                    make_participant_row("M1", 17),
                    make_participant_row("M1", 18),
                    make_participant_row("M2", 1),
                ],
            )
        )
    )
    assert re.search(r"Join \[coalesce\(rarer", plan_text)


def test_catalog_table_prunes_partitions(spark, tmp_path):
    schema = {"value": "int", "game_date": "date"}
    table = PartitionedTable(spark, str(tmp_path / "table"), schema)
    table.write(
        make_df(
            spark, schema, [(1, date_at_offset(0)), (2, date_at_offset(1)), (3, None)]
        )
    )
    load_tables({"pruned": table})
    assert spark.sql("SHOW PARTITIONS pruned").count() == 3
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan_text = get_query_plan(
            spark.table("pruned").filter(col("game_date") == date_at_offset(1))
        )
    assert f"(1 paths)[file:{table.path}/game_date={date_at_offset(1)}]" in plan_text
    assert collect_sorted_rows(spark.table("pruned").filter("game_date IS NULL")) == [
        (3, None)
    ]
