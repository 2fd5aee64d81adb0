"""Tests for gold-layer metrics, incremental refresh and data quality checks."""

from datetime import timedelta

import pytest

from matchlake.errors import DataTestError
from matchlake.operators.gold import aggregate_champion_performance
from matchlake.operators.quality import impossible_gold_metrics
from matchlake.plans.publish import refresh_gold, run_data_tests
from matchlake.sources.partitioned import PartitionedTable
from matchlake.sources.schemas import GOLD_CHAMPION_PERFORMANCE
from tests.builders import NOON, date_at_offset, make_df, players, make_participant_row
from tests.compare import collect_sorted_rows
from tests.faults import data_files

KAPPA_CHAMPION = {"champion_id": 7, "champion_name": "Kappa"}


def test_champion_performance_matches_hand_computed_values(spark):
    rows = [
        make_participant_row(
            "M1",
            1,
            **KAPPA_CHAMPION,
            kills=1,
            assists=0,
            deaths=1,
            lane_minions_killed=None
        ),
        make_participant_row(
            "M1",
            6,
            **KAPPA_CHAMPION,
            kills=201,
            assists=0,
            deaths=200,
            game_duration_seconds=0
        ),
        make_participant_row(
            "M2",
            1,
            **KAPPA_CHAMPION,
            kills=0,
            assists=0,
            won=None,
            damage_to_champions=1
        ),
    ]
    assert collect_sorted_rows(
        aggregate_champion_performance(players(spark, rows))
    ) == [
        (
            date_at_offset(0),
            "8.1.1",
            7,
            "Kappa",
            3,
            2,
            1,
            1,
            0.3333,
            0.67,
            162.0,
            250.02,
        )
    ]


def test_refresh_overwrites_only_partitions_with_new_rows(spark, tmp_path):
    watermark = NOON + timedelta(days=9)
    existing_rows = [
        make_participant_row("M1", 1, **KAPPA_CHAMPION),
        make_participant_row("M2", 1, **KAPPA_CHAMPION, game_date=None),
    ]
    new_rows = [
        make_participant_row(
            "M2", 2, **KAPPA_CHAMPION, game_date=None, loaded_at=watermark
        ),
        make_participant_row(
            "M3", 1, **KAPPA_CHAMPION, game_date=date_at_offset(1), loaded_at=watermark
        ),
    ]
    table = PartitionedTable(spark, str(tmp_path / "gold"), GOLD_CHAMPION_PERFORMANCE)
    table.write(aggregate_champion_performance(players(spark, existing_rows)))
    unchanged_files = {
        name for name in data_files(tmp_path) if str(date_at_offset(0)) in name
    }

    silver_df = players(spark, existing_rows + new_rows)
    refresh_gold(silver_df, table, watermark)
    actions_df = refresh_gold(silver_df, table, watermark)

    assert collect_sorted_rows(actions_df, "game_date", "refresh_action") == [
        (None, "updated"),
        (date_at_offset(1), "inserted"),
    ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        aggregate_champion_performance(silver_df)
    )
    assert unchanged_files and unchanged_files <= data_files(tmp_path)


def test_reports_all_failed_data_tests_with_failing_rows(spark, tmp_path):
    rows = [
        make_participant_row("M1", 1),
        make_participant_row("M1", 1),
        make_participant_row("M2", 1, won=None, champion_name=""),
    ]
    silver_df = players(spark, rows)
    report = run_data_tests(silver_df, aggregate_champion_performance(silver_df))

    assert report.summary.count() == 17
    assert report.failures() == {
        ("silver_participants", "not_null_won"): 1,
        ("silver_participants", "unique_key"): 1,
        ("gold_champion_performance", "unique_grain"): 1,
    }
    report.write_offenders(str(tmp_path))
    duplicates_df = spark.read.parquet(
        str(tmp_path / "silver_participants" / "unique_key")
    )
    assert collect_sorted_rows(duplicates_df) == [("M1", 1, 2)]
    with pytest.raises(DataTestError, match="unique_grain"):
        report.raise_on_failure()


def test_flags_out_of_range_metrics_and_allows_nulls(spark):
    valid_row = {
        "player_games": 2,
        "matches_played": 1,
        "wins": 2,
        "losses": 0,
        "win_rate": 1.0,
    }
    invalid_overrides = [
        *[
            {"win_rate": 1.01},
            {"win_rate": -0.01},
            {"player_games": 0},
            {"matches_played": 0},
        ],
        *[{"wins": -1}, {"losses": -1, "wins": None, "win_rate": None}],
    ]
    rows = [
        valid_row,
        {},
        *[
            {**valid_row, **override, "champion_name": "faulty"}
            for override in invalid_overrides
        ],
    ]
    invalid_df = impossible_gold_metrics(
        make_df(spark, GOLD_CHAMPION_PERFORMANCE, rows)
    )
    assert collect_sorted_rows(invalid_df, "champion_name") == [("faulty",)] * len(
        invalid_overrides
    )
