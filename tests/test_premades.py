import re

import pytest

from matchlake.analytics.premades import duos
from tests.builders import players, make_participant_row
from tests.compare import get_query_plan, collect_sorted_rows


def make_team_rows(match_id, *puuids, first_seat=1, **overrides):
    return [
        make_participant_row(
            match_id,
            participant_id,
            **{"puuid": puuid, "team_id": 100, "won": True, **overrides},
        )
        for participant_id, puuid in enumerate(puuids, start=first_seat)
    ]


def make_repeated_team_rows(match_count, *puuids, **overrides):
    return [
        row
        for n in range(match_count)
        for row in make_team_rows(f"{puuids} {n}", *puuids, **overrides)
    ]


def make_season_df(spark, row_count, first_seat=1):
    return spark.range(row_count).selectExpr(
        "string(id DIV 10) AS match_id",
        f"int(id % 10 + {first_seat}) AS participant_id",
        "string(id % 1009) AS puuid",
        "int(id % 2) AS team_id",
        "id % 2 = 0 AS won",
    )


def get_pair_shuffle_partition_counts(plan_text):
    """Return the partition count of each pair aggregation's input shuffle, or 0 if it has none."""
    keys_pattern = r"puuid_a#\d+, puuid_b#\d+"
    aggregate_pattern = rf"(?:.*Aggregate\(keys=\[{keys_pattern}\].*\n)+"
    shuffle_pattern = rf"(?:.*Exchange hashpartitioning\({keys_pattern}, (\d+)\))?"
    return [
        int(count or 0)
        for count in re.findall(f"(?m)^{aggregate_pattern}{shuffle_pattern}", plan_text)
    ]


def test_thresholds_are_inclusive_and_each_match_counts_once(spark):
    rows = [
        *make_repeated_team_rows(5, "a", "b", "b")
        + make_repeated_team_rows(20, "a")
        + make_repeated_team_rows(30, "b"),
        *make_repeated_team_rows(5, "c", "d")
        + make_repeated_team_rows(21, "c")
        + make_repeated_team_rows(21, "d"),
        *make_repeated_team_rows(4, "e", "f") + make_team_rows("rivals", "e"),
        *make_team_rows("rivals", "f", first_seat=6, team_id=200),
        *make_repeated_team_rows(5, "g", "h", team_id=None),
    ]
    assert collect_sorted_rows(duos(players(spark, rows))) == [("a", "b", 5, 25, 35, 5)]


def test_oversized_match_is_counted_without_enumerating_all_pairs(spark):
    extra_puuids = [f"extra {n}" for n in range(20_000)]
    rows = [
        *make_repeated_team_rows(4, "a", "b"),
        *make_repeated_team_rows(3, "c", "d"),
        *make_repeated_team_rows(4, "e", "f", first_seat=17),
        *make_team_rows("crowded", *"abcdef", *extra_puuids, won=False),
    ]
    assert collect_sorted_rows(duos(players(spark, rows))) == [
        ("a", "b", 5, 5, 5, 4),
        ("e", "f", 5, 5, 5, 4),
    ]


def test_pair_on_both_teams_counts_once_and_wins_require_same_team(spark):
    matches = [
        [("a", 100, True), ("b", 100, True), ("a", 200, True), ("b", 200, True)],
        [("a", 100, True), ("b", 100, False), ("a", 200, False), ("b", 200, True)],
        [("a", 100, None), ("b", 100, True), ("a", None, True), ("b", None, True)],
        [("b", 100, False), ("b", 100, True), ("a", None, False), ("a", 100, True)],
        [("a", 100, None), ("b", 100, None)],
        [("a", 100, True), ("a", None, True), ("b", None, True)],
    ]
    rows = [
        make_participant_row(
            f"M{n}", participant_id, puuid=puuid, team_id=team_id, won=won
        )
        for n, participants in enumerate(matches)
        for participant_id, (puuid, team_id, won) in enumerate(participants, start=1)
    ]
    assert collect_sorted_rows(duos(players(spark, rows * 2))) == [
        ("a", "b", 5, 6, 6, 2)
    ]


@pytest.mark.parametrize(("rows", "tasks"), [(2_000_000, 8), (20_000_000, 80)])
def test_pair_aggregation_partition_count_scales_with_input_size(spark, rows, tasks):
    plan_text = get_query_plan(duos(make_season_df(spark, rows)))
    assert get_pair_shuffle_partition_counts(plan_text) == [tasks]
    assert not re.search(r"Aggregate\(keys=\[match_id#\d+,", plan_text)


def test_out_of_range_participant_id_does_not_reduce_shuffle_partitions(spark):
    participants_df = make_season_df(spark, 1_000_000).union(
        make_season_df(spark, 1, first_seat=17)
    )
    assert get_pair_shuffle_partition_counts(get_query_plan(duos(participants_df))) == [
        5,
        5,
    ]
