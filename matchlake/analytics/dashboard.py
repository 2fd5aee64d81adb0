"""Precomputed aggregates for every combination of the dashboard's three filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from matchlake.game import FIRST_TEAM
from matchlake.operators.distribution import with_cumulative_counts, quantile
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.rosters import deduplicate_matches, build_rosters
from matchlake.sources.scratch import checkpoint

# The bit each filter column sets in the ``rolled_up`` grouping id when it is rolled up.
FILTER_GROUPING_BITS = {"game_version": 4, "game_mode": 2, "queue_id": 1}

_CUBE_KEY = ("rolled_up", *FILTER_GROUPING_BITS)


def dashboard_cube(matches: DataFrame, participants: DataFrame) -> DataFrame:
    """Compute match counts, exact distinct players and exact median duration per grouping set.

    ``rolled_up`` distinguishes a rolled-up filter from a null value. Rows are aggregated at the
    finest grain first, so only aggregates, not player rows, expand into the eight grouping sets.
    """
    first_team_won = ((col("team_id") == FIRST_TEAM) & col("won")).alias(
        "first_team_won"
    )
    per_match = checkpoint(
        deduplicate_matches(
            matches,
            *FILTER_GROUPING_BITS,
            col("game_duration_seconds").alias("seconds"),
        )
        .join(build_rosters(participants, "puuid", first_team_won), "match_id", "left")
        .select(
            *FILTER_GROUPING_BITS,
            "seconds",
            col("seats.puuid").alias("puuids"),
            array_contains("seats.first_team_won", True).alias("first_team_won"),
        )
    )
    per_duration = per_match.groupBy(*FILTER_GROUPING_BITS, "seconds").agg(
        count("*").alias("matches"),
        F.sum(coalesce(array_size("puuids"), lit(0))).alias("player_games"),
        count_if("first_team_won").alias("team_100_wins"),
    )
    totals = (
        with_cumulative_counts(
            _expand_grouping_sets(per_duration),
            _CUBE_KEY,
            ["seconds"],
            weight="matches",
        )
        .groupBy(*_CUBE_KEY)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("matches", "player_games", "team_100_wins")
            ],
            quantile("seconds", 50).alias("median_duration_seconds"),
        )
    )
    return skew_safe_join(totals, _count_players_per_cell(per_match), _CUBE_KEY).select(
        *_CUBE_KEY,
        "matches",
        "player_games",
        "players",
        "team_100_wins",
        "median_duration_seconds",
    )


def _count_players_per_cell(per_match: DataFrame) -> DataFrame:
    """Count exact distinct players per cube cell with one large shuffle (``cube`` needs two).

    Each player's few filter combinations are collected, then rolled up within the same partition.
    """
    player_combinations = (
        per_match.select(*FILTER_GROUPING_BITS, explode_outer("puuids").alias("puuid"))
        .groupBy("puuid")
        .agg(collect_set(struct(*FILTER_GROUPING_BITS)).alias("combinations"))
        .select("puuid", inline("combinations"))
    )
    return (
        _expand_grouping_sets(player_combinations)
        .distinct()
        .groupBy(*_CUBE_KEY)
        .agg(count("puuid").alias("players"))
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row once per grouping set, setting rolled-up filter columns to null."""
    grouping_ids = explode(sequence(lit(0), lit(sum(FILTER_GROUPING_BITS.values()))))
    masked_cols = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in FILTER_GROUPING_BITS.items()
    }
    return df.withColumn("rolled_up", grouping_ids).withColumns(masked_cols)
