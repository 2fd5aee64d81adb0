"""Data quality checks for the two warehouse tables, which are loaded separately and can diverge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    date_add,
    exists,
    explode,
    lit,
    median,
    sequence,
    size,
    struct,
    when,
)

from matchlake.functions.times import date_range
from matchlake.game import BOT
from matchlake.operators.joins import union_by_name
from matchlake.operators.rosters import (
    get_dated_matches,
    deduplicate_matches,
    build_rosters,
)
from matchlake.operators.silver import passes_roster_rule


def match_problems(matches: DataFrame, participants: DataFrame) -> DataFrame:
    """Return one row per match and ``problem``: missing rows, invalid roster or header mismatch."""
    header = struct("game_date", "game_version", "game_duration_seconds").alias(
        "header"
    )
    joined = (
        build_rosters(participants, "puuid", "team_id", "won", header)
        .join(deduplicate_matches(matches, "game_mode", header), "match_id", "full")
        .withColumn("players", coalesce(array_size("seats"), lit(0)).cast("bigint"))
    )
    has_match_row = col("header").isNotNull()
    has_players = col("players") > 0
    has_both = has_match_row & has_players
    winning_team_ids = array_compact(
        F.filter("seats", lambda player: player["won"])["team_id"]
    )
    human_puuids = array_remove("seats.puuid", BOT)
    problem_conditions = {
        "no_match_row": ~has_match_row,
        "no_players": ~has_players,
        "roster_size": has_both & ~passes_roster_rule(col("game_mode"), col("players")),
        "no_single_winner": has_players & (size(array_distinct(winning_team_ids)) != 1),
        "repeated_player": has_players
        & (size(array_distinct(human_puuids)) < size(human_puuids)),
        "header_mismatch": has_both
        & exists("seats.header", lambda player_header: player_header != col("header")),
    }
    problem_names = array(
        *[when(condition, name) for name, condition in problem_conditions.items()]
    )
    exploded = joined.select(
        "match_id", explode(problem_names).alias("problem"), "players"
    )
    return exploded.filter(col("problem").isNotNull())


def daily_volume(matches: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare each calendar date's match count with the rolling median of the preceding days.

    A date is 'missing' without matches, 'low' below half that median and 'high' above twice it.
    """
    calendar = matches.agg(
        date_range(F.min("game_date"), F.max("game_date")).alias("dates")
    )
    daily_counts = (
        union_by_name(
            get_dated_matches(matches),
            calendar.select(explode("dates").alias("game_date")),
        )
        .groupBy("game_date")
        .agg(count("match_id").alias("matches"))
    )
    day_offset = col("age")
    match_count = col("matches")
    baseline = col("baseline")
    verdict = (
        when(match_count == 0, "missing")
        .when(match_count < baseline / 2, "low")
        .when(match_count > baseline * 2, "high")
        .otherwise("ok")
    )
    return (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add("game_date", day_offset).alias("game_date"))
        .agg(
            F.max(when(day_offset == 0, match_count)).alias("matches"),
            median(when(day_offset > 0, match_count)).alias("baseline"),
        )
        .filter(match_count.isNotNull())
        .withColumn("verdict", verdict)
    )
