"""Deduplicated matches, participants and rosters from the warehouse tables.

Rows with the same key are duplicates, so only the key and the requested columns are compared.
Map-side deduplication shrinks the shuffle, and each match ends up with one row per participant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from matchlake.game import (
    FIRST_TEAM,
    FULL_ROSTER,
    MAX_GAME_SECONDS,
    SECOND_TEAM,
    MIN_GAME_SECONDS,
    TEAM_SIZE,
)


def is_full_length() -> Column:
    """Check whether the duration is plausible for a completed match measured in seconds."""
    return col("game_duration_seconds").between(MIN_GAME_SECONDS, MAX_GAME_SECONDS)


def participant_order() -> Column:
    """Return a non-null sort key for ``participant_id`` that orders null ids last."""
    return coalesce(col("participant_id").cast("bigint"), lit(2**31))


def deduplicate_matches(matches: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per match, partitioned by ``match_id``."""
    return matches.select("match_id", *columns).dropDuplicates(["match_id"])


def get_dated_matches(matches: DataFrame) -> DataFrame:
    """Return the id and date of each distinct match with a non-null ``game_date``."""
    return deduplicate_matches(
        matches.filter(col("game_date").isNotNull()), "game_date"
    )


def deduplicate_participants(
    participants: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per match and participant."""
    return participants.select("match_id", "participant_id", *columns).distinct()


def build_rosters(participants: DataFrame, *columns: Column | str) -> DataFrame:
    """Collect each match's distinct participants into ``seats``, partitioned by ``match_id``."""
    participant = struct("participant_id", *columns)
    return participants.groupBy("match_id").agg(collect_set(participant).alias("seats"))


def deduplicate_participants_by_match(
    participants: DataFrame, *columns: Column | str
) -> DataFrame:
    """Deduplicate participants, partitioning by match so per-match operations need no shuffle."""
    return build_rosters(participants, *columns).select("match_id", inline("seats"))


def join_match_participants(
    matches: DataFrame, participants: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join ``deduplicate_matches`` output to its distinct participants, with the columns of both.

    A single shuffle of the participant rows serves both the deduplication and the join.
    """
    joined = build_rosters(participants, *columns).join(matches, "match_id")
    return joined.select(*matches.columns, inline("seats"))


def collect_team_champions(participants: DataFrame) -> DataFrame:
    """Return one row per team with its sorted, distinct ``champions`` and whether it ``won``."""
    return (
        participants.filter(col("team_id").isNotNull())
        .groupBy("match_id", "team_id")
        .agg(
            sort_array(collect_set("champion_id")).alias("champions"),
            (count_if("won") > 0).alias("won"),
        )
    )


def get_decided_lineups(participants: DataFrame, member_col: str) -> DataFrame:
    """Return the lineups of 5v5 matches with an unambiguous winner.

    ``team_100`` and ``team_200`` list each team's values of ``member_col``.
    """

    def get_team(team_id: int) -> Column:
        return F.filter("seats", lambda participant: participant["team_id"] == team_id)

    def team_has_result(team_id: int, won: bool) -> Column:
        return get_team(team_id)["won"] == array_repeat(lit(won), TEAM_SIZE)

    first_team_won = team_has_result(FIRST_TEAM, True) & team_has_result(
        SECOND_TEAM, False
    )
    second_team_won = team_has_result(FIRST_TEAM, False) & team_has_result(
        SECOND_TEAM, True
    )
    return (
        build_rosters(participants, "team_id", "won", member_col)
        .filter((size("seats") == FULL_ROSTER) & (first_team_won | second_team_won))
        .select(
            "match_id",
            sort_array(get_team(FIRST_TEAM)[member_col]).alias("team_100"),
            sort_array(get_team(SECOND_TEAM)[member_col]).alias("team_200"),
            first_team_won.alias("team_100_won"),
        )
    )


def explode_combinations(df: DataFrame, array_col: str, *output_cols: str) -> DataFrame:
    """Explode ``array_col`` into ascending combinations of ``len(output_cols)`` distinct elements.

    Intended for the participants of one team or match: five teammates give ten pairs or ten
    trios. Each element is combined only with later ones, so no rows need to be filtered out.
    """
    df = df.withColumn(array_col, sort_array(array_distinct(array_col)))
    for name in output_cols:
        exploded = df.select("*", posexplode(array_col).alias("_index", name))
        remaining = F.slice(array_col, col("_index") + 2, size(array_col))
        df = exploded.withColumn(array_col, remaining).drop("_index")
    return df.drop(array_col)
