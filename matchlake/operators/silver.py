"""Transform parsed documents into validated match, participant and team tables.

A match may have many incomplete or conflicting documents. They are merged by dropping invalid
parts, selecting one header per match and one entry per participant, and only then validating the
roster size. An invalid duplicate therefore never replaces a valid record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from matchlake.functions import metrics
from matchlake.functions.text import is_non_empty
from matchlake.game import CLASSIC_MODE, FULL_ROSTER, OBJECTIVES
from matchlake.sources import schemas
from matchlake.sources.documents import PLAYER_FIELDS, explode_player_entries

_HEADER_COLUMNS = [name for name in schemas.SILVER_MATCHES if name != "match_id"]
_SOURCE_DOCUMENT_COLUMNS = ["game_date", "game_version", "game_duration_seconds"]

# Minimum and maximum number of valid participants allowed in a 5v5 match.
RosterBounds = tuple[int, int]
FULL_ROSTER_BOUNDS = (FULL_ROSTER, FULL_ROSTER)


def has_duration() -> Column:
    """Check whether a document has a positive match duration."""
    return coalesce(col("game_duration_seconds") > 0, lit(False))


def has_required_values() -> Column:
    """Check whether a player entry has a non-empty match id, PUUID and champion name."""
    return (
        is_non_empty("match_id") & is_non_empty("puuid") & is_non_empty("champion_name")
    )


def has_combat_stats() -> Column:
    """Check whether kills, deaths and assists are all non-null and non-negative."""
    is_valid = (col("kills") >= 0) & (col("deaths") >= 0) & (col("assists") >= 0)
    return coalesce(is_valid, lit(False))


def passes_roster_rule(
    game_mode: Column, roster_size: Column, bounds: RosterBounds = FULL_ROSTER_BOUNDS
) -> Column:
    """Check the roster size against ``bounds`` for classic 5v5 or null modes. Other modes pass."""
    return coalesce(game_mode != CLASSIC_MODE, lit(False)) | roster_size.between(
        *bounds
    )


def build_participant_candidates(documents: DataFrame) -> DataFrame:
    """Build a ``player`` candidate per valid entry and a ``header`` on each document's first row.

    Both are structs whose leading fields define precedence, so ``min`` selects the preferred one.
    ``documents`` and ``entries`` count the raw input, including invalid records.
    """
    entries = explode_player_entries(documents, keep_empty=True)
    detail_cols = [
        name for name in PLAYER_FIELDS if name in entries.columns and name != "puuid"
    ]
    team_cols = ["teams"] if "teams" in entries.columns else []
    is_first_row = coalesce("entry_index", lit(0)) == 0
    return entries.select(
        "match_id",
        "participant_id",
        is_first_row.cast("bigint").alias("documents"),
        col("entry_index").isNotNull().cast("bigint").alias("entries"),
        when(
            is_first_row & is_non_empty("match_id") & has_duration(),
            struct("source_key", *_HEADER_COLUMNS, *team_cols),
        ).alias("header"),
        when(
            has_required_values() & has_combat_stats(),
            struct(
                "puuid",
                "source_key",
                "entry_index",
                *_SOURCE_DOCUMENT_COLUMNS,
                *detail_cols,
            ),
        ).alias("player"),
    )


def deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Reduce candidates to one row per match and participant, preserving the schema.

    Partial aggregation runs before the shuffle, so each task sends at most one copy of a match
    however many duplicates it reads. The result can be merged with later candidates.
    """
    return candidates.groupBy("match_id", "participant_id").agg(
        *_document_aggregates(), F.min("player").alias("player")
    )


def merge_candidates(
    candidates: DataFrame, bounds: RosterBounds = FULL_ROSTER_BOUNDS
) -> DataFrame:
    """Return one row per match id with its selected ``header``, ``players`` and ``accepted`` flag.

    ``players`` holds one element per participant, regardless of the number of duplicates.
    """
    roster_size = size("players").cast("bigint")
    accepted = col("header").isNotNull() & passes_roster_rule(
        col("header.game_mode"), roster_size, bounds
    )
    return (
        deduplicate_candidates(candidates)
        .groupBy("match_id")
        .agg(*_document_aggregates(), collect_list("player").alias("players"))
        .withColumns({"roster_size": roster_size, "accepted": accepted})
    )


def merge_match_documents(
    documents: DataFrame, bounds: RosterBounds = FULL_ROSTER_BOUNDS
) -> DataFrame:
    """Merge parsed documents by match, so all silver tables and counts derive without a join."""
    return merge_candidates(build_participant_candidates(documents), bounds)


def build_match_rows(merged: DataFrame) -> DataFrame:
    """Build the ``silver_matches`` table."""
    return (
        merged.filter("accepted")
        .select("match_id", "header.*")
        .select(*schemas.SILVER_MATCHES)
    )


def get_accepted_entries(merged: DataFrame) -> DataFrame:
    """Return the selected player entries of accepted matches, with their parsed columns."""
    return merged.filter("accepted").select("match_id", inline("players"))


def build_participant_rows(merged: DataFrame) -> DataFrame:
    """Build ``silver_participants`` with date, version and duration from each entry's document."""
    derived_metrics = {
        "kda": metrics.kda(),
        "cs": metrics.creep_score().try_cast("int"),
        "damage_per_minute": metrics.damage_per_minute(),
    }
    return (
        get_accepted_entries(merged)
        .withColumns(derived_metrics)
        .select(*schemas.SILVER_PARTICIPANTS)
    )


def match_teams() -> Column:
    """Extract the teams from a merged match's selected document, keeping the first per team id."""
    teams = col("header.teams")
    team_ids = teams["teamId"]
    distinct_teams = F.filter(
        teams, lambda team, index: array_position(team_ids, team["teamId"]) == index + 1
    )
    return transform(distinct_teams, _team_columns)


def build_team_rows(merged: DataFrame) -> DataFrame:
    """Build the ``silver_teams`` table. The documents must have been parsed with their teams."""
    return (
        merged.filter("accepted")
        .select("match_id", "header.*", inline(match_teams()))
        .select(*schemas.SILVER_TEAMS)
    )


def compute_transform_counts(merged: DataFrame) -> DataFrame:
    """Return a single row with the raw, rejected and silver counts of a transform run.

    Duplicate entries count as rejected, but participants dropped only because their match was
    rejected do not. ``rejected_matches`` counts only roster rule failures.
    """

    def sum_or_zero(column: Column | str) -> Column:
        return coalesce(F.sum(column), lit(0))

    accepted = col("accepted")
    roster_size = col("roster_size")
    return merged.agg(
        sum_or_zero("documents").alias("raw_matches"),
        sum_or_zero("entries").alias("raw_participants"),
        sum_or_zero(col("entries") - roster_size).alias("rejected_participants"),
        count_if(col("header").isNotNull() & ~accepted).alias("rejected_matches"),
        count_if(accepted).alias("silver_matches"),
        sum_or_zero(when(accepted, roster_size)).alias("silver_participants"),
    )


def _document_aggregates() -> list[Column]:
    return [
        F.sum("documents").alias("documents"),
        F.sum("entries").alias("entries"),
        F.min("header").alias("header"),
    ]


def _team_columns(team: Column) -> Column:
    objectives = team["objectives"]
    return struct(
        team["teamId"].alias("team_id"),
        team["win"].alias("won"),
        _bans_in_turn_order(team["bans"]).alias("banned_champion_ids"),
        *[objectives[name]["kills"].alias(f"{name}_kills") for name in OBJECTIVES],
        *[objectives[name]["first"].alias(f"first_{name}") for name in OBJECTIVES],
    )


def _bans_in_turn_order(bans: Column) -> Column:
    """Return banned champion ids by pick turn, null turns last, excluding skipped bans (id -1)."""
    sortable_bans = transform(
        bans,
        lambda ban, index: struct(
            ban["pickTurn"].isNull().alias("unknown_turn"),
            ban["pickTurn"].alias("turn"),
            index.alias("index"),
            ban["championId"].alias("champion_id"),
        ),
    )
    sorted_ids = sort_array(sortable_bans)["champion_id"]
    return coalesce(F.filter(sorted_ids, lambda champion_id: champion_id > 0), array())
