"""Raw-to-silver validation steps: parse, filter, deduplicate and check roster size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, inline, lit

from matchlake.functions import times
from matchlake.functions.text import is_non_empty
from matchlake.operators import silver
from matchlake.queries import common_sql as sql
from matchlake.queries.inputs import read_raw_documents
from matchlake.queries.silver import BRONZE_TO_SILVER_SQL
from matchlake.sources import schemas
from matchlake.sources.documents import parse_documents, explode_player_entries
from matchlake.sources.tables import read_table

_WITH_SILVER = f"WITH {sql.STORED_SILVER_CTES}"
_ENTRY_KEY = ("source_key", "entry_index")


def parse_match_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status, match ID, player count and team count for each match payload."""
    payloads = read_table(spark, data_dir, "match_payloads").toDF(
        "source_key", "payload"
    )
    return parse_documents(payloads, player_columns=(), teams=True).select(
        *("source_key", "readable", "match_id"),
        array_size("players").alias("players"),
        coalesce(array_size("teams"), lit(0)).alias("teams"),
    )


PARSE_MATCH_JSON_SQL = f"""
WITH raw AS (SELECT match_id AS source_key, payload FROM match_payloads), {sql.DOCUMENT_CTES}
SELECT source_key, readable, match_id, CAST(len(player_list) AS INTEGER) AS players,
       CAST(coalesce(len(team_list), 0) AS INTEGER) AS teams
FROM docs"""


def project_match_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the typed match columns of every raw document, before validation."""
    documents = parse_documents(
        read_raw_documents(spark, data_dir), player_columns=None
    )
    return documents.select("source_key", *schemas.SILVER_MATCHES)


PROJECT_MATCH_HEADER_SQL = (
    f"{_WITH_SILVER} SELECT source_key, {sql.MATCH_COLUMNS} FROM docs"
)


def filter_match_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep documents with a non-empty match ID."""
    return project_match_header(spark, data_dir).filter(is_non_empty("match_id"))


FILTER_MATCH_ID_SQL = f"{PROJECT_MATCH_HEADER_SQL} WHERE match_id <> ''"


def filter_positive_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep documents with a positive game duration."""
    return project_match_header(spark, data_dir).filter(silver.has_duration())


FILTER_POSITIVE_DURATION_SQL = (
    f"{PROJECT_MATCH_HEADER_SQL} WHERE game_duration_seconds > 0"
)


def dedupe_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents by match ID, before roster validation."""
    return _read_selected_matches(spark, data_dir).select(
        "header.source_key", "match_id", "header.game_mode"
    )


DEDUPE_MATCHES_SQL = (
    f"{_WITH_SILVER} SELECT source_key, match_id, game_mode FROM chosen"
)


def explode_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player entry, with the match columns of its source document."""
    match_columns = ("match_id", "game_date", "game_version", "game_duration_seconds")
    return _read_player_entries(spark, data_dir).select(*_ENTRY_KEY, *match_columns)


EXPLODE_PARTICIPANTS_SQL = f"""{_WITH_SILVER}
SELECT source_key, entry_index, match_id, game_date, game_version, game_duration_seconds
FROM player_entries"""


def project_participant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sixteen typed columns of every player entry, before validation."""
    return _read_player_entries(spark, data_dir).select(
        *_ENTRY_KEY, "match_id", *schemas.PLAYER_COLUMNS
    )


PROJECT_PARTICIPANT_SQL = f"""{_WITH_SILVER}
SELECT source_key, entry_index, match_id, {sql.PLAYER_COLUMNS} FROM player_entries"""


def trim_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's trimmed identifiers. Tabs and non-breaking spaces are preserved."""
    return _read_player_entries(spark, data_dir).select(
        *_ENTRY_KEY, "match_id", "puuid", "champion_name"
    )


TRIM_IDENTIFIERS_SQL = f"""{_WITH_SILVER}
SELECT source_key, entry_index, match_id, puuid, champion_name FROM player_entries"""


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's numeric and boolean fields cast from JSON. Failed casts are null."""
    cast_columns = [
        name
        for name, data_type in schemas.PLAYER_COLUMNS.items()
        if data_type != "string"
    ]
    return _read_player_entries(spark, data_dir).select(*_ENTRY_KEY, *cast_columns)


CAST_FIELDS_SQL = f"""
SELECT * EXCLUDE (match_id, puuid, summoner_name, team_position, champion_name)
FROM ({PROJECT_PARTICIPANT_SQL})"""


def filter_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep player entries with a non-empty match ID, PUUID and champion name."""
    return project_participant(spark, data_dir).filter(silver.has_required_values())


FILTER_REQUIRED_VALUES_SQL = f"""{PROJECT_PARTICIPANT_SQL}
WHERE match_id <> '' AND puuid <> '' AND champion_name <> ''"""


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep player entries whose kills, deaths and assists are non-null and non-negative."""
    return project_participant(spark, data_dir).filter(silver.has_combat_stats())


FILTER_NON_NEGATIVE_SQL = f"""{PROJECT_PARTICIPANT_SQL}
WHERE kills >= 0 AND deaths >= 0 AND assists >= 0"""


def dedupe_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid entries by match ID and participant ID, before roster validation."""
    deduplicated = _read_merged_matches(spark, data_dir).select(
        "match_id", inline("players")
    )
    return deduplicated.select("match_id", "participant_id", "puuid", *_ENTRY_KEY)


DEDUPE_PARTICIPANTS_SQL = f"""{_WITH_SILVER}
SELECT match_id, participant_id, puuid, source_key, entry_index FROM winners"""


def count_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct valid participants per match, omitting matches with none."""
    return (
        _read_merged_matches(spark, data_dir)
        .filter("roster_size > 0")
        .select("match_id", "roster_size")
    )


COUNT_ROSTER_SQL = f"""{_WITH_SILVER}
SELECT match_id, count(*) AS roster_size FROM winners GROUP BY match_id"""


def join_roster_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's roster validation inputs: game mode and roster size (0 if empty)."""
    return _read_selected_matches(spark, data_dir).select(
        "match_id", "header.game_mode", "roster_size"
    )


JOIN_ROSTER_SIZE_SQL = (
    f"{_WITH_SILVER} SELECT match_id, game_mode, roster_size FROM chosen"
)


def filter_complete_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep matches that pass roster validation."""
    has_valid_roster = silver.passes_roster_rule(col("game_mode"), col("roster_size"))
    return join_roster_size(spark, data_dir).filter(has_valid_roster)


FILTER_COMPLETE_MATCH_SQL = (
    f"{_WITH_SILVER} SELECT match_id, game_mode, roster_size FROM accepted"
)


def keep_valid_match_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source document key and entry index of each silver player row."""
    entries = silver.get_accepted_entries(_read_merged_matches(spark, data_dir))
    return entries.select("match_id", "participant_id", *_ENTRY_KEY)


KEEP_VALID_MATCH_PLAYERS_SQL = f"""{_WITH_SILVER}
SELECT match_id, participant_id, source_key, entry_index FROM accepted_entries"""


def silver_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the transform job, returning its six counts without writing output."""
    return silver.compute_transform_counts(_read_merged_matches(spark, data_dir))


SILVER_RUN_SUMMARY_SQL = BRONZE_TO_SILVER_SQL


def count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and player entries in the raw store."""
    return parse_documents(read_raw_documents(spark, data_dir), player_columns=()).agg(
        count("*").alias("raw_matches"),
        coalesce(F.sum(array_size("players")), lit(0)).alias("raw_participants"),
    )


COUNT_RAW_SQL = f"SELECT raw_matches, raw_participants FROM ({SILVER_RUN_SUMMARY_SQL})"


def count_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid or duplicate entries, and matches that fail roster validation."""
    return silver_run_summary(spark, data_dir).select(
        "rejected_participants", "rejected_matches"
    )


COUNT_REJECTED_SQL = f"""
SELECT rejected_participants, rejected_matches FROM ({SILVER_RUN_SUMMARY_SQL})"""


def check_silver_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that at least one match is valid, which the transform job requires before writing."""
    passed = (col("silver_matches") > 0).alias("passed")
    return silver_run_summary(spark, data_dir).select("silver_matches", passed)


CHECK_SILVER_NON_EMPTY_SQL = f"""{_WITH_SILVER}
SELECT count(*) AS silver_matches, count(*) > 0 AS passed FROM match_rows"""


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the game creation timestamp, truncated to seconds, to the match history."""
    created_at = times.epoch_to_timestamp(col("game_creation_ms"))
    return read_table(spark, data_dir, "match_history").withColumn(
        "game_created_at", created_at
    )


EPOCH_TO_TIMESTAMP_SQL = """
SELECT *, CASE WHEN game_creation_ms BETWEEN 0 AND 253402300799999
               THEN date_trunc('second', epoch_ms(game_creation_ms)) END AS game_created_at
FROM match_history"""


def derive_game_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC game date, used as the partition key, to the match history."""
    game_date = times.utc_date("game_created_at")
    return epoch_to_timestamp(spark, data_dir).withColumn("game_date", game_date)


DERIVE_GAME_DATE_SQL = f"""
SELECT *, CAST(game_created_at AS DATE) AS game_date FROM ({EPOCH_TO_TIMESTAMP_SQL})"""


def _read_player_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_player_entries(parse_documents(read_raw_documents(spark, data_dir)))


def _read_merged_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.merge_match_documents(
        parse_documents(read_raw_documents(spark, data_dir), player_columns=())
    )


def _read_selected_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_merged_matches(spark, data_dir).filter(col("header").isNotNull())
