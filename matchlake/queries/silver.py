"""Queries that build the silver tables from raw documents and quarantine rejected records."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from matchlake.errors import NoValidMatchError, OutputExistsError
from matchlake.functions.text import null_if_empty
from matchlake.game import FULL_ROSTER
from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.operators.silver import (
    build_match_rows,
    build_participant_rows,
    merge_match_documents,
)
from matchlake.plans import transform
from matchlake.queries import common_sql as sql
from matchlake.queries.inputs import read_raw_documents, create_scratch_silver
from matchlake.session import SMALL_FILE_SETTINGS, run_in_parallel, session_settings
from matchlake.sources import catalog, schemas
from matchlake.sources.documents import parse_documents
from matchlake.sources.partitioned import PartitionedTable
from matchlake.sources.raw_input import read_json_files, write_json_files
from matchlake.sources.scratch import checkpoint, materialize, make_scratch_path
from matchlake.sources.tables import read_parquet, read_table, create_single_row_df


def scan_match_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw store as one JSON file per match and read back the unvalidated headers."""
    json_dir = make_scratch_path(spark, "json")
    write_json_files(read_raw_documents(spark, data_dir), json_dir)
    headers = parse_documents(
        read_json_files(spark, json_dir), player_columns=()
    ).select(
        "readable",
        *schemas.SILVER_MATCHES,
        array_size("players").alias("player_entries"),
    )
    with session_settings(spark, SMALL_FILE_SETTINGS):
        return checkpoint(headers)


SCAN_MATCH_JSON_SQL = rf"""
WITH raw AS (
    SELECT match_key AS source_key, payload FROM bronze_matches
    WHERE regexp_matches(payload, '\S')),
{sql.DOCUMENT_CTES}
SELECT readable, {sql.MATCH_COLUMNS}, CAST(len(player_list) AS INTEGER) AS player_entries
FROM docs"""


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job over the whole raw store and return its six record counts."""
    try:
        counts = transform.bronze_to_silver(
            read_raw_documents(spark, data_dir), create_scratch_silver(spark)
        )
    except NoValidMatchError as error:
        counts = error.counts
    return create_single_row_df(
        spark, counts, schemas.to_ddl(dict.fromkeys(counts, "bigint"))
    )


BRONZE_TO_SILVER_SQL = f"""
WITH {sql.STORED_SILVER_CTES}
SELECT (SELECT count(*) FROM raw) AS raw_matches,
       (SELECT count(*) FROM player_entries) AS raw_participants,
       (SELECT count(*) FROM player_entries) - (SELECT count(*) FROM winners)
           AS rejected_participants,
       (SELECT count(*) FROM chosen) - (SELECT count(*) FROM accepted) AS rejected_matches,
       (SELECT count(*) FROM match_rows) AS silver_matches,
       (SELECT count(*) FROM player_rows) AS silver_participants"""


def silver_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back one validated, typed row per match, partitioned by date."""
    table = create_scratch_silver(spark).matches
    documents = parse_documents(read_raw_documents(spark, data_dir), player_columns=())
    table.write(build_match_rows(merge_match_documents(documents)))
    return table.read()


SILVER_MATCHES_SQL = f"WITH {sql.STORED_SILVER_CTES} SELECT * FROM match_rows"


def silver_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back one validated row per match participant, with three derived metrics."""
    table = create_scratch_silver(spark).participants
    table.write(
        build_participant_rows(
            merge_match_documents(parse_documents(read_raw_documents(spark, data_dir)))
        )
    )
    return table.read()


SILVER_PARTICIPANTS_SQL = f"WITH {sql.STORED_SILVER_CTES} SELECT * FROM player_rows"


def silver_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back one row per match and team, with its result, bans and objectives."""
    tables = create_scratch_silver(spark)
    transform.write_teams(read_raw_documents(spark, data_dir), tables)
    return tables.teams.read()


SILVER_TEAMS_SQL = (
    f"WITH {sql.STORED_SILVER_CTES}, {sql.TEAM_CTES} SELECT * FROM team_rows"
)


def silver_from_run_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver participants by merging the duplicate documents in the run-scoped store."""
    tables = create_scratch_silver(spark)
    with suppress(NoValidMatchError):
        transform.bronze_to_silver(
            read_raw_documents(spark, data_dir, "bronze_run_copies"), tables
        )
    return tables.participants.read()


SILVER_FROM_RUN_COPIES_SQL = (
    f"WITH {sql.RUN_COPY_SILVER_CTES} SELECT * FROM player_rows"
)


def silver_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per table and date after an initial write, a rejected rewrite and an overwrite."""
    tables = create_scratch_silver(spark)

    def write_and_count(stage: str, source_table: str, mode: str) -> DataFrame:
        with suppress(OutputExistsError, NoValidMatchError):
            transform.bronze_to_silver(
                read_raw_documents(spark, data_dir, source_table), tables, mode
            )
        date_dfs = [
            table.read().select(lit(name).alias("table_name"), "game_date")
            for name, table in tables.by_name().items()
        ]
        grouped = union_by_name(*date_dfs).groupBy(
            lit(stage).alias("stage"), "table_name", "game_date"
        )
        return checkpoint(grouped.agg(count("*").alias("row_count")))

    return union_by_name(
        write_and_count("first", "bronze_matches", "error"),
        write_and_count("refused", "bronze_run_copies", "error"),
        write_and_count("overwritten", "bronze_run_copies", "overwrite"),
    )


_ROWS_PER_DATE_SQL = """
SELECT 'silver_matches' AS table_name, game_date, count(*) AS row_count
FROM match_rows GROUP BY game_date
UNION ALL SELECT 'silver_participants', game_date, count(*) FROM player_rows GROUP BY game_date"""
SILVER_WRITE_MODES_SQL = f"""
SELECT unnest(['first', 'refused']) AS stage, *
FROM (WITH {sql.STORED_SILVER_CTES} {_ROWS_PER_DATE_SQL})
UNION ALL SELECT 'overwritten', * FROM (WITH {sql.RUN_COPY_SILVER_CTES} {_ROWS_PER_DATE_SQL})"""


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the run-scoped store into silver and return each match with its merge action."""
    tables = create_scratch_silver(spark)
    with suppress(NoValidMatchError):
        transform.bronze_to_silver(read_raw_documents(spark, data_dir), tables)
    actions = transform.upsert_silver(
        read_raw_documents(spark, data_dir, "bronze_run_copies"), tables
    )
    return (
        tables.matches_with_totals()
        .join(actions, "match_id", "left")
        .fillna({"action": "kept"})
        .select(
            *(
                "match_id",
                "action",
                "game_date",
                "game_version",
                "game_duration_seconds",
            ),
            *("players", "assists"),
        )
    )


_WHOLE_MATCHES_SQL = """
SELECT m.match_id, m AS match_row, list(p ORDER BY p.participant_id) AS roster,
       count(p.match_id) AS players, CAST(coalesce(sum(p.assists), 0) AS BIGINT) AS assists
FROM match_rows m LEFT JOIN player_rows p ON p.match_id = m.match_id GROUP BY 1, 2"""
SILVER_UPSERT_SQL = f"""
WITH stored AS (WITH {sql.STORED_SILVER_CTES} {_WHOLE_MATCHES_SQL}),
fetched AS (WITH {sql.RUN_COPY_SILVER_CTES} {_WHOLE_MATCHES_SQL}),
merged AS (
    SELECT match_id, coalesce(f.match_row, s.match_row) AS final,
           CASE WHEN s.players IS NULL THEN 'inserted' WHEN f.players IS NULL THEN 'kept'
                WHEN s.match_row IS NOT DISTINCT FROM f.match_row
                     AND s.roster IS NOT DISTINCT FROM f.roster THEN 'unchanged'
                ELSE 'updated' END AS action,
           coalesce(f.players, s.players) AS players, coalesce(f.assists, s.assists) AS assists
    FROM stored s FULL JOIN fetched f USING (match_id))
SELECT match_id, action, final.game_date, final.game_version, final.game_duration_seconds,
       players, assists
FROM merged"""


def load_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both catalog tables twice from Parquet directories and return their totals per date."""
    warehouse_dir = make_scratch_path(spark, "warehouse")
    source_tables = {
        catalog.SILVER_MATCHES_TABLE: "warehouse_matches",
        catalog.SILVER_PARTICIPANTS_TABLE: "warehouse_participants",
    }
    tables, write_tasks = {}, []
    for name, source_table in source_tables.items():
        tables[name] = PartitionedTable(
            spark, f"{warehouse_dir}/{name}", schemas.INPUT_TABLES[source_table]
        )
        write_tasks.append(
            partial(tables[name].write, read_table(spark, data_dir, source_table))
        )
    run_in_parallel(spark, *write_tasks)
    transform.load_tables(tables)
    transform.load_tables(tables)

    loaded_rows = union_by_name(
        *[spark.table(name).withColumn("table_name", lit(name)) for name in tables]
    )
    # Checkpoint the totals now because the next load replaces the catalog tables.
    return checkpoint(
        loaded_rows.groupBy("table_name", "game_date").agg(
            count("*").alias("row_count"),
            count_distinct("match_id").alias("match_count"),
            F.sum("game_duration_seconds").alias("duration_sum"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


LOAD_SILVER_TABLES_SQL = f"""
SELECT table_name, game_date, count(*) AS row_count, count(DISTINCT match_id) AS match_count,
       CAST(sum(game_duration_seconds) AS BIGINT) AS duration_sum,
       max({sql.to_utc("loaded_at")}) AS last_loaded_at
FROM (SELECT 'silver_matches' AS table_name, * FROM warehouse_matches
      UNION ALL BY NAME SELECT 'silver_participants' AS table_name, * FROM warehouse_participants)
GROUP BY table_name, game_date"""


def quarantine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw document that produces no silver match row, with its rejection reason."""
    quarantine_path = make_scratch_path(spark, "quarantine")
    rejected = transform.quarantine_documents(
        read_raw_documents(spark, data_dir), quarantine_path
    )
    return rejected.withColumnRenamed("source_key", "match_key").drop("payload")


QUARANTINE_DOCUMENTS_SQL = f"""
WITH {sql.STORED_SILVER_CTES}
SELECT source_key AS match_key,
       CASE WHEN NOT d.readable THEN 'unreadable'
            WHEN coalesce(d.match_id, '') = '' THEN 'no_match_id'
            WHEN coalesce(d.game_duration_seconds, 0) <= 0 THEN 'bad_duration'
            WHEN roster_size IS NULL THEN 'duplicate' ELSE 'bad_roster' END AS reason,
       nullif(d.match_id, '') AS match_id, d.game_mode, d.game_duration_seconds, roster_size
FROM docs d LEFT JOIN chosen USING (source_key)
WHERE source_key NOT IN (SELECT source_key FROM accepted)"""


def quarantine_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw player entry excluded from silver, with its rejection reason."""
    quarantine_path = make_scratch_path(spark, "quarantine")
    rejected = transform.quarantine_entries(
        read_raw_documents(spark, data_dir), quarantine_path
    )
    return rejected.withColumnRenamed("source_key", "match_key")


QUARANTINE_PARTICIPANTS_SQL = f"""
WITH {sql.STORED_SILVER_CTES}
SELECT source_key AS match_key, entry_index,
       CASE WHEN coalesce(e.match_id, '') = '' THEN 'no_match_id'
            WHEN coalesce(e.puuid, '') = '' THEN 'no_puuid'
            WHEN coalesce(e.champion_name, '') = '' THEN 'no_champion_name'
            WHEN (e.kills >= 0 AND e.deaths >= 0 AND e.assists >= 0) IS NOT TRUE
                THEN 'bad_combat_stats'
            WHEN w.match_id IS NULL THEN 'duplicate' ELSE 'match_rejected' END AS reason,
       nullif(e.match_id, '') AS match_id, e.participant_id, nullif(e.puuid, '') AS puuid
FROM player_entries e LEFT JOIN winners w USING (source_key, entry_index)
WHERE w.match_id IS NULL OR w.match_id NOT IN (SELECT match_id FROM accepted)"""


def reparse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the quarantine, allowing nine-player rosters, and return each document's status."""
    raw_documents = read_raw_documents(spark, data_dir)
    tables = create_scratch_silver(spark)
    quarantine_path = make_scratch_path(spark, "quarantine")
    with suppress(NoValidMatchError):
        transform.bronze_to_silver(raw_documents, tables)
    old_reasons = transform.quarantine_documents(raw_documents, quarantine_path).select(
        "source_key", "reason"
    )
    old_reasons = materialize(old_reasons.toDF("source_key", "old_reason"), "reasons")
    transform.reparse_quarantine(
        quarantine_path, tables, roster=(FULL_ROSTER - 1, FULL_ROSTER)
    )
    new_reasons = read_parquet(
        spark, quarantine_path, schemas.QUARANTINED_DOCUMENTS
    ).select("source_key", "reason")

    headers = parse_documents(raw_documents, player_columns=None)
    documents = (
        headers.select("source_key", null_if_empty("match_id").alias("match_id"))
        .join(old_reasons, "source_key", "left")
        .join(new_reasons.toDF("source_key", "new_reason"), "source_key", "left")
        .withColumn("supplied", when(isnull("new_reason"), col("match_id")))
    )
    matches = tables.matches_with_totals().withColumnRenamed("match_id", "supplied")
    status = (
        when(isnull("old_reason"), "kept")
        .when(isnull("new_reason"), "admitted")
        .otherwise("quarantined")
    )
    return skew_safe_join(documents, matches, ["supplied"], "left").select(
        col("source_key").alias("match_key"),
        status.alias("status"),
        *("old_reason", "new_reason", "match_id", "game_date", "players", "assists"),
    )


REPARSE_QUARANTINE_SQL = f"""
WITH {sql.STORED_SILVER_CTES}, refused AS ({QUARANTINE_DOCUMENTS_SQL})
SELECT d.source_key AS match_key,
       CASE WHEN reason IS NULL THEN 'kept' WHEN c.match_id IS NULL THEN 'quarantined'
            ELSE 'admitted' END AS status,
       reason AS old_reason, if(c.match_id IS NULL, reason, NULL) AS new_reason,
       nullif(d.match_id, '') AS match_id, c.game_date, c.roster_size AS players,
       if(c.match_id IS NULL, NULL, (SELECT CAST(coalesce(sum(assists), 0) AS BIGINT)
                                     FROM winners WHERE match_id = c.match_id)) AS assists
FROM docs d LEFT JOIN refused ON match_key = d.source_key
LEFT JOIN (SELECT * FROM chosen WHERE game_mode <> 'CLASSIC' OR roster_size IN (9, 10)) c
    ON c.source_key = d.source_key"""
