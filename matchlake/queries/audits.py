"""Audits of the raw stores, the ladders and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import ladder, raw_audit, schema_drift, warehouse_health
from matchlake.queries import common_sql as sql
from matchlake.queries.season import RUN_TIMESTAMP
from matchlake.sources.tables import read_table, read_tables


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile run manifests with the raw store to find failed runs and missing documents."""
    manifests, stored_documents = read_tables(
        spark, data_dir, "run_manifests", "bronze_matches"
    )
    return raw_audit.manifest_audit(manifests, stored_documents)


_LISTED_CTE = """
listed AS (
    SELECT DISTINCT * FROM (
        SELECT run_id, started_at, unnest(unique_match_ids) AS match_key FROM run_manifests)
    WHERE match_key IS NOT NULL)"""
MANIFEST_AUDIT_SQL = f"""
WITH {_LISTED_CTE},
lists AS (
    SELECT run_id, count(*) AS ids,
           count(*) FILTER (match_key NOT IN (SELECT match_key FROM bronze_matches)) AS absent
    FROM listed GROUP BY run_id),
holdings AS (
    SELECT run_id, count(*) AS held, count(*) - count(started_at) AS unlisted
    FROM bronze_matches LEFT JOIN listed USING (run_id, match_key)
    WHERE run_id IS NOT NULL GROUP BY run_id)
SELECT run_id, coalesce(ids, 0) AS listed_ids, coalesce(absent, 0) AS absent_ids,
       coalesce(held, 0) AS stored_by_run, coalesce(unlisted, 0) AS unlisted_documents,
       uploaded_new - stored_by_run AS upload_gap,
       CASE WHEN uploaded_new IS NULL THEN 'no_manifest'
            WHEN absent_ids > 0 OR unlisted_documents > 0 OR upload_gap <> 0 THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM run_manifests LEFT JOIN lists USING (run_id) FULL JOIN holdings USING (run_id)"""


def match_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's ingestion lineage: which runs discovered it and where it is stored."""
    tables = read_tables(
        spark, data_dir, "run_manifests", "bronze_matches", "bronze_run_copies"
    )
    return raw_audit.match_lineage(*tables)


MATCH_LINEAGE_SQL = f"""
WITH {_LISTED_CTE},
lists AS (
    SELECT match_key, count(*) AS runs, min(time) AS first_listed_at, max(time) AS last_listed_at
    FROM (SELECT *, {sql.to_utc("try_cast(started_at AS TIMESTAMPTZ)")} AS time FROM listed)
    GROUP BY match_key),
copies AS (SELECT match_key, count(*) AS held FROM bronze_run_copies GROUP BY match_key)
SELECT match_key, coalesce(runs, 0) AS listing_runs, first_listed_at, last_listed_at,
       {sql.to_utc("ingested_at")} AS stored_at, run_id AS stored_by_run,
       if(ingested_at IS NULL, NULL, 'matches/match_id=' || match_key || '.json') AS object_name,
       coalesce(held, 0) AS run_copies
FROM lists FULL JOIN bronze_matches USING (match_key) FULL JOIN copies USING (match_key)"""


def landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion latency per game date, to show when a date's statistics are complete."""
    return raw_audit.landing_delay(read_table(spark, data_dir, "bronze_matches"))


LANDING_DELAY_SQL = f"""
WITH {sql.STORED_CTE}, {sql.DOCUMENT_CTES},
delays AS (
    SELECT game_date, {sql.to_utc("ingested_at")} AS landed,
           date_diff('second', game_created_at, date_trunc('second', landed)) AS delay
    FROM docs JOIN bronze_matches ON match_key = source_key WHERE game_created_at IS NOT NULL),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY game_date ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY game_date) AS total
    FROM delays)
SELECT game_date, count(*) AS documents, count(*) FILTER (delay > 172800) AS late_documents,
       min(delay) FILTER (place * 2 >= total) AS median_delay_seconds,
       min(delay) FILTER (place * 100 >= total * 95) AS p95_delay_seconds,
       max(delay) AS max_delay_seconds, count(DISTINCT CAST(landed AS DATE)) AS ingest_days
FROM placed GROUP BY game_date"""


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose stored copies differ, although raw documents should be immutable."""
    stores = read_tables(spark, data_dir, "bronze_matches", "bronze_run_copies")
    return raw_audit.conflicting_copies(*stores)


CONFLICTING_COPIES_SQL = f"""
WITH raw AS (
    SELECT match_key AS source_key, payload FROM bronze_matches
    UNION ALL SELECT match_key, payload FROM bronze_run_copies),
{sql.DOCUMENT_CTES},
texts AS (
    SELECT source_key, count(*) AS copies, count(DISTINCT payload) AS distinct_payloads
    FROM raw GROUP BY source_key HAVING distinct_payloads > 1),
headers AS (
    SELECT source_key, count(*) FILTER (NOT readable) AS unreadable_copies,
           count(DISTINCT ({sql.MATCH_COLUMNS})) FILTER (readable) AS header_versions
    FROM docs GROUP BY source_key),
seat_versions AS (
    SELECT source_key,
           count(DISTINCT (puuid, summoner_name, champion_id, won, kills, deaths, assists)) AS n
    FROM player_entries WHERE json_type(entry) = 'OBJECT' GROUP BY source_key, participant_id)
SELECT source_key AS match_key, copies, distinct_payloads, unreadable_copies, header_versions,
       count(n) AS seats, count(*) FILTER (n > 1) AS conflicting_seats
FROM texts JOIN headers USING (source_key) LEFT JOIN seat_versions USING (source_key)
GROUP BY ALL"""


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types of the raw documents by game version."""
    return schema_drift.field_census(read_table(spark, data_dir, "bronze_matches"))


DOCUMENT_SCHEMA_DRIFT_SQL = rf"""
WITH {sql.STORED_CTE}, {sql.DOCUMENT_CTES},
versioned AS (
    SELECT *, count(*) OVER (PARTITION BY game_version) AS total
    FROM (SELECT *, CASE WHEN json_type(body, '$.info.gameVersion') = 'VARCHAR'
                         THEN body ->> '$.info.gameVersion' END AS game_version
          FROM bodies WHERE body IS NOT NULL))
SELECT game_version, regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g') AS field_path,
       CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS leaves, count(DISTINCT source_key) AS document_count,
       count(DISTINCT source_key) / max(total) AS document_share
FROM versioned, json_tree(body) AS node
WHERE node.type NOT IN ('OBJECT', 'ARRAY') GROUP BY ALL"""


def ladder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of players' ranked matches in the raw store for each ladder slice."""
    tables = read_tables(
        spark, data_dir, "ladder_entries", "match_history", "bronze_matches"
    )
    return ladder.coverage(*tables)


LADDER_COVERAGE_SQL = f"""
WITH {sql.RANKED_CTE}
SELECT queue_type, tier, division, count(DISTINCT nullif(e.puuid, '')) AS players,
       count(DISTINCT r.puuid) AS active_players, count(DISTINCT match_id) AS ranked_matches,
       count(DISTINCT match_key) AS stored_matches,
       stored_matches / nullif(ranked_matches, 0) AS coverage,
       active_players - count(DISTINCT r.puuid) FILTER (match_key IS NULL) AS complete_players
FROM ladder_entries e LEFT JOIN ranked r ON r.puuid = nullif(e.puuid, '')
LEFT JOIN bronze_matches ON match_key = match_id
GROUP BY queue_type, tier, division"""


def sample_ladder_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample ten players per ladder slice, independent of page order."""
    return ladder.sample_cohorts(
        read_table(spark, data_dir, "ladder_entries"), RUN_TIMESTAMP.date()
    )


SAMPLE_LADDER_COHORTS_SQL = """
SELECT *, CAST(row_number() OVER (slice ORDER BY sha256('2026-05-04:' || puuid)) AS INTEGER)
           AS draw_order,
       count(*) OVER slice AS slice_players, slice_players / least(slice_players, 10) AS weight
FROM (SELECT DISTINCT queue_type, tier, division, puuid FROM ladder_entries WHERE puuid <> '')
WINDOW slice AS (PARTITION BY queue_type, tier, division) QUALIFY draw_order <= 10"""


def check_ladder_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ladder entries that would fail an ingestion run or fetch a player twice."""
    return ladder.faulty_entries(read_table(spark, data_dir, "ladder_entries"))


CHECK_LADDER_ENTRIES_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT *, if(puuid <> '', 'repeated_player', 'missing_puuid') AS problem,
       if(puuid <> '', count(*) OVER (PARTITION BY queue_type, puuid), NULL) AS listings
FROM entries QUALIFY listings IS DISTINCT FROM 1"""


def crawl_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a snowball crawl: count the hops from the cohort to each player via ranked matches."""
    return ladder.crawl_reach(
        *read_tables(spark, data_dir, "ladder_entries", "match_history")
    )


def check_match_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that are inconsistent across the two warehouse tables or violate game rules."""
    tables = read_tables(spark, data_dir, "warehouse_matches", "warehouse_participants")
    return warehouse_health.match_problems(*tables)


CHECK_MATCH_INTEGRITY_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE}, {sql.DISTINCT_MATCHES_CTE},
facts AS (
    SELECT match_id, count(puuid) AS players, count(g.loaded_at) = 0 AS no_match_row,
           players = 0 AS no_players,
           NOT no_match_row AND coalesce(max(game_mode), 'CLASSIC') = 'CLASSIC'
               AND players NOT IN (0, 10) AS roster_size,
           players > 0 AND count(DISTINCT team_id) FILTER (won) <> 1 AS no_single_winner,
           count(nullif(puuid, 'BOT')) > count(DISTINCT nullif(puuid, 'BOT')) AS repeated_player,
           players > 0 AND NOT no_match_row AND bool_or(
               s.game_date IS DISTINCT FROM g.game_date
               OR s.game_version IS DISTINCT FROM g.game_version
               OR s.game_duration_seconds IS DISTINCT FROM g.game_duration_seconds)
               AS header_mismatch
    FROM seats s FULL JOIN games g USING (match_id) GROUP BY match_id)
SELECT match_id, problem, players
FROM (UNPIVOT facts ON COLUMNS(* EXCLUDE (match_id, players)) INTO NAME problem VALUE applies)
WHERE applies"""


def daily_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per game date and flag missing, unusually low or unusually high volumes."""
    return warehouse_health.daily_volume(
        read_table(spark, data_dir, "warehouse_matches")
    )


DAILY_VOLUME_MONITOR_SQL = f"""
WITH {sql.DISTINCT_MATCHES_CTE},
calendar AS (
    SELECT CAST(unnest(generate_series(min(game_date), max(game_date), INTERVAL 1 DAY)) AS DATE)
        AS game_date FROM games),
days AS (
    SELECT game_date, count(match_id) AS matches
    FROM calendar LEFT JOIN games USING (game_date) GROUP BY game_date)
SELECT *, median(matches) OVER (ORDER BY game_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
           AS baseline,
       CASE WHEN matches = 0 THEN 'missing' WHEN matches < baseline / 2 THEN 'low'
            WHEN matches > baseline * 2 THEN 'high' ELSE 'ok' END AS verdict
FROM days"""
