"""Queries that exercise each storage method by writing an input table and reading it back."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from matchlake.errors import OutputExistsError
from matchlake.functions.text import payload_digest
from matchlake.operators import discovery, gold
from matchlake.plans import ingest, transform
from matchlake.plans.ingest import MatchService
from matchlake.plans.runs import Run
from matchlake.queries import common_sql as sql
from matchlake.queries.gold import (
    CHAMPION_LEADERBOARD_SQL,
    GOLD_CHAMPION_PERFORMANCE_SQL,
    gold_champion_performance,
)
from matchlake.queries.ingestion import INGEST_LADDER_SQL
from matchlake.queries.inputs import create_scratch_store, warehouse_matches
from matchlake.queries.season import RUN_TIMESTAMP
from matchlake.sources import catalog, schemas
from matchlake.sources.partitioned import PartitionedTable
from matchlake.sources.scratch import checkpoint, make_scratch_path
from matchlake.sources.tables import read_table


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse matches partitioned by game date and read them back."""
    return _write_partitioned_table(spark, data_dir, "warehouse_matches").read()


WRITE_PARTITIONED_SQL = f"""
SELECT * REPLACE ({sql.to_utc("game_created_at")} AS game_created_at,
                  {sql.to_utc("loaded_at")} AS loaded_at)
FROM warehouse_matches"""


def write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a match table with deduplicated rows after the default mode rejects the write."""
    table = _write_partitioned_table(spark, data_dir, "warehouse_matches")
    deduplicated = warehouse_matches(spark, data_dir).distinct()
    with suppress(OutputExistsError):
        table.write(deduplicated)
    table.write(deduplicated, mode="overwrite")
    return table.read()


WRITE_MODES_SQL = f"SELECT DISTINCT * FROM ({WRITE_PARTITIONED_SQL})"


def scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per game date, a partition column stored only in the directory names."""
    participants = _write_partitioned_table(
        spark, data_dir, "warehouse_participants"
    ).read()
    return participants.groupBy("game_date").agg(count("*").alias("row_count"))


SCAN_PARTITIONED_SQL = """
SELECT game_date, count(*) AS row_count FROM warehouse_participants GROUP BY game_date"""


def load_replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the match catalog table over partitioned files and read it back."""
    table_name = catalog.SILVER_MATCHES_TABLE
    transform.load_tables(
        {table_name: _write_partitioned_table(spark, data_dir, "warehouse_matches")}
    )
    return checkpoint(spark.table(table_name).select(*schemas.WAREHOUSE_MATCHES))


LOAD_REPLACE_TABLE_SQL = WRITE_PARTITIONED_SQL


def scan_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the participants table with the load job and run the leaderboard SQL against it."""
    table = _write_partitioned_table(spark, data_dir, "warehouse_participants")
    transform.load_tables({catalog.SILVER_PARTICIPANTS_TABLE: table})
    return checkpoint(gold.champion_leaderboard(spark))


SCAN_NAMED_TABLE_SQL = CHAMPION_LEADERBOARD_SQL


def materialize_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold catalog table and count its rows and source player rows per date."""
    return (
        gold_champion_performance(spark, data_dir)
        .groupBy("game_date")
        .agg(count("*").alias("gold_rows"), F.sum("player_games").alias("player_games"))
    )


MATERIALIZE_GOLD_SQL = f"""
SELECT game_date, count(*) AS gold_rows, CAST(sum(player_games) AS BIGINT) AS player_games
FROM ({GOLD_CHAMPION_PERFORMANCE_SQL}) GROUP BY game_date"""


def land_raw_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all match payloads idempotently and report each as new, skipped or missing."""
    payloads = read_table(spark, data_dir, "match_payloads")
    store = create_scratch_store(spark, data_dir)
    result = ingest.land_matches(
        payloads.select("match_id"), payloads, store, Run.start(RUN_TIMESTAMP)
    )
    return result.with_fingerprints().drop("payload_bytes")


LAND_RAW_ONCE_SQL = f"""
WITH wanted AS (SELECT match_id FROM match_payloads), {sql.LANDED_CTE}
SELECT match_id, status, sha256(payload) AS payload_sha256 FROM landed"""


def land_raw_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all match payloads as run-scoped copies without checking for existing matches."""
    payloads = read_table(spark, data_dir, "match_payloads")
    store = create_scratch_store(spark, data_dir)
    run = Run.start(RUN_TIMESTAMP, suffix="")
    copies = ingest.land_run_copies(payloads.select("match_id"), payloads, store, run)
    return copies.select(
        "object_name", "match_key", payload_digest().alias("payload_sha256")
    )


LAND_RAW_BY_RUN_SQL = """
SELECT 'match-details/ingest_date=2026-05-04/run_id=20260504T180000Z/match_id=' || match_id
           || '.json' AS object_name,
       match_id AS match_key, sha256(payload) AS payload_sha256
FROM match_payloads WHERE payload IS NOT NULL"""


def ingestion_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full solo ladder and return the player count with totals from the run log."""
    store = create_scratch_store(spark, data_dir)
    result = ingest.ingest_ladder(
        MatchService.read(spark, data_dir), store, Run.start(RUN_TIMESTAMP)
    )
    return store.run_log.read().agg(
        lit(result.totals["players"]).cast("bigint").alias("players"),
        coalesce(F.sum("reference_count"), lit(0)).alias("reference_count"),
        *ingest.status_count_aggregates(),
    )


INGESTION_TALLY_SQL = f"""
SELECT (SELECT count(DISTINCT puuid) FROM ladder_entries
        WHERE queue_type = 'RANKED_SOLO_5x5' AND puuid <> '') AS players,
       CAST(coalesce(sum(reference_count), 0) AS BIGINT) AS reference_count,
       count(*) AS unique_match_count, count(*) FILTER (status = 'new') AS uploaded_new,
       count(*) FILTER (status = 'skipped') AS skipped_existing,
       count(*) FILTER (status = 'missing') AS missing
FROM ({INGEST_LADDER_SQL})"""


def write_run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingestion and read back its JSON manifest, excluding the completion time."""
    service = MatchService.read(spark, data_dir)
    store = create_scratch_store(spark, data_dir)
    run = Run.start(RUN_TIMESTAMP, suffix="")
    ingest.ingest_cohort(service, store, run, discovery.DEFAULT_COHORT, strict=False)
    return store.manifests.read(run.ingest_date, run.run_id).drop(
        "completed_at", "part"
    )


WRITE_RUN_MANIFEST_SQL = f"""
WITH {sql.COHORT_CTES}, {sql.LANDED_CTE}
SELECT '20260504T180000Z' AS run_id, count(*) FILTER (status = 'skipped') AS skipped_existing,
       '2026-05-04T18:00:00+00:00' AS started_at, count(*) AS unique_match_count,
       coalesce(list(match_id ORDER BY seen_order), []) AS unique_match_ids,
       count(*) FILTER (status = 'new') AS uploaded_new
FROM landed"""


def _write_partitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> PartitionedTable:
    table = PartitionedTable(
        spark, make_scratch_path(spark, name), schemas.INPUT_TABLES[name]
    )
    table.write(read_table(spark, data_dir, name))
    return table
