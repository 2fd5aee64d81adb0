"""Ingestion steps that select what to fetch: ladder entries, players, match lists and payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from matchlake.functions import text
from matchlake.functions.times import utc_date
from matchlake.operators import discovery
from matchlake.operators.discovery import DEFAULT_COHORT, PAGE_KEY, FULL_LADDER
from matchlake.operators.ordering import top_per_group
from matchlake.plans import runs
from matchlake.queries import common_sql as sql
from matchlake.queries.inputs import create_scratch_store
from matchlake.queries.season import RUN_TIMESTAMP
from matchlake.sources.tables import read_table, read_tables


def filter_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ladder entries to the page that the daily cohort is selected from."""
    return DEFAULT_COHORT.page.entries(read_table(spark, data_dir, "ladder_entries"))


FILTER_LADDER_SQL = """
SELECT DISTINCT * FROM ladder_entries
WHERE queue_type = 'RANKED_SOLO_5x5' AND tier = 'GOLD' AND division = 'I' AND page_no = 1"""


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the daily cohort: the first ten entries on its ladder page."""
    return DEFAULT_COHORT.entries(read_table(spark, data_dir, "ladder_entries"))


SELECT_COHORT_SQL = f"{FILTER_LADDER_SQL} ORDER BY page_position LIMIT 10"


def check_cohort_puuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries among each page's first ten that lack a puuid and would fail a cohort run."""
    entries = read_table(spark, data_dir, "ladder_entries").distinct()
    cohort_size = DEFAULT_COHORT.player_count
    cohorts = top_per_group(
        entries, PAGE_KEY, ["page_position"], cohort_size, "place"
    ).drop("place")
    return discovery.find_entries_without_puuid(cohorts)


CHECK_COHORT_PUUID_SQL = f"""
WITH {sql.ENTRIES_CTE} SELECT * FROM entries
QUALIFY coalesce(puuid, '') = '' AND row_number() OVER (
    PARTITION BY queue_type, tier, division, page_no ORDER BY page_position) <= 10"""


def filter_ranked_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the match history to the ranked solo queue."""
    return discovery.filter_ranked_history(read_table(spark, data_dir, "match_history"))


FILTER_RANKED_QUEUE_SQL = "SELECT * FROM match_history WHERE queue_id = 420"


def recent_matches_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent ranked matches for each player."""
    return discovery.get_recent_matches(filter_ranked_queue(spark, data_dir))


RECENT_MATCHES_PER_PLAYER_SQL = f"""
WITH {sql.RECENT_CTES} SELECT puuid, match_id, CAST(recency AS INTEGER) AS recency FROM recent"""


def cohort_match_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each solo ladder entry to the player's most recent ranked matches."""
    ladder, history = read_tables(spark, data_dir, "ladder_entries", "match_history")
    return discovery.get_match_references(FULL_LADDER.entries(ladder), history)


COHORT_MATCH_REFERENCES_SQL = f"""
WITH {sql.RECENT_CTES} SELECT entries.*, match_id, CAST(recency AS INTEGER) AS recency
FROM entries JOIN recent USING (puuid) WHERE queue_type = 'RANKED_SOLO_5x5' AND puuid <> ''"""


def distinct_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate match IDs per ladder page and number them in first-seen order."""
    return discovery.deduplicate_match_references(
        cohort_match_references(spark, data_dir), per=PAGE_KEY
    )


DISTINCT_MATCH_IDS_SQL = f"""
SELECT queue_type, tier, division, page_no, match_id, row_number() OVER (
           PARTITION BY tier, division, page_no ORDER BY min([page_position, recency]))
           AS seen_order,
       count(*) AS reference_count
FROM ({COHORT_MATCH_REFERENCES_SQL}) GROUP BY queue_type, tier, division, page_no, match_id"""


def skip_existing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches referenced by solo ladder players that are not yet in the raw store."""
    match_keys = cohort_match_references(spark, data_dir).select(
        col("match_id").alias("match_key")
    )
    return create_scratch_store(spark, data_dir).matches.unseen(match_keys.distinct())


SKIP_EXISTING_MATCHES_SQL = f"""
SELECT match_id AS match_key FROM ({COHORT_MATCH_REFERENCES_SQL})
EXCEPT SELECT match_key FROM bronze_matches"""


def attach_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join new matches to their payloads, setting the status to 'missing' if there is none.

    A missing payload causes the daily run to fail.
    """
    payloads = discovery.get_available_payloads(
        read_table(spark, data_dir, "match_payloads")
    )
    joined = skip_existing_matches(spark, data_dir).join(payloads, "match_key", "left")
    return joined.withColumn(
        "status", when(isnull("payload"), "missing").otherwise("found")
    )


ATTACH_PAYLOADS_SQL = f"""
SELECT match_key, payload, if(payload IS NULL, 'missing', 'found') AS status
FROM ({SKIP_EXISTING_MATCHES_SQL}) LEFT JOIN match_payloads ON match_id = match_key"""


def stamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ingestion run metadata to the matches that are not yet in the raw store."""
    return runs.Run.start(RUN_TIMESTAMP, suffix="").stamp(
        skip_existing_matches(spark, data_dir)
    )


STAMP_RUN_SQL = f"""
SELECT *, '20260504T180000Z' AS run_id, TIMESTAMP '2026-05-04 18:00:00' AS ingested_at,
       DATE '2026-05-04' AS ingest_date
FROM ({SKIP_EXISTING_MATCHES_SQL})"""


def resolve_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's game name and tag line to a puuid, or null if no account matches."""
    requests, accounts = read_tables(
        spark, data_dir, "player_requests", "player_accounts"
    )
    resolved = discovery.resolve_accounts(requests, accounts)
    return resolved.select("request_id", "game_name", "tag_line", "puuid")


RESOLVE_ACCOUNT_SQL = """
SELECT request_id, game_name, tag_line, min(puuid) AS puuid
FROM player_requests LEFT JOIN player_accounts USING (game_name, tag_line) GROUP BY ALL"""


def object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the expected object keys for each run-scoped copy, its match and its run manifest."""
    run_copies = read_table(spark, data_dir, "bronze_run_copies")
    return run_copies.withColumn("ingest_date", utc_date("ingested_at")).select(
        "object_name",
        text.run_copy_object_name("match_key").alias("expected_name"),
        text.match_object_name("match_key").alias("permanent_name"),
        text.manifest_object_name().alias("manifest_name"),
    )


OBJECT_KEYS_SQL = f"""
SELECT object_name,
       'match-details/ingest_date=' || CAST({sql.to_utc("ingested_at")} AS DATE) || '/run_id='
           || run_id || '/match_id=' || match_key || '.json' AS expected_name,
       'matches/match_id=' || match_key || '.json' AS permanent_name,
       'ingestion-runs/ingest_date=' || CAST({sql.to_utc("ingested_at")} AS DATE) || '/run_id='
           || run_id || '.json' AS manifest_name
FROM bronze_run_copies"""


def manifest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each past run's manifest to JSON with sorted keys."""
    manifests = read_table(spark, data_dir, "run_manifests")
    return manifests.select("run_id", runs.manifest_json().alias("manifest_json"))


MANIFEST_JSON_SQL = """
SELECT run_id, CAST(to_json(struct_pack(
    completed_at, run_id, skipped_existing, started_at, unique_match_count, unique_match_ids,
    uploaded_new)) AS VARCHAR) AS manifest_json
FROM run_manifests"""
