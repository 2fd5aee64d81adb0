"""Ingestion into a store seeded from ``bronze_matches``, and raw store maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, when

from matchlake.functions.text import match_object_name, payload_digest
from matchlake.functions.times import utc_date
from matchlake.operators.discovery import LadderFilter
from matchlake.operators.joins import key_filter, skew_safe_join, union_by_name
from matchlake.operators.ordering import with_row_number
from matchlake.plans import backfill, ingest, run_copies, upkeep
from matchlake.plans.ingest import MatchService
from matchlake.plans.runs import Run, manifest_json
from matchlake.queries import common_sql as sql
from matchlake.queries.inputs import create_scratch_store
from matchlake.queries.season import FIRST_RUN_DATE, LAST_RUN_DATE, RUN_TIMESTAMP
from matchlake.session import SMALL_FILE_SETTINGS, run_in_parallel, session_settings
from matchlake.sources.raw_store import RawStore
from matchlake.sources.run_files import write_run_files
from matchlake.sources.scratch import materialize, make_scratch_path
from matchlake.sources.tables import read_table, read_tables


def ingest_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily cohort ingestion and return each match's discovery order and status."""
    store = create_scratch_store(spark, data_dir)
    service = MatchService.read(spark, data_dir)
    result = ingest.ingest_cohort(
        service, store, Run.start(RUN_TIMESTAMP), strict=False
    )
    return result.with_fingerprints().select(
        *result.matches.columns,
        match_object_name("match_id").alias("object_name"),
        "payload_sha256",
    )


INGEST_COHORT_SQL = f"""
WITH {sql.COHORT_CTES}, {sql.LANDED_CTE}
SELECT match_id, seen_order, reference_count, status,
       'matches/match_id=' || match_id || '.json' AS object_name, sha256(payload) AS payload_sha256
FROM landed"""


def ingest_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every solo-ladder player's recent matches and return each match's status."""
    store = create_scratch_store(spark, data_dir)
    result = ingest.ingest_ladder(
        MatchService.read(spark, data_dir), store, Run.start(RUN_TIMESTAMP)
    )
    return result.with_fingerprints().drop("seen_order")


INGEST_LADDER_SQL = f"""
WITH {sql.RECENT_CTES},
wanted AS (
    SELECT match_id, count(*) AS reference_count FROM recent
    WHERE puuid <> '' AND puuid IN (SELECT puuid FROM entries WHERE queue_type = 'RANKED_SOLO_5x5')
    GROUP BY match_id),
{sql.LANDED_CTE}
SELECT match_id, reference_count, status, strlen(payload) AS payload_bytes,
       sha256(payload) AS payload_sha256
FROM landed"""


def record_ladder_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full ladder and return the manifest's match IDs, their order and the run totals."""
    store = create_scratch_store(spark, data_dir)
    run = Run.start(RUN_TIMESTAMP, suffix="0000002a")
    ingest.ingest_ladder(MatchService.read(spark, data_dir), store, run)
    exploded_ids = posexplode("unique_match_ids").alias("index", "match_id")
    manifest_entries = store.manifests.read(run.ingest_date, run.run_id).select(
        "run_id", "part", exploded_ids
    )
    seen_order = col("part") * ingest.MANIFEST_PART_IDS + col("index") + 1
    return skew_safe_join(manifest_entries, store.run_totals.read(), ["run_id"]).select(
        *("match_id", seen_order.alias("seen_order"), "players", "unique_match_count"),
        *("uploaded_new", "skipped_existing", col("missing").alias("missing_payloads")),
        "manifest_location",
    )


RECORD_LADDER_RUN_SQL = f"""
WITH {sql.RECENT_CTES},
solo AS (SELECT * FROM entries WHERE queue_type = 'RANKED_SOLO_5x5' AND puuid <> ''),
wanted AS (
    SELECT match_id, row_number() OVER (
        ORDER BY min((tier, division, page_no, page_position, recency))) AS seen_order
    FROM solo JOIN recent USING (puuid) GROUP BY match_id),
{sql.LANDED_CTE}
SELECT match_id, seen_order, (SELECT count(DISTINCT puuid) FROM solo) AS players,
       count(*) OVER () AS unique_match_count,
       count(*) FILTER (status = 'new') OVER () AS uploaded_new,
       count(*) FILTER (status = 'skipped') OVER () AS skipped_existing,
       count(*) FILTER (status = 'missing') OVER () AS missing_payloads,
       'ingestion-runs/ingest_date=2026-05-04/run_id=20260504T180000Z-0000002a.json'
           AS manifest_location
FROM landed"""


def ingest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each requested player's latest matches in one run, reporting any failure reasons."""
    return ingest.ingest_players(
        MatchService.read(spark, data_dir),
        read_table(spark, data_dir, "player_requests"),
        RawStore(spark, make_scratch_path(spark, "raw")),
        Run.start(RUN_TIMESTAMP, suffix=""),
    )


INGEST_PLAYERS_SQL = """
WITH lists AS (
    SELECT puuid, match_id, row_number() OVER (
        PARTITION BY puuid ORDER BY game_creation_ms DESC NULLS LAST, match_id DESC) AS recency
    FROM (SELECT DISTINCT * FROM match_history)),
requests AS (
    SELECT request_id, coalesce(match_count, 3) AS wanted, min(puuid) AS puuid
    FROM player_requests LEFT JOIN player_accounts USING (game_name, tag_line) GROUP BY ALL)
SELECT request_id, l.match_id, r.puuid,
       CASE WHEN wanted NOT BETWEEN 1 AND 5 THEN 'bad_count'
            WHEN r.puuid IS NULL THEN 'unknown_account' WHEN l.match_id IS NULL THEN 'no_matches'
            WHEN payload IS NULL THEN 'missing_payload' ELSE 'stored' END AS status,
       CASE WHEN payload IS NOT NULL THEN 'match-details/ingest_date=2026-05-04/'
            || 'run_id=20260504T180000Z/match_id=' || l.match_id || '.json' END AS object_name,
       sha256(payload) AS payload_sha256
FROM requests r LEFT JOIN lists l ON l.puuid = r.puuid AND recency <= wanted AND wanted <= 5
LEFT JOIN match_payloads p ON p.match_id = l.match_id"""


def ingest_overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two divisions concurrently into one store.

    For each new match, report which divisions requested it and which one wrote it.
    """
    service = MatchService.read(spark, data_dir)
    store = create_scratch_store(spark, data_dir)

    def ingest_division(division: str) -> DataFrame:
        ladder_filter = LadderFilter(tier="GOLD", division=division)
        result = ingest.ingest_ladder(
            service, store, Run.start(RUN_TIMESTAMP), ladder_filter
        )
        return result.matches.withColumn("division", lit(division))

    results = union_by_name(
        *run_in_parallel(
            spark, lambda: ingest_division("I"), lambda: ingest_division("II")
        )
    )
    divisions_by_match = results.groupBy("match_id").agg(
        when(count("*") > 1, "both").otherwise(F.min("division")).alias("wanted_by"),
        F.min(when(col("status") == "new", col("division"))).alias("stored_by"),
    )
    documents = store.matches.read().withColumnRenamed("match_key", "match_id")
    return (
        documents.select("match_id", payload_digest().alias("digest"))
        .join(divisions_by_match.filter(col("stored_by").isNotNull()), "match_id")
        .groupBy("match_id", "wanted_by")
        .agg(
            count("*").alias("stored_copies"),
            F.min("digest").alias("payload_sha256"),
            F.min("stored_by").alias("stored_by"),
        )
    )


def write_run_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one run per ladder page, write its manifest, and return its counts and manifest JSON."""
    ladder, history = read_tables(spark, data_dir, "ladder_entries", "match_history")
    runs = backfill.write_page_manifests(
        ladder, history, create_scratch_store(spark, data_dir), RUN_TIMESTAMP
    )
    return runs.select(
        *(
            "tier",
            "division",
            "page_no",
            "players",
            "reference_count",
            "unique_match_ids",
        ),
        *("unique_match_count", "uploaded_new", "skipped_existing", "run_id"),
        manifest_json().alias("manifest_json"),
    )


WRITE_RUN_MANIFESTS_SQL = f"""
WITH {sql.RECENT_CTES},
solo AS (
    SELECT *, dense_rank() OVER (ORDER BY tier, division, page_no) AS run_no
    FROM entries WHERE queue_type = 'RANKED_SOLO_5x5'),
wanted AS (
    SELECT run_no, match_id, min([page_position, recency]) AS seen, count(*) AS refs,
           run_no = min(run_no) OVER (PARTITION BY match_id)
               AND match_id NOT IN (SELECT match_key FROM bronze_matches) AS is_new
    FROM solo JOIN recent USING (puuid) WHERE puuid <> '' GROUP BY run_no, match_id),
runs AS (
    SELECT tier, division, page_no, players,
           CAST(coalesce(sum(refs), 0) AS BIGINT) AS reference_count,
           coalesce(list(match_id ORDER BY seen) FILTER (refs > 0), []) AS unique_match_ids,
           count(match_id) AS unique_match_count, count(*) FILTER (is_new) AS uploaded_new,
           count(*) FILTER (NOT is_new) AS skipped_existing,
           printf('20260504T180000Z-%08x', run_no) AS run_id
    FROM (SELECT run_no, tier, division, page_no, count(*) FILTER (puuid <> '') AS players
          FROM solo GROUP BY ALL) LEFT JOIN wanted USING (run_no)
    GROUP BY run_no, tier, division, page_no, players)
SELECT *, CAST(json_object(
    'completed_at', '2026-05-04T18:00:00+00:00', 'run_id', run_id,
    'skipped_existing', skipped_existing, 'started_at', '2026-05-04T18:00:00+00:00',
    'unique_match_count', unique_match_count, 'unique_match_ids', unique_match_ids,
    'uploaded_new', uploaded_new) AS VARCHAR) AS manifest_json
FROM runs"""


def ingest_daily_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion counts for a season of daily runs over Gold I players."""
    ladder, history = read_tables(spark, data_dir, "ladder_entries", "match_history")
    players = LadderFilter(tier="GOLD", division="I").players(ladder)
    return backfill.compute_daily_run_counts(
        players, history, FIRST_RUN_DATE, LAST_RUN_DATE
    )


INGEST_DAILY_CATCHUP_SQL = f"""
WITH {sql.RANKED_CTE},
runs AS (SELECT DATE '2026-01-01' + CAST(day AS INTEGER) AS run_date FROM range(121) days(day)),
seen AS (
    SELECT run_date, puuid, match_id
    FROM runs JOIN ranked ON game_creation_ms < epoch_ms(run_date + INTERVAL 18 HOUR)
    WHERE puuid <> '' AND puuid IN (
        SELECT puuid FROM ladder_entries
        WHERE queue_type = 'RANKED_SOLO_5x5' AND tier = 'GOLD' AND division = 'I')
    QUALIFY row_number() OVER (
        PARTITION BY run_date, puuid ORDER BY game_creation_ms DESC, match_id DESC) <= 20)
SELECT run_date, count(DISTINCT puuid) AS players_with_matches, count(puuid) AS reference_count,
       count(DISTINCT match_id) AS unique_match_count,
       count(DISTINCT match_id) FILTER (run_date = first_run) AS uploaded_new,
       count(DISTINCT match_id) FILTER (run_date > first_run) AS skipped_existing
FROM runs LEFT JOIN (SELECT *, min(run_date) OVER (PARTITION BY match_id) AS first_run FROM seen)
     USING (run_date)
GROUP BY run_date"""


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known matches missing from both raw stores, ranked by backfill priority."""
    history, ladder = read_tables(spark, data_dir, "match_history", "ladder_entries")
    stored_matches = union_by_name(
        *read_tables(spark, data_dir, "bronze_matches", "bronze_run_copies")
    )
    return backfill.pending_downloads(history, stored_matches, ladder)


PENDING_DOWNLOADS_SQL = """
SELECT *, row_number() OVER (
    ORDER BY ladder_players DESC, game_creation_ms DESC NULLS LAST, match_id) AS fetch_order
FROM (SELECT match_id, count(DISTINCT puuid) AS players,
             count(DISTINCT puuid) FILTER (puuid IN (
                 SELECT puuid FROM ladder_entries WHERE queue_type = 'RANKED_SOLO_5x5'))
                 AS ladder_players,
             max(game_creation_ms) AS game_creation_ms
      FROM match_history
      WHERE match_id NOT IN (SELECT match_key FROM bronze_matches
                             UNION ALL SELECT match_key FROM bronze_run_copies)
      GROUP BY match_id)"""


def merge_run_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge run-scoped copies into the insert-only store and return each copy's merge status."""
    copies = read_table(spark, data_dir, "bronze_run_copies")
    return run_copies.merge_run_copies(copies, create_scratch_store(spark, data_dir))


MERGE_RUN_COPIES_SQL = """
SELECT object_name, match_key,
       CASE WHEN b.payload IS NOT NULL THEN 'skipped_existing'
            WHEN row_number() OVER arrival = 1 THEN 'stored' ELSE 'skipped_repeat' END AS verdict,
       c.payload = coalesce(b.payload, first_value(c.payload) OVER arrival) AS same_as_stored
FROM bronze_run_copies c LEFT JOIN bronze_matches b USING (match_key)
WINDOW arrival AS (PARTITION BY match_key ORDER BY c.ingested_at, object_name)"""


def expire_run_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the 90-day retention policy to superseded copies.

    Return retained and expired copy counts and bytes per ingest date.
    """
    copies = read_table(spark, data_dir, "bronze_run_copies")
    return run_copies.expire_run_copies(
        copies, make_scratch_path(spark, "retention"), RUN_TIMESTAMP
    )


EXPIRE_RUN_COPIES_SQL = f"""
SELECT ingest_date, count(*) FILTER (NOT expired) AS kept_copies,
       count(*) FILTER (expired) AS expired_copies,
       CAST(sum(if(expired, 0, size)) AS BIGINT) AS kept_bytes,
       CAST(sum(if(expired, size, 0)) AS BIGINT) AS freed_bytes
FROM (SELECT CAST({sql.to_utc("ingested_at")} AS DATE) AS ingest_date, strlen(payload) AS size,
             {sql.to_utc("ingested_at")} <= TIMESTAMP '2026-05-04 18:00:00' - INTERVAL 90 DAY
             AND row_number() OVER (
                 PARTITION BY match_key ORDER BY ingested_at DESC, object_name DESC) > 1 AS expired
      FROM bronze_run_copies)
GROUP BY ingest_date"""


def compact_raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a store seeded with one file per run and report each document's resulting file."""
    store = RawStore(spark, make_scratch_path(spark, "raw"))
    write_run_files(
        read_table(spark, data_dir, "bronze_matches"), f"{store.matches.path}/commit=1"
    )
    with session_settings(spark, SMALL_FILE_SETTINGS):
        upkeep.compact(store)
    documents = store.matches.stored_files().withColumn(
        "payload_sha256", payload_digest()
    )
    documents = materialize(documents.drop("payload"), "digests")
    documents = with_row_number(
        documents, ["ingest_date"], upkeep.WRITE_ORDER, "write_order"
    )
    return documents.select(
        *("match_key", "run_id", "ingested_at", "ingest_date"),
        *("write_order", "payload_sha256", "file_name"),
    )


def repair_raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair missing or corrupt documents and report their recovery sources and old and new digests."""
    table_names = (
        "bronze_matches",
        "run_manifests",
        "bronze_run_copies",
        "match_payloads",
    )
    stored_matches, *recovery_tables = read_tables(spark, data_dir, *table_names)
    repaired_store = RawStore(spark, make_scratch_path(spark, "raw"))
    report = upkeep.repair(
        stored_matches, *recovery_tables, repaired_store, Run.start(RUN_TIMESTAMP)
    )
    filter_affected = key_filter(report.select("match_key"))
    for digest_col, documents in (
        ("old_sha256", stored_matches),
        ("new_sha256", repaired_store.matches.read()),
    ):
        digests = filter_affected(documents).select(
            "match_key", payload_digest().alias(digest_col)
        )
        report = report.join(digests, "match_key", "left")
    return report


_OWN_ID = """CASE WHEN json_valid(payload) THEN trim(payload ->> '$.metadata.matchId', ' ') END"""
REPAIR_RAW_STORE_SQL = f"""
WITH problems AS (
    SELECT match_key, 'broken' AS problem, payload FROM bronze_matches
    WHERE run_id IS NOT NULL AND match_key IS DISTINCT FROM {_OWN_ID}
    UNION SELECT listed, 'lost', NULL
    FROM (SELECT unnest(unique_match_ids) AS listed FROM run_manifests)
    WHERE listed IS NOT NULL AND listed NOT IN (SELECT match_key FROM bronze_matches)),
copies AS (
    SELECT * FROM bronze_run_copies WHERE match_key = {_OWN_ID}
    QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY ingested_at, object_name) = 1),
served AS (SELECT match_id AS match_key, payload FROM match_payloads WHERE match_id = {_OWN_ID})
SELECT match_key, problem,
       CASE WHEN c.payload IS NOT NULL THEN 'run_copy' WHEN s.payload IS NOT NULL THEN 'service'
            ELSE 'none' END AS source,
       object_name, sha256(p.payload) AS old_sha256,
       sha256(coalesce(c.payload, s.payload, p.payload)) AS new_sha256
FROM problems p LEFT JOIN copies c USING (match_key) LEFT JOIN served s USING (match_key)"""
