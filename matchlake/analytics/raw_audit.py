"""Raw store audits: missing documents, lineage, ingestion latency and conflicting copies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from matchlake.functions.text import match_object_name, payload_digest
from matchlake.functions.times import SECONDS_PER_DAY, parse_instant, utc_date
from matchlake.operators.distribution import with_cumulative_counts, quantile
from matchlake.operators.joins import union_by_name
from matchlake.sources import schemas
from matchlake.sources.documents import parse_documents, explode_player_entries
from matchlake.sources.scratch import checkpoint, materialize

# A document is late once it has missed two daily runs.
LATE_AFTER_SECONDS = 2 * SECONDS_PER_DAY

# Columns compared to detect conflicts between copies of a participant entry.
_PARTICIPANT_COLUMNS = (
    "puuid",
    "summoner_name",
    "champion_id",
    "won",
    "kills",
    "deaths",
    "assists",
)


def manifest_audit(manifests: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Reconcile each run's manifest against the raw store.

    A run that stored documents but has 'no_manifest' failed midway. A 'mismatch' means that
    listed documents are missing, or that the run stored more or fewer than it reported.
    """
    stored_keys = raw_matches.select(
        "match_key", col("run_id").alias("holder"), lit(True).alias("present")
    )
    manifest_entries = (
        _explode_manifest_keys(manifests, "run_id")
        .join(stored_keys, "match_key", "left")
        .select(
            "run_id",
            isnull("present").alias("absent"),
            (col("holder") == col("run_id")).alias("own"),
        )
    )
    documents = raw_matches.filter(col("run_id").isNotNull()).select(
        "run_id", lit(1).alias("stored")
    )
    discrepancy_columns = ("absent_ids", "unlisted_documents", "upload_gap")
    verdict = (
        when(isnull("upload_gap"), "no_manifest")
        .when(greatest(*[col(name) != 0 for name in discrepancy_columns]), "mismatch")
        .otherwise("ok")
    )
    return (
        union_by_name(
            manifest_entries, documents, manifests.select("run_id", "uploaded_new")
        )
        .groupBy("run_id")
        .agg(
            count("absent").alias("listed_ids"),
            count_if("absent").alias("absent_ids"),
            count("stored").alias("stored_by_run"),
            (count("stored") - count_if("own")).alias("unlisted_documents"),
            (F.max("uploaded_new") - count("stored")).alias("upload_gap"),
        )
        .withColumn("verdict", verdict)
    )


def match_lineage(
    manifests: DataFrame, raw_matches: DataFrame, run_copies: DataFrame
) -> DataFrame:
    """Return the discovery history and storage location of each match key."""
    timestamped_manifests = manifests.withColumn(
        "listed_at", parse_instant(col("started_at"))
    )
    lineage_events = union_by_name(
        _explode_manifest_keys(timestamped_manifests, "listed_at").withColumn(
            "listing", lit(1)
        ),
        raw_matches.select("match_key", "ingested_at", "run_id"),
        run_copies.select("match_key", lit(1).alias("copy")),
    )
    return lineage_events.groupBy("match_key").agg(
        count("listing").alias("listing_runs"),
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
        F.max("ingested_at").alias("stored_at"),
        F.max("run_id").alias("stored_by_run"),
        when(count("ingested_at") > 0, match_object_name("match_key")).alias(
            "object_name"
        ),
        count("copy").alias("run_copies"),
    )


def landing_delay(
    raw_matches: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Summarize the latency from match creation to ingestion for each game date."""
    delay = unix_seconds("ingested_at") - unix_seconds("game_created_at")
    delays = (
        parse_documents(raw_matches, player_columns=None)
        .filter(col("game_created_at").isNotNull())
        .select(
            "game_date",
            delay.alias("delay"),
            utc_date("ingested_at").alias("ingest_date"),
        )
    )
    return (
        with_cumulative_counts(delays, ["game_date"], ["delay"])
        .groupBy("game_date")
        .agg(
            count("*").alias("documents"),
            count_if(col("delay") > late_after_seconds).alias("late_documents"),
            quantile("delay", 50).alias("median_delay_seconds"),
            quantile("delay", 95).alias("p95_delay_seconds"),
            F.max("delay").alias("max_delay_seconds"),
            count_distinct("ingest_date").alias("ingest_days"),
        )
    )


def conflicting_copies(*stores: DataFrame) -> DataFrame:
    """Find matches stored with different payloads and report header and participant conflicts.

    Payloads are compared by digest first, so only matches with differing digests are parsed.
    """
    copies = union_by_name(*[store.select("match_key", "payload") for store in stores])
    mismatches = materialize(
        copies.groupBy("match_key")
        .agg(
            count("*").alias("copies"),
            count_distinct(payload_digest()).alias("distinct_payloads"),
        )
        .filter(col("distinct_payloads") > 1),
        "differing-copies",
    )
    mismatched_copies = copies.join(
        mismatches.select("match_key"), "match_key", "left_semi"
    )
    documents = checkpoint(
        parse_documents(mismatched_copies, _PARTICIPANT_COLUMNS).drop("payload")
    )

    header = when(col("readable"), struct(*schemas.SILVER_MATCHES))
    header_stats = documents.groupBy("match_key").agg(
        count_if(~col("readable")).alias("unreadable_copies"),
        count_distinct(header).alias("header_versions"),
    )
    participant_stats = (
        explode_player_entries(
            documents.select("match_key", array_compact("players").alias("players"))
        )
        .groupBy("match_key", "participant_id")
        .agg(
            (
                F.min(struct(*_PARTICIPANT_COLUMNS))
                != F.max(struct(*_PARTICIPANT_COLUMNS))
            ).alias("conflicts")
        )
        .groupBy("match_key")
        .agg(
            count("*").alias("seats"), count_if("conflicts").alias("conflicting_seats")
        )
    )
    return (
        mismatches.join(header_stats, "match_key")
        .join(participant_stats, "match_key", "left")
        .fillna(0)
    )


def _explode_manifest_keys(manifests: DataFrame, *columns: str) -> DataFrame:
    """Explode each manifest into one row per distinct, non-null ``match_key``."""
    keys = explode(array_distinct("unique_match_ids")).alias("match_key")
    return manifests.select(*columns, keys).filter(col("match_key").isNotNull())
