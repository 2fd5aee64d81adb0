"""Ingestion jobs: discover matches, store each new document once and record the run.

All writes are create-only, and each match's status is read back from the store afterwards.
Rerunning a job with the same ``Run`` therefore resumes an interrupted run, and a match that a
concurrent run stored first is reported as skipped.
"""

from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    when,
)

from matchlake.errors import IngestionError
from matchlake.functions.ratios import integer_divide
from matchlake.functions.text import (
    is_non_empty,
    payload_bytes,
    payload_digest,
    run_copy_object_name,
)
from matchlake.operators import discovery
from matchlake.operators.discovery import Cohort, LadderFilter
from matchlake.operators.joins import key_filter, union_by_name
from matchlake.plans.runs import Run, with_manifest_times
from matchlake.session import run_in_parallel
from matchlake.sources import schemas
from matchlake.sources.raw_store import RawStore
from matchlake.sources.scratch import checkpoint, materialize
from matchlake.sources.tables import read_tables, create_single_row_df

MANIFEST_PART_IDS = 50_000


@dataclass(frozen=True)
class MatchService:
    """Source tables holding the game's published data."""

    ladder: DataFrame
    accounts: DataFrame
    history: DataFrame
    payloads: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        table_names = (
            "ladder_entries",
            "player_accounts",
            "match_history",
            "match_payloads",
        )
        return cls(*read_tables(spark, data_dir, *table_names))


@dataclass(frozen=True)
class IngestionResult:
    """A run's requested ``matches``, each 'new', 'skipped' or 'missing', and their ``totals``.

    ``stored`` contains at least the documents stored for those matches after the run.
    """

    matches: DataFrame
    totals: dict[str, int]
    stored: DataFrame
    manifest_location: str | None = None

    def summary(self) -> dict[str, object]:
        """Return the totals and the location of the run's manifest in the store."""
        return {**self.totals, "manifest_location": self.manifest_location}

    def with_fingerprints(self) -> DataFrame:
        """Return the matches with their stored payload's size and SHA-256, null if missing."""
        fingerprints = self.stored.select(
            col("match_key").alias("match_id"),
            payload_bytes().alias("payload_bytes"),
            payload_digest().alias("payload_sha256"),
        )
        return self.matches.join(fingerprints, "match_id", "left")


def ingest_cohort(
    service: MatchService,
    store: RawStore,
    run: Run,
    cohort: Cohort = discovery.DEFAULT_COHORT,
    strict: bool = True,
) -> IngestionResult:
    """Ingest a cohort's recent ranked matches and write the run's manifest.

    If ``strict``, an entry without a puuid fails the run before anything is stored. A missing
    payload fails it after the other payloads are stored, and no manifest is written.
    """
    entries = checkpoint(cohort.entries(service.ladder))
    if strict:
        invalid_entry = discovery.find_entries_without_puuid(entries).first()
        if invalid_entry:
            raise IngestionError(
                f"Ladder entry {invalid_entry.page_position} has no puuid."
            )
    result = _land_recent_matches(
        entries, cohort.matches_per_player, service, store, run
    )
    if strict and result.totals["missing"]:
        raise IngestionError(
            f"{result.totals['missing']} wanted matches have no payload."
        )
    return _with_manifest(result, store, run)


def ingest_ladder(
    service: MatchService,
    store: RawStore,
    run: Run,
    part: LadderFilter = discovery.FULL_LADDER,
    matches_per_player: int = discovery.MATCHES_PER_PLAYER,
) -> IngestionResult:
    """Ingest the recent ranked matches of every player in a full or filtered ladder.

    Bad records are expected at this scale, so they do not fail the run: entries without a puuid
    are quarantined in ``set_aside``, and ids without a payload are marked 'missing' in the run log.
    """
    entries = part.entries(service.ladder)
    players = checkpoint(discovery.get_first_entries(entries))
    landing_result = _land_recent_matches(
        players, matches_per_player, service, store, run
    )
    run_in_parallel(
        store.spark,
        lambda: store.set_aside.add(
            run.stamp(discovery.find_entries_without_puuid(entries))
        ),
        lambda: store.run_log.add(run.stamp(landing_result.matches)),
    )
    result = _with_manifest(landing_result, store, run)
    totals = create_single_row_df(
        store.spark, result.summary(), schemas.to_ddl(schemas.RUN_TOTALS)
    )
    store.run_totals.add(run.stamp(totals))
    return result


def ingest_players(
    service: MatchService, requests: DataFrame, store: RawStore, run: Run
) -> DataFrame:
    """Ingest the requested players' latest matches as run-scoped copies, one per match.

    Returns a ``status`` per request and match. A failed request has a single row with no match
    and the failure reason as its status.
    """
    resolved_requests = checkpoint(
        discovery.resolve_accounts(requests, service.accounts)
    )
    puuid_filter = key_filter(resolved_requests.select("puuid"))
    requested_matches = checkpoint(
        discovery.get_requested_matches(
            resolved_requests, puuid_filter(service.history)
        )
    )
    stored_copies = land_run_copies(
        requested_matches, service.payloads, store, run
    ).select(
        col("match_key").alias("match_id"),
        "object_name",
        payload_digest().alias("payload_sha256"),
    )
    download_status = when(isnull("object_name"), "missing_payload").otherwise("stored")
    return requested_matches.join(stored_copies, "match_id", "left").select(
        "request_id",
        "match_id",
        "puuid",
        coalesce("problem", download_status).alias("status"),
        "object_name",
        "payload_sha256",
    )


def land_matches(
    requested_matches: DataFrame, payloads: DataFrame, store: RawStore, run: Run
) -> IngestionResult:
    """Store the requested matches that are not yet in the store, fetching only their payloads."""
    requested_matches = materialize(requested_matches, "wanted")
    keys = requested_matches.select(col("match_id").alias("match_key"))
    table = store.matches.within(key_filter(keys))
    append_target = table.from_now_on()
    new_keys = materialize(table.unseen(keys), "unseen")
    available_payloads = key_filter(new_keys)(
        discovery.get_available_payloads(payloads)
    )
    append_target.add(
        run.stamp(available_payloads.join(new_keys, "match_key", "left_semi"))
    )

    stored_documents = table.read()
    statuses = stored_documents.select(
        col("match_key").alias("match_id"),
        when(col("run_id") == run.run_id, "new").otherwise("skipped").alias("status"),
    )
    matches = checkpoint(
        requested_matches.join(statuses, "match_id", "left").fillna(
            {"status": "missing"}
        )
    )
    return IngestionResult(
        matches,
        matches.agg(*status_count_aggregates()).first().asDict(),
        stored_documents,
    )


def land_run_copies(
    requested_matches: DataFrame, payloads: DataFrame, store: RawStore, run: Run
) -> DataFrame:
    """Store and return a run-scoped copy of each requested match, regardless of earlier runs."""
    keys = requested_matches.select(col("match_id").alias("match_key")).distinct()
    available_payloads = key_filter(keys)(discovery.get_available_payloads(payloads))
    copies = run.stamp(available_payloads.join(keys, "match_key", "left_semi"))
    run_table = store.run_copies(run.ingest_date, run.run_id)
    run_table.add(copies.withColumn("object_name", run_copy_object_name("match_key")))
    return run_table.read()


def status_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count a run's matches in total and by status."""
    status = col("status")
    return [
        F.count("*").alias("unique_match_count"),
        count_if(status == "new").alias("uploaded_new"),
        count_if(status == "skipped").alias("skipped_existing"),
        count_if(status == "missing").alias("missing"),
    ]


def _land_recent_matches(
    entries: DataFrame, limit: int, service: MatchService, store: RawStore, run: Run
) -> IngestionResult:
    """Land the entries' recent matches, filtering out other players' history at scan time."""
    players = entries.filter(is_non_empty("puuid")).select("puuid")
    references = discovery.get_match_references(
        entries, key_filter(players)(service.history), limit
    )
    player_count, result = run_in_parallel(
        store.spark,
        players.distinct().count,
        lambda: land_matches(
            discovery.deduplicate_match_references(references),
            service.payloads,
            store,
            run,
        ),
    )
    return replace(result, totals={"players": player_count, **result.totals})


def _with_manifest(
    result: IngestionResult, store: RawStore, run: Run
) -> IngestionResult:
    """Write a completed run's manifest with its ids in order. An empty run still gets one part."""
    part_index = integer_divide(col("seen_order") - 1, MANIFEST_PART_IDS)
    first_part = create_single_row_df(store.spark, {"part": 0}, "part bigint")
    match_ids = array_compact(discovery.ordered_match_ids("seen_order")).alias(
        "unique_match_ids"
    )
    total_columns = {
        name: lit(count).cast("bigint") for name, count in result.totals.items()
    }
    manifest_parts = (
        union_by_name(result.matches.withColumn("part", part_index), first_part)
        .groupBy("part")
        .agg(match_ids)
        .withColumns({"run_id": lit(run.run_id), **total_columns})
    )
    manifest_parts = with_manifest_times(
        manifest_parts, run.started_at, datetime.now(UTC)
    )
    location = store.manifests.create(run.ingest_date, run.run_id, manifest_parts)
    return replace(result, manifest_location=location)
