"""Tests for ingestion runs: stored data, manifests, failure handling and restarts."""

import json
from dataclasses import replace
from datetime import datetime

import pytest

from matchlake.analytics.raw_audit import manifest_audit, match_lineage
from matchlake.errors import IngestionError
from matchlake.operators import joins
from matchlake.operators.discovery import Cohort, LadderFilter
from matchlake.plans import ingest
from matchlake.plans.backfill import write_page_manifests
from matchlake.plans.ingest import (
    MatchService,
    ingest_cohort,
    ingest_ladder,
    ingest_players,
)
from matchlake.plans.run_copies import expire_run_copies
from matchlake.plans.runs import Run
from matchlake.queries.common_sql import RECENT_CTES
from matchlake.queries.ingestion import ingest_overlapping_runs
from matchlake.sources import schemas
from matchlake.sources.raw_store import ManifestStore, RawStore
from matchlake.sources.tables import read_parquet
from tests.builders import NOON, make_df, run_copy
from tests.compare import assert_same_result, collect_sorted_rows, run_sql
from tests.faults import data_files, stopped_at

MATCH_IDS_BY_PLAYER = {"ann": ["M1", "M2"], "bob": ["M2", "M3"], "cyd": ["M3", "lost"]}


def make_match_service(spark, *ladder_puuids):
    entries = [
        ("RANKED_SOLO_5x5", "GOLD", "I", 1, n, puuid)
        for n, puuid in enumerate(ladder_puuids, 1)
    ]
    history = [
        (p, m, 420, time)
        for p, ids in MATCH_IDS_BY_PLAYER.items()
        for time, m in enumerate(ids)
    ]
    return MatchService(
        make_df(spark, schemas.LADDER_ENTRIES, entries),
        make_df(
            spark,
            schemas.PLAYER_ACCOUNTS,
            [(puuid, puuid.title(), "T") for puuid in MATCH_IDS_BY_PLAYER],
        ),
        make_df(spark, schemas.MATCH_HISTORY, history),
        make_df(
            spark,
            schemas.MATCH_PAYLOADS,
            [(m, f"text of {m}") for m in ("M1", "M2", "M3")],
        ),
    )


@pytest.fixture
def store(spark, tmp_path):
    existing_df = make_df(
        spark, schemas.BRONZE_MATCHES, [("M1", None, NOON, "earlier text")]
    )
    return RawStore(spark, str(tmp_path), existing_df)


def test_cohort_run_skips_existing_matches_and_writes_one_manifest(
    spark, store, tmp_path
):
    service = make_match_service(spark, "ann", "bob", None)
    run = Run.start(NOON)
    summary = ingest_cohort(service, store, run, Cohort(player_count=2)).summary()

    location = f"ingestion-runs/ingest_date=2026-02-02/run_id={run.run_id}.json"
    assert (summary["players"], summary["manifest_location"]) == (2, location)
    (path,) = (tmp_path / location).rglob("*.json")
    manifest = json.loads(path.read_text())
    assert list(manifest) == sorted(manifest)
    assert datetime.fromisoformat(manifest.pop("completed_at")) >= NOON
    assert manifest == {
        "run_id": run.run_id,
        "started_at": "2026-02-02T12:00:00+00:00",
        "unique_match_ids": ["M2", "M1", "M3"],
        "unique_match_count": 3,
        "uploaded_new": 2,
        "skipped_existing": 1,
    }

    rerun = ingest_cohort(service, store, Run.start(NOON), Cohort(player_count=2))
    assert (rerun.totals["uploaded_new"], rerun.totals["skipped_existing"]) == (0, 3)
    assert collect_sorted_rows(
        store.matches.read(), "match_key", "run_id", "payload"
    ) == [
        ("M1", None, "earlier text"),
        ("M2", run.run_id, "text of M2"),
        ("M3", run.run_id, "text of M3"),
    ]


@pytest.mark.parametrize("puuid", [None, ""])
def test_missing_puuid_fails_run_before_writing(spark, store, tmp_path, puuid):
    with pytest.raises(IngestionError, match="entry 2"):
        ingest_cohort(make_match_service(spark, "ann", puuid), store, Run.start())
    assert not data_files(tmp_path)


def test_missing_payload_fails_run_without_writing_manifest(spark, store):
    with pytest.raises(IngestionError, match="no payload"):
        ingest_cohort(make_match_service(spark, "cyd"), store, Run.start())
    assert collect_sorted_rows(store.matches.read(), "match_key") == [("M1",), ("M3",)]
    assert store.manifests.read().isEmpty()


def test_restarted_large_run_matches_uninterrupted_run(spark, store, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    service = make_match_service(spark, "ann", None, "bob", "cyd")
    run = Run.start(NOON)
    with stopped_at(ManifestStore, "create"):
        ingest_ladder(service, store, run)
    result = ingest_ladder(service, store, Run(run.run_id))

    expected_statuses = [
        ("M1", "skipped"),
        ("M2", "new"),
        ("M3", "new"),
        ("lost", "missing"),
    ]
    assert (
        collect_sorted_rows(result.matches, "match_id", "status") == expected_statuses
    )
    assert (
        collect_sorted_rows(store.run_log.read(), "match_id", "status")
        == expected_statuses
    )
    assert collect_sorted_rows(store.set_aside.read(), "page_position") == [(2,)]
    assert collect_sorted_rows(store.manifests.read(), "unique_match_ids") == [
        (["M2", "M1", "M3", "lost"],)
    ]
    expected_totals = (run.run_id, 3, 4, 2, 1, 1, result.manifest_location)
    assert collect_sorted_rows(store.run_totals.read()) == [expected_totals]
    assert store.matches.read().count() == 3


def test_multipart_manifest_lists_all_ids_in_order_and_passes_audits(spark, tmp_path):
    match_count = 150_000
    store = RawStore(spark, str(tmp_path))
    source_df = spark.range(match_count).selectExpr(
        "'ann' puuid",
        "string(id) match_id",
        "420 queue_id",
        "-id game_creation_ms",
        "'{}' payload",
    )
    service = replace(
        make_match_service(spark, "ann"), history=source_df, payloads=source_df
    )
    ingest_cohort(service, store, Run.start(NOON), Cohort(matches_per_player=10**6))

    manifest_df = store.manifests.read()
    bronze_df = store.matches.read()
    ids_by_part = [
        ids for _, ids in collect_sorted_rows(manifest_df, "part", "unique_match_ids")
    ]
    assert len(ids_by_part) == 3 and sum(ids_by_part, []) == list(
        map(str, range(match_count))
    )
    assert collect_sorted_rows(
        manifest_audit(manifest_df, bronze_df), "listed_ids", "verdict"
    ) == [(match_count, "ok")]
    assert (
        match_lineage(manifest_df, bronze_df, bronze_df.limit(0))
        .filter("listing_runs = 1")
        .count()
        == match_count
    )


def test_empty_run_writes_manifest_readable_by_run_id(spark, store, tmp_path):
    run = Run.start(NOON)
    ingest_cohort(make_match_service(spark, "idle"), store, run)
    (
        tmp_path / "ingestion-runs" / "ingest_date=2026-02-02" / "run_id=other.json"
    ).write_text("{}")
    manifest_df = store.manifests.read(run.ingest_date, run.run_id)
    assert collect_sorted_rows(
        manifest_df, "unique_match_count", "unique_match_ids"
    ) == [(0, [])]


def test_payloads_are_filtered_to_new_match_keys(spark, store, monkeypatch):
    requested_keys = []

    def spy_key_filter(keys):
        def apply_filter(df):
            if df.columns == ["match_key", "payload"]:
                requested_keys.extend(collect_sorted_rows(keys))
            return joins.key_filter(keys)(df)

        return apply_filter

    monkeypatch.setattr(ingest, "key_filter", spy_key_filter)
    ingest_cohort(make_match_service(spark, "ann"), store, Run.start(NOON))
    assert requested_keys == [("M2",)]


def test_attach_payloads_flags_missing_payloads(ask):
    assert ask(
        "attach_payloads",
        ladder_entries=[("RANKED_SOLO_5x5", "GOLD", "I", 1, 1, "ann")],
        match_history=[("ann", match_id, 420, 1) for match_id in ("M1", "M2", "M3")],
        match_payloads=[("M1", "text"), ("M2", None)],
    ) == [("M1", "text", "found"), ("M2", None, "missing"), ("M3", None, "missing")]


def test_backfill_slices_with_same_timestamp_keep_separate_manifests(spark, store):
    division_players = [("I", "ann"), ("II", "bob")]
    entries = [
        ("RANKED_SOLO_5x5", "GOLD", division, 1, 1, puuid)
        for division, puuid in division_players
    ]
    ladder_df = make_df(spark, schemas.LADDER_ENTRIES, entries)
    history_df = make_match_service(spark).history
    for division in ("I", "II", "II"):
        write_page_manifests(
            ladder_df, history_df, store, NOON, LadderFilter(division=division)
        )
    planned_ids = collect_sorted_rows(store.planned_runs.read(), "unique_match_ids")
    assert planned_ids == [(["M2", "M1"],), (["M3", "M2"],)]
    with pytest.raises(IngestionError, match="other matches"):
        write_page_manifests(
            ladder_df, history_df.filter("match_id != 'M1'"), store, NOON
        )


def test_each_player_run_stores_its_own_match_copy(spark, store, tmp_path):
    request_rows = [(1, "Ann", "T", 1, NOON), (2, "Bob", "T", None, NOON)]
    requests_df = make_df(spark, schemas.PLAYER_REQUESTS, request_rows)
    for suffix in ("a", "b", "b"):
        ingest_players(
            make_match_service(spark), requests_df, store, Run.start(NOON, suffix)
        )
    partition_dirs = sorted(
        path.name for path in tmp_path.glob("match-details/ingest_date=2026-02-02/*")
    )
    assert partition_dirs == ["run_id=20260202T120000Z-a", "run_id=20260202T120000Z-b"]
    copies_df = read_parquet(
        spark, str(tmp_path / "match-details"), schemas.BRONZE_RUN_COPIES
    )
    assert collect_sorted_rows(copies_df, "run_id", "payload") == [
        (f"20260202T120000Z-{suffix}", f"text of {m}")
        for suffix in "ab"
        for m in ("M2", "M3")
    ]


def test_overlapping_runs_store_each_new_match_once(spark, awkward_dir):
    expected_sql = f"""
        WITH {RECENT_CTES}
        SELECT match_id, if(count(DISTINCT division) = 2, 'both', min(division)) AS wanted_by,
               CAST(1 AS BIGINT) AS stored_copies, sha256(min(payload)) AS payload_sha256
        FROM entries JOIN recent USING (puuid) JOIN match_payloads USING (match_id)
        WHERE queue_type = 'RANKED_SOLO_5x5' AND tier = 'GOLD' AND division IN ('I', 'II')
          AND puuid <> '' AND payload IS NOT NULL
          AND match_id NOT IN (SELECT match_key FROM bronze_matches)
        GROUP BY match_id"""
    result = ingest_overlapping_runs(spark, awkward_dir)
    assert_same_result(result.drop("stored_by"), run_sql(awkward_dir, expected_sql))
    ownership_rows = collect_sorted_rows(result, "wanted_by", "stored_by")
    assert any(wanted_by == "both" for wanted_by, _ in ownership_rows)
    assert all(
        wanted_by in ("both", stored_by) for wanted_by, stored_by in ownership_rows
    )


def test_expires_only_superseded_copies_past_retention_period(spark, tmp_path):
    copies = [
        run_copy("exactly 90 days", "M1", "x", days=-90),
        run_copy("just younger", "M1", "é", days=-89.999),
        run_copy("newest", "M1", "z"),
        run_copy("tie a", "M2", "a", days=-200),
        run_copy("tie b", "M2", "b", days=-200),
    ]
    expire_run_copies(
        make_df(spark, schemas.BRONZE_RUN_COPIES, copies), str(tmp_path), NOON
    )
    retained_df = read_parquet(
        spark, str(tmp_path / "match-details"), schemas.BRONZE_RUN_COPIES
    )
    assert collect_sorted_rows(retained_df, "object_name", "payload") == [
        ("just younger", "é"),
        ("newest", "z"),
        ("tie b", "b"),
    ]
    expired_df = spark.read.parquet(str(tmp_path / "expired"))
    assert collect_sorted_rows(expired_df) == [("exactly 90 days",), ("tie a",)]


@pytest.mark.parametrize("arguments", [{"page": LadderFilter()}, {"player_count": 0}])
def test_cohort_requires_single_page_and_positive_player_count(arguments):
    with pytest.raises(ValueError, match="cohort"):
        Cohort(**arguments)


def test_run_id_encodes_start_time():
    assert Run.start(NOON).started_at == NOON
    assert Run.start(NOON) != Run.start(NOON)
    with pytest.raises(ValueError, match="run id"):
        Run("yesterday")
