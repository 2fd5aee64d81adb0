"""Tests for audits and ingestion plans, using small inputs with hand-computed results.

The malformed payloads are synthetic.
"""

import hashlib
import json
from datetime import UTC, date, datetime, timedelta

from tests.builders import (
    NOON,
    date_at_offset,
    make_match_document,
    entries,
    make_match_row,
    run_copy,
    make_participant_row,
)

START = NOON.replace(tzinfo=None)


def make_manifest(run_id, match_ids, uploaded_new=0, started_at="not a time"):
    return {
        "run_id": run_id,
        "unique_match_ids": match_ids,
        "uploaded_new": uploaded_new,
        "started_at": started_at,
    }


def ladder(*puuids, queue_type="RANKED_SOLO_5x5", tier="GOLD"):
    return [
        (queue_type, tier, "I", 1, position, puuid)
        for position, puuid in enumerate(puuids, 1)
    ]


def test_manifest_audit_reconciles_manifests_with_bronze(ask):
    run_id_by_match = {"A": "good", "B": "failed", "C": "sloppy", "D": None}
    manifests = [
        make_manifest("good", ["A", "A", None, "D"], 1),
        make_manifest("sloppy", ["A", "gone"], 3),
    ]
    documents = [(key, run_id, NOON, "") for key, run_id in run_id_by_match.items()]
    assert ask("manifest_audit", run_manifests=manifests, bronze_matches=documents) == [
        ("failed", 0, 0, 1, 1, None, "no_manifest"),
        ("good", 2, 0, 1, 0, 0, "ok"),
        ("sloppy", 2, 1, 1, 1, 2, "mismatch"),
    ]


def test_lineage_applies_utc_offsets_and_ignores_invalid_timestamps(ask):
    manifests = [
        make_manifest("r1", ["A", "A"], started_at="2026-02-02T14:00:00.000001+02:00"),
        make_manifest("r2", ["A"], started_at="2026-02-02T13:00:00+00:00"),
        make_manifest("r3", ["A", "B"]),
    ]
    first_seen = START + timedelta(microseconds=1)
    last_seen = START + timedelta(hours=1)
    assert ask(
        "match_lineage",
        run_manifests=manifests,
        bronze_matches=[("A", "r1", NOON, "")],
        bronze_run_copies=[run_copy("x", "C", ""), run_copy("y", "C", "")],
    ) == [
        ("A", 3, first_seen, last_seen, START, "r1", "matches/match_id=A.json", 0),
        ("B", 1, None, None, None, None, None, 0),
        ("C", 0, None, None, None, None, None, 2),
    ]


def test_daily_catchup_lists_latest_twenty_matches_before_run_time(ask):
    second_run_ms = int(datetime(2026, 1, 2, 18, tzinfo=UTC).timestamp()) * 1000
    history = [
        *[("a", f"M{n:02}", 420, second_run_ms - 1) for n in range(21)],
        *[
            ("b", "M20", 420, second_run_ms - 1),
            ("a", "on the hour", 420, second_run_ms),
        ],
        *[
            ("b", "timeless", 420, None),
            ("b", "casual", 400, 0),
            ("stranger", "X", 420, 0),
        ],
    ]
    runs = ask(
        "ingest_daily_catchup", ladder_entries=ladder("a", "b"), match_history=history
    )
    assert len(runs) == 121
    assert runs[:4] == [
        (date(2026, 1, 1), 0, 0, 0, 0, 0),
        (date(2026, 1, 2), 2, 21, 20, 20, 0),
        (date(2026, 1, 3), 2, 21, 20, 1, 19),
        (date(2026, 1, 4), 2, 21, 20, 0, 20),
    ]


def test_landing_delay_counts_documents_as_late_after_two_days(ask):
    delay_seconds = [-1, 172_800.9, 172_801, 10]
    documents = [
        (f"k{s}", None, NOON + timedelta(seconds=s), make_match_document())
        for s in delay_seconds
    ]
    documents.append(("undated", None, NOON, make_match_document(gameCreation=None)))
    assert ask("landing_delay", bronze_matches=documents) == [
        (date_at_offset(0), 4, 1, 10, 172_801, 172_801, 2)
    ]


def test_daily_volume_is_compared_with_trailing_median(ask):
    daily_counts = [4, 2, 0, 5, 1]
    rows = [
        make_match_row(f"{d} {n}", game_date=date_at_offset(d))
        for d in range(5)
        for n in range(daily_counts[d])
    ]
    assert [
        row[1:] for row in ask("daily_volume_monitor", warehouse_matches=rows * 2)
    ] == [
        *[(4, None, "ok"), (2, 4.0, "ok"), (0, 3.0, "missing")],
        *[(5, 2.0, "high"), (1, 3.0, "low")],
    ]


def test_match_integrity_check_reports_all_violations(ask):
    participants = [
        *[
            make_participant_row("sound", participant_id, puuid="BOT")
            for participant_id in range(1, 11)
        ]
        * 2,
        *[
            make_participant_row("odd", 1),
            make_participant_row(
                "odd", 6, puuid="player-01", won=True, game_version=None
            ),
        ],
        make_participant_row("orphan", 1),
    ]
    matches = [
        make_match_row("sound"),
        make_match_row("odd", game_mode=None),
        make_match_row("empty"),
    ]
    violations = ask(
        "check_match_integrity",
        warehouse_participants=participants,
        warehouse_matches=matches,
    )
    odd_match_violations = (
        "header_mismatch",
        "no_single_winner",
        "repeated_player",
        "roster_size",
    )
    assert violations == [
        ("empty", "no_players", 0),
        *[("odd", violation, 2) for violation in odd_match_violations],
        ("orphan", "no_match_row", 1),
    ]


def test_ladder_check_flags_missing_puuids_and_duplicates_within_ladder(ask):
    ladder_rows = ladder("a", "a", "A", " ", "", None) * 2 + ladder(
        "A", queue_type="RANKED_GROUP"
    )
    assert [
        row[4:] for row in ask("check_ladder_entries", ladder_entries=ladder_rows)
    ] == [
        *[(1, "a", "repeated_player", 2), (2, "a", "repeated_player", 2)],
        *[(5, "", "missing_puuid", None), (6, None, "missing_puuid", None)],
    ]


def test_ladder_coverage_and_pending_download_priority(ask):
    tables = {
        "ladder_entries": ladder("a", "b", "idle") + ladder("", tier="TIN"),
        "match_history": [
            *[
                ("a", "held", 420, 1),
                ("b", "held", 420, 1),
                ("b", "undated", 420, None),
            ],
            *[
                ("idle", "casual", 400, 1),
                ("x", "casual", 400, 2),
                ("x", "new", 420, 9),
            ],
            ("x", "copied", 420, 9),
        ],
        "bronze_matches": [("held", None, NOON, "")],
        "bronze_run_copies": [run_copy("name", "copied", "")],
    }
    assert [row[3:] for row in ask("ladder_coverage", **tables)] == [
        (3, 2, 2, 1, 0.5, 1),
        (0, 0, 0, 0, None, 0),
    ]
    assert ask("pending_downloads", **tables) == [
        ("casual", 2, 1, 2, 1),
        ("new", 1, 0, 9, 3),
        ("undated", 1, 1, None, 2),
    ]


def test_cohort_sampling_is_reproducible(ask):
    puuids = "abcdefghijklmno"
    sorted_by_hash = sorted(
        puuids, key=lambda p: hashlib.sha256(f"2026-05-04:{p}".encode()).hexdigest()
    )
    sampled_rows = ask("sample_ladder_cohorts", ladder_entries=ladder(*puuids, "a", ""))
    expected = [
        (puuid, rank, 15, 1.5) for rank, puuid in enumerate(sorted_by_hash[:10], 1)
    ]
    assert [row[3:] for row in sampled_rows] == sorted(expected)


def test_reformatted_json_is_neither_conflict_nor_exact_duplicate(ask):
    reformatted = json.dumps(json.loads(make_match_document()), indent=1)
    revised = make_match_document(queueId=400, participants=entries(11, kills=9))
    tables = {
        "bronze_matches": [("A", None, NOON, make_match_document())],
        "bronze_run_copies": [
            *[
                run_copy("a1", "A", reformatted),
                run_copy("a2", "A", make_match_document()),
            ],
            *[
                run_copy("b1", "B", revised, 1),
                run_copy("b2", "B", "{"),
                run_copy("b3", "B", "{"),
            ],
            run_copy("b4", "B", make_match_document()),
        ],
    }
    conflicts = ask("conflicting_copies", **tables)
    assert conflicts == [("A", 3, 2, 0, 1, 10, 0), ("B", 4, 3, 2, 2, 11, 1)]
    assert [row[2:] for row in ask("merge_run_copies", **tables)] == [
        *[
            ("skipped_existing", False),
            ("skipped_existing", True),
            ("skipped_repeat", False),
        ],
        *[("stored", True), ("skipped_repeat", True), ("skipped_repeat", False)],
    ]
