"""Tests for silver match and participant validation. Each case is one match in a shared build."""

from collections import defaultdict

import pytest

from matchlake.operators import quarantine, silver
from matchlake.sources.documents import parse_documents
from tests.builders import (
    DAY_MS,
    NOON_MS,
    date_at_offset,
    make_match_document,
    entries,
    make_participant_entry,
    make_raw_df,
)
from tests.compare import collect_sorted_rows

# Case name -> (overrides per document copy, expected silver participant count or None if rejected).
CASES = {
    "valid": ([{}], 10),
    "blank puuid": ([{"participants": entries(puuid=" ")}], None),
    "empty champion name": ([{"participants": entries(championName="")}], None),
    "negative kills": ([{"participants": entries(kills=-1)}], None),
    "unknown deaths": ([{"participants": entries(deaths=None)}], None),
    "negative gold": ([{"participants": entries(goldEarned=-1)}], 10),
    "unknown champion and result": (
        [{"participants": entries(championId=None, win=None)}],
        10,
    ),
    "unknown seat counts as one": ([{"participants": entries(participantId=None)}], 10),
    "repeated player": (
        [{"participants": [*entries(), make_participant_entry(1)]}],
        10,
    ),
    "eleven seats": ([{"participants": entries(11)}], None),
    "no players": ([{"participants": []}], None),
    "zero duration": ([{"gameDuration": 0}], None),
    "no creation time": ([{"gameCreation": None}], 10),
    "unknown mode, ten seats": ([{"gameMode": None}], 10),
    "unknown mode, nine seats": (
        [{"gameMode": None, "participants": entries(9)}],
        None,
    ),
    "lower-case mode, nine seats": (
        [{"gameMode": "classic", "participants": entries(9)}],
        9,
    ),
    "other mode, no players": ([{"gameMode": "SKIRMISH", "participants": None}], 0),
    "identical copies": ([{}] * 50, 10),
    "two halves": ([{"participants": entries(6)}, {"participants": entries()[4:]}], 10),
    "a copy adds a seat": ([{}, {"participants": [make_participant_entry(11)]}], None),
    "invalid copy first": (
        [{"gameDuration": -1, "participants": entries(kills=-1)}, {}],
        10,
    ),
    "lower puuid later": (
        [
            {},
            {
                "gameCreation": NOON_MS + DAY_MS,
                "participants": entries(puuid="a", kills=9),
            },
        ],
        10,
    ),
}
PAYLOADS = [
    make_match_document(name, **overrides)
    for name, (copies, _) in CASES.items()
    for overrides in copies
]


def parse_and_pool_matches(spark, *payloads):
    return silver.merge_match_documents(parse_documents(make_raw_df(spark, *payloads)))


@pytest.fixture(scope="module")
def built(spark):
    merged_df = parse_and_pool_matches(spark, *PAYLOADS)
    participants_by_match = defaultdict(dict)
    for row in silver.build_participant_rows(merged_df).collect():
        participants_by_match[row.match_id][row.participant_id] = row
    return {
        row.match_id: row for row in silver.build_match_rows(merged_df).collect()
    }, participants_by_match


@pytest.mark.parametrize("name", CASES)
def test_roster_validation(built, name):
    match_rows, participants_by_match = built
    expected = CASES[name][1]
    assert (name in match_rows) == (expected is not None)
    assert len(participants_by_match[name]) == (expected or 0)


def test_computes_metrics_for_valid_participant(built):
    participant = built[1]["valid"][1]
    assert (participant.kda, participant.cs, participant.damage_per_minute) == (
        5.5,
        162,
        500.0,
    )
    assert (participant.game_date, participant.game_version) == (
        date_at_offset(0),
        "8.1.1",
    )


def test_participants_use_date_and_duration_of_their_source_document(built):
    match_rows, participants_by_match = built
    mixed_dates = participants_by_match["lower puuid later"]
    assert (
        mixed_dates[1].kills,
        mixed_dates[1].game_date,
        mixed_dates[2].game_date,
    ) == (9, date_at_offset(1), date_at_offset(0))
    assert match_rows["lower puuid later"].game_date == date_at_offset(0)

    mixed_durations = participants_by_match["invalid copy first"]
    assert (
        mixed_durations[1].damage_per_minute,
        mixed_durations[2].damage_per_minute,
    ) == (500.0, -900_000.0)
    assert match_rows["invalid copy first"].game_duration_seconds == 1800


@pytest.mark.parametrize(
    ("payloads", "expected"),
    [
        ([make_match_document(participants=entries(kills=-1))], (1, 10, 1, 1, 0, 0)),
        (
            [make_match_document(""), make_match_document(gameDuration=0), "not json"],
            (3, 20, 10, 0, 0, 0),
        ),
        (
            [
                make_match_document(participants=[*entries(), None]),
                make_match_document(),
            ],
            (2, 21, 11, 0, 1, 10),
        ),
        ([], (0, 0, 0, 0, 0, 0)),
    ],
)
def test_transform_counts(spark, payloads, expected):
    assert collect_sorted_rows(
        silver.compute_transform_counts(parse_and_pool_matches(spark, *payloads))
    ) == [expected]


def test_quarantine_contains_all_records_excluded_from_silver(spark, built):
    match_rows, participants_by_match = built
    raw_df = make_raw_df(spark, *PAYLOADS)
    raw_entry_count = sum(payload.count('"participantId"') for payload in PAYLOADS)
    silver_entry_count = sum(map(len, participants_by_match.values()))
    rejected = dict(
        collect_sorted_rows(
            quarantine.get_rejected_documents(raw_df), "source_key", "payload"
        )
    )

    assert len(rejected) == len(PAYLOADS) - len(match_rows)
    assert rejected.items() <= set(collect_sorted_rows(raw_df))
    assert (
        quarantine.get_rejected_entries(raw_df).count()
        == raw_entry_count - silver_entry_count
    )
