"""Tests for streaming recovery from post-write failures and for late, duplicate and updated rows."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from matchlake.plans.transform import SilverTables
from matchlake.sources import schemas
from matchlake.sources.partitioned import PartitionedTable
from matchlake.sources.raw_store import AppendOnlyTable, RawStore
from matchlake.streaming import documents, whole_matches
from matchlake.streaming.live_gold import StreamingGoldTable
from matchlake.streaming.match_volume import MatchVolume
from matchlake.streaming.player_cards import PlayerCards
from matchlake.streaming.quality_gate import QualityGate
from matchlake.streaming.runner import IdempotentAppendTable, read_parquet_stream
from matchlake.streaming.running_totals import deduplicate_stream
from tests import builders as build
from tests.builders import (
    NOON,
    date_at_offset,
    make_match_document,
    entries,
    make_match_row,
    run_copy,
    make_participant_row,
)
from tests.compare import collect_sorted_rows
from tests.faults import data_files, stopped_at


class Inbox:
    def __init__(self, spark, folder, columns):
        folder.mkdir()
        self._folder, self._columns = folder, columns
        self.stream = read_parquet_stream(spark, str(folder), columns)

    def deliver(self, *rows):
        file_name = f"delivery-{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(
            build.make_arrow_table(self._columns, rows), self._folder / file_name
        )


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def copies(spark, tmp_path):
    return Inbox(spark, tmp_path / "copies", schemas.BRONZE_RUN_COPIES)


@pytest.fixture
def seats(spark, tmp_path):
    return Inbox(spark, tmp_path / "seats", schemas.WAREHOUSE_PARTICIPANTS)


@pytest.fixture
def headers(spark, tmp_path):
    return Inbox(spark, tmp_path / "headers", schemas.WAREHOUSE_MATCHES)


def test_ingestion_keeps_first_copy_and_is_noop_without_new_input(
    spark, tmp_path, copies, progress
):
    store = RawStore(spark, str(tmp_path / "raw"))
    run_stream = partial(documents.land_arrivals, copies.stream, store, progress)
    copies.deliver(run_copy("b", "M1", "second"), run_copy("a", "M1", "first"))
    with stopped_at(AppendOnlyTable, "add", after=True):
        run_stream()
    copies.deliver(
        run_copy("c", "M1", "third", days=1), run_copy("d", "M2", "ancient", days=-900)
    )
    run_stream()
    assert collect_sorted_rows(store.matches.read(), "payload") == [
        ("ancient",),
        ("first",),
    ]

    files_before = data_files(tmp_path / "raw")
    run_stream()
    assert data_files(tmp_path / "raw") == files_before


def test_later_copies_complete_move_and_delete_silver_matches(
    spark, tmp_path, copies, progress
):
    tables = SilverTables(spark, str(tmp_path / "silver"))
    run_stream = partial(documents.update_silver, copies.stream, tables, progress)
    next_day = {"gameCreation": build.NOON_MS + build.DAY_MS}
    copies.deliver(
        run_copy(
            "m1",
            "key",
            make_match_document("completed", participants=entries(6), **next_day),
        ),
        run_copy("m2", "key", make_match_document("moved")),
        run_copy("m3", "key", make_match_document("withdrawn")),
        run_copy("m4", "key", "made-up text that is not JSON"),
    )
    with stopped_at(documents, "replace_matches", after=True):
        run_stream()
    assert collect_sorted_rows(tables.matches.read(), "match_id") == [
        ("moved",),
        ("withdrawn",),
    ]

    copies.deliver(
        run_copy(
            "z1",
            "key",
            make_match_document("completed", participants=entries()[4:], **next_day),
        ),
        run_copy("a2", "key", make_match_document("moved", **next_day)),
        run_copy(
            "z3", "key", make_match_document("withdrawn", participants=entries(11))
        ),
    )
    run_stream()
    expected = [("completed", date_at_offset(1), 10), ("moved", date_at_offset(1), 10)]
    assert collect_sorted_rows(tables.matches.read(), "match_id", "game_date") == [
        row[:2] for row in expected
    ]
    assert (
        collect_sorted_rows(
            tables.participants.read().groupBy("match_id", "game_date").count()
        )
        == expected
    )


def test_gold_counts_rows_and_matches_once_across_batches(
    spark, tmp_path, seats, progress
):
    table = StreamingGoldTable(spark, str(tmp_path / "gold"))
    run_stream = partial(table.update, seats.stream, progress)
    group_key = {"champion_id": None, "champion_name": "Kappa", "game_date": None}
    seats.deliver(make_participant_row("M1", 1, **group_key, participant_id=None))
    with stopped_at(PartitionedTable, "rewrite", after=True):
        run_stream()
    seats.deliver(
        make_participant_row("M1", 1, **group_key, participant_id=None),
        make_participant_row("M1", 6, **group_key),
        make_participant_row("M2", 1, **group_key),
    )
    run_stream()
    assert collect_sorted_rows(
        table.read(), "player_games", "matches_played", "wins"
    ) == [(3, 2, 2)]


def test_deduplication_state_stores_one_row_per_key(seats, progress):
    def run_batch_and_get_state_metrics():
        seats.deliver(
            *[
                make_participant_row("M1", 1),
                make_participant_row("M1", 2, participant_id=None),
            ]
            * 500
        )
        writer = deduplicate_stream(
            seats.stream, ["match_id", "participant_id"]
        ).writeStream
        query = writer.trigger(availableNow=True).start(
            format="noop", checkpointLocation=progress
        )
        query.awaitTermination()
        (state,) = query.lastProgress.stateOperators
        dropped_count = state.customMetrics["numDroppedDuplicateRows"]
        return state.numRowsTotal, state.numRowsUpdated, dropped_count

    assert [run_batch_and_get_state_metrics(), run_batch_and_get_state_metrics()] == [
        (2, 2, 0),
        (2, 0, 2),
    ]


def test_micro_batch_reads_and_writes_only_affected_partitions(
    spark, tmp_path, copies, seats
):
    tables = SilverTables(spark, str(tmp_path / "lake"))
    gold = StreamingGoldTable(spark, str(tmp_path / "lake" / "gold"))

    def process_day(day_offset):
        created_ms = build.NOON_MS + day_offset * build.DAY_MS
        copies.deliver(
            run_copy(
                f"c{day_offset}",
                "key",
                make_match_document(f"M{day_offset}", gameCreation=created_ms),
            )
        )
        seats.deliver(
            make_participant_row(
                f"M{day_offset}", 1, game_date=date_at_offset(day_offset)
            )
        )
        documents.update_silver(
            copies.stream, tables, str(tmp_path / "silver progress")
        )
        gold.update(seats.stream, str(tmp_path / "gold progress"))

    process_day(0)
    first_day_files = list(
        tmp_path.glob(f"lake/*/game_date={date_at_offset(0)}/part-*")
    )
    for path in first_day_files:
        path.write_text("spoilt by the test, so that reading it would fail")
    process_day(1)
    assert len(first_day_files) == 3 and all(path.exists() for path in first_day_files)
    assert collect_sorted_rows(
        tables.matches.read([date_at_offset(1)]), "match_id"
    ) == [("M1",)]


def test_micro_batch_writes_only_affected_player_cards(
    spark, tmp_path, seats, progress
):
    cards_dir = tmp_path / "cards"
    cards = PlayerCards(spark, str(cards_dir))
    seats.deliver(
        *[make_participant_row("M1", participant_id) for participant_id in range(1, 11)]
    )
    cards.update(seats.stream, progress)
    files_before = data_files(cards_dir)
    seats.deliver(make_participant_row("M2", 1, won=False))
    cards.update(seats.stream, progress)
    (new_file,) = data_files(cards_dir) ^ files_before
    assert pq.read_metadata(cards_dir / new_file).num_rows == 1
    assert collect_sorted_rows(cards.read(), "games", "recent_results")[-2:] == [
        (1, "W"),
        (2, "LW"),
    ]


def test_late_match_updates_its_windows(spark, tmp_path, headers, progress):
    table = MatchVolume(spark, str(tmp_path / "windows"))
    run_stream = partial(table.update, headers.stream, progress)
    next_year = NOON + timedelta(days=365)
    headers.deliver(
        make_match_row("M1"), make_match_row("M2", game_created_at=next_year)
    )
    run_stream()
    headers.deliver(make_match_row("M1"), make_match_row("late", loaded_at=next_year))
    run_stream()
    assert (
        collect_sorted_rows(table.read(), "matches", "late_matches")
        == [(1, 0)] * 3 + [(2, 1)] * 3
    )

    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        table.update(headers.stream, str(tmp_path / "other"))


def test_complete_match_is_emitted_exactly_once(
    spark, tmp_path, headers, seats, progress
):
    table = whole_matches.get_complete_matches_table(spark, str(tmp_path / "whole"))
    emit_matches = whole_matches.release_whole_matches
    run_stream = partial(emit_matches, headers.stream, seats.stream, table, progress)
    headers.deliver(make_match_row("early"), make_match_row("short"))
    seats.deliver(
        *[
            make_participant_row(match_id, participant_id)
            for match_id in ("early", "waits")
            for participant_id in range(1, 11)
        ],
        *[
            make_participant_row("short", min(participant_id, 9))
            for participant_id in range(1, 11)
        ],
    )
    with stopped_at(IdempotentAppendTable, "append", after=True):
        run_stream()
    headers.deliver(make_match_row("waits"), make_match_row("early"))
    seats.deliver(make_participant_row("early", 11), make_participant_row("short", 9))
    run_stream()
    assert collect_sorted_rows(table.read(), "match_id") == [("early",), ("waits",)]


def test_player_card_orders_late_game_chronologically(spark, tmp_path, seats, progress):
    cards = PlayerCards(spark, str(tmp_path / "cards"))
    latest_row = make_participant_row(
        "M3", 1, game_date=date_at_offset(3), summoner_name=None
    )
    seats.deliver(make_participant_row("M1", 1, won=None), latest_row)
    with stopped_at(IdempotentAppendTable, "append", after=True):
        cards.update(seats.stream, progress)
    seats.deliver(
        make_participant_row("M2", 1, game_date=date_at_offset(1), won=False),
        latest_row,
    )
    cards.update(seats.stream, progress)
    assert collect_sorted_rows(cards.read()) == [
        ("player-01", 3, 1, date_at_offset(3), "M3", 1, None, "WL?")
    ]


def test_quality_gate_detects_duplicates_across_batches(
    spark, tmp_path, seats, progress
):
    quality_gate = QualityGate(spark, str(tmp_path / "gate"))
    valid_row = make_participant_row("M1", 1)
    invalid_row = make_participant_row(
        "M1", 2, champion_id=None, won=None, game_date=None
    )
    seats.deliver(valid_row, valid_row, valid_row, invalid_row)
    with stopped_at(IdempotentAppendTable, "append", after=True):
        quality_gate.admit(seats.stream, progress)
    seats.deliver(valid_row, invalid_row, make_participant_row("M1", 3))
    quality_gate.admit(seats.stream, progress)

    assert collect_sorted_rows(quality_gate.clean.read(), "participant_id") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(quality_gate.summary(), "verdict", "row_count") == [
        ("accepted", 2),
        ("duplicate", 4),
        ("null_champion_id", 1),
    ]


def test_quality_gate_scans_batch_at_most_four_times(spark, tmp_path, seats, progress):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read():
        rows_read.add(1)
        return True

    rows = [
        make_participant_row("M1", 1),
        make_participant_row("M1", 1),
        make_participant_row("M1", 2, won=None),
        make_participant_row("M1", 3),
    ]
    seats.deliver(*rows)
    quality_gate = QualityGate(spark, str(tmp_path / "gate"))
    quality_gate.admit(seats.stream.filter(count_read.asNondeterministic()()), progress)
    assert len(rows) <= rows_read.value <= 4 * len(rows)


def test_quality_gate_handles_null_keys_invalid_duplicates_and_empty_batches(
    spark, tmp_path, seats, progress
):
    quality_gate = QualityGate(spark, str(tmp_path / "gate"))
    null_match_row = make_participant_row(None, 1, game_date=None)
    null_participant_row = make_participant_row("M1", 1, participant_id=None)
    invalid_row = make_participant_row("M1", 2, won=None)
    blank_row = make_participant_row("", 1, puuid="")
    conflicting_rows = [
        make_participant_row("M2", 1),
        make_participant_row("M2", 1, game_version=None),
    ]
    first_batch = [
        null_match_row,
        null_participant_row,
        null_participant_row,
        invalid_row,
        invalid_row,
        invalid_row,
        blank_row,
        *conflicting_rows,
    ]
    for batch in (first_batch, [], [null_match_row, null_match_row, invalid_row]):
        seats.deliver(*batch)
        quality_gate.admit(seats.stream, progress)

    assert collect_sorted_rows(
        quality_gate.clean.read(), "match_id", "participant_id"
    ) == [("", 1), ("M2", 1)]
    assert collect_sorted_rows(
        quality_gate.quarantine.read(),
        "match_id",
        "participant_id",
        "verdict",
        "copies",
    ) == [
        (None, 1, "duplicate", 2),
        (None, 1, "null_match_id", 1),
        ("M1", None, "duplicate", 1),
        ("M1", None, "null_participant_id", 1),
        ("M1", 2, "duplicate", 1),
        ("M1", 2, "duplicate", 2),
        ("M1", 2, "null_won", 1),
        ("M2", 1, "duplicate", 1),
        ("M2", 1, "duplicate", 1),
        ("M2", 1, "null_game_version", 1),
    ]
