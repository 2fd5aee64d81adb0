"""Tests for the jobs that write, upsert and load the silver tables."""

import pytest

from matchlake.errors import NoDataError, NoValidMatchError, OutputExistsError
from matchlake.plans.transform import (
    SilverTables,
    bronze_to_silver,
    load_tables,
    quarantine_documents,
    reparse_quarantine,
    upsert_silver,
)
from matchlake.sources.partitioned import PartitionedTable
from tests.builders import (
    DAY_MS,
    NOON_MS,
    date_at_offset,
    make_match_document,
    entries,
    make_df,
    make_raw_df,
)
from tests.compare import collect_sorted_rows
from tests.faults import data_files, stopped_at


def make_document_on_day(match_id, day_offset, **overrides):
    created_ms = None if day_offset is None else NOON_MS + day_offset * DAY_MS
    return make_match_document(match_id, gameCreation=created_ms, **overrides)


@pytest.fixture
def tables(spark, tmp_path):
    return SilverTables(spark, str(tmp_path))


def test_existing_table_or_invalid_mode_fails_before_writing(spark, tables, tmp_path):
    (tmp_path / "silver_participants").mkdir()
    with pytest.raises(OutputExistsError):
        bronze_to_silver(make_raw_df(spark, make_match_document()), tables)
    with pytest.raises(ValueError, match="mode"):
        bronze_to_silver(
            make_raw_df(spark, make_match_document()), tables, mode="append"
        )
    assert not data_files(tmp_path)


def test_overwrite_replaces_all_data_unless_no_match_is_valid(spark, tables, tmp_path):
    bronze_to_silver(
        make_raw_df(
            spark, make_document_on_day("old", 0), make_document_on_day("undated", None)
        ),
        tables,
    )
    initial_files = data_files(tmp_path)

    with pytest.raises(NoValidMatchError):
        bronze_to_silver(
            make_raw_df(spark, make_match_document(gameDuration=0)),
            tables,
            mode="overwrite",
        )
    assert data_files(tmp_path) == initial_files

    bronze_to_silver(
        make_raw_df(spark, make_document_on_day("new", 1)), tables, mode="overwrite"
    )
    assert not data_files(tmp_path) & initial_files
    assert collect_sorted_rows(
        tables.matches_with_totals(), "match_id", "game_date", "players"
    ) == [("new", date_at_offset(1), 10)]


def test_after_write_callback_receives_selected_documents(spark, tables):
    # The malformed and empty payloads are synthetic test data.
    invalid_payloads = [
        "{broken",
        "",
        None,
        make_match_document(None),
        make_match_document("short", participants=entries(9)),
    ]
    raw_df = make_raw_df(
        spark,
        *invalid_payloads,
        make_match_document("M1", gameDuration=0),
        make_match_document("M1"),
        make_match_document("M1"),
    )
    accepted_sources = []

    def collect_accepted_sources(merged_df):
        accepted_sources.extend(
            collect_sorted_rows(
                merged_df.filter("accepted"), "match_id", "header.source_key"
            )
        )

    counts = bronze_to_silver(raw_df, tables, after_write=collect_accepted_sources)
    assert accepted_sources == [("M1", "key-0006")]
    assert (counts["raw_matches"], counts["silver_matches"]) == (8, 1)


def test_upsert_moves_matches_skips_unchanged_partitions_and_recovers_from_failure(
    spark, tables, tmp_path
):
    existing_payloads = [
        make_document_on_day("same", 0),
        make_document_on_day("spoilt", 0),
        make_document_on_day("moves", None),
        make_document_on_day("shrinks", 2),
    ]
    bronze_to_silver(
        make_raw_df(spark, *existing_payloads, make_document_on_day("neighbour", 2)),
        tables,
    )
    unaffected_files = {
        name for name in data_files(tmp_path) if str(date_at_offset(0)) in name
    }
    updates_df = make_raw_df(
        spark,
        make_document_on_day("same", 0),
        make_document_on_day("spoilt", 0, participants=entries(9)),
        make_document_on_day("moves", 3),
        make_document_on_day(
            "shrinks", 2, gameMode="SKIRMISH", participants=entries(4)
        ),
        make_document_on_day("added", 3),
    )

    with stopped_at(
        PartitionedTable,
        "replace_groups",
        when=lambda table, *_: table is tables.matches,
    ):
        upsert_silver(updates_df, tables)
    upsert_silver(updates_df, tables)

    expected = [
        ("added", date_at_offset(3), 10),
        ("moves", date_at_offset(3), 10),
        ("neighbour", date_at_offset(2), 10),
        ("same", date_at_offset(0), 10),
        ("shrinks", date_at_offset(2), 4),
        ("spoilt", date_at_offset(0), 10),
    ]
    assert collect_sorted_rows(tables.matches.read(), "match_id", "game_date") == [
        row[:2] for row in expected
    ]
    assert (
        collect_sorted_rows(
            tables.participants.read().groupBy("match_id", "game_date").count()
        )
        == expected
    )
    files_after_upsert = data_files(tmp_path)
    assert unaffected_files and unaffected_files <= files_after_upsert

    assert (
        collect_sorted_rows(upsert_silver(updates_df, tables), "action")
        == [("unchanged",)] * 4
    )
    assert data_files(tmp_path) == files_after_upsert


def test_relaxed_roster_rule_recovers_quarantined_matches_once(spark, tables, tmp_path):
    raw_df = make_raw_df(
        spark,
        *[
            make_document_on_day("whole", 0),
            make_document_on_day("whole", 0, participants=entries(9)),
        ],
        make_document_on_day("halves", 1, participants=entries(5)),
        make_document_on_day("eight", 1, participants=entries(8)),
        make_document_on_day("halves", 1, participants=entries(9)[4:], gameDuration=0),
    )
    bronze_to_silver(raw_df, tables)
    initial_files = data_files(tmp_path)
    quarantine_path = str(tmp_path / "quarantine")
    quarantine_documents(raw_df, quarantine_path)
    with stopped_at(
        PartitionedTable,
        "replace_groups",
        when=lambda table, *_: table is tables.matches,
    ):
        reparse_quarantine(quarantine_path, tables, (9, 10))
    assert collect_sorted_rows(
        reparse_quarantine(quarantine_path, tables, (9, 10))
    ) == [("key-0002",)]

    totals = collect_sorted_rows(tables.matches_with_totals(), "match_id", "players")
    assert totals == [("halves", 9), ("whole", 10)]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(quarantine_path), "match_id", "reason"
    )
    assert quarantined_rows == [
        ("eight", "bad_roster"),
        ("halves", "bad_duration"),
        ("whole", "duplicate"),
    ]
    final_files = data_files(tmp_path)
    assert reparse_quarantine(quarantine_path, tables, (9, 10)).isEmpty()
    assert initial_files < final_files == data_files(tmp_path)


def test_load_replaces_table_ignores_marker_files_and_requires_data(spark, tmp_path):
    schema = {"value": "int", "game_date": "date"}
    source_table = PartitionedTable(spark, str(tmp_path / "table"), schema)
    source_table.write(make_df(spark, schema, [(1, date_at_offset(0))]))
    load_tables({"loaded": source_table})
    assert collect_sorted_rows(spark.sql("SELECT * FROM loaded")) == [
        (1, date_at_offset(0))
    ]

    source_table.write(
        make_df(spark, schema, [(2, date_at_offset(1)), (3, None)]), mode="overwrite"
    )
    (tmp_path / "table" / "notes.txt").write_text("marker")
    (tmp_path / "table" / f"game_date={date_at_offset(1)}" / "DONE").write_text(
        "marker"
    )
    load_tables({"loaded": source_table})
    assert collect_sorted_rows(spark.sql("SELECT * FROM loaded")) == [
        (2, date_at_offset(1)),
        (3, None),
    ]
    assert collect_sorted_rows(source_table.read()) == [
        (2, date_at_offset(1)),
        (3, None),
    ]

    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "_SUCCESS").touch()
    empty_table = PartitionedTable(spark, str(tmp_path / "empty"), schema)
    with pytest.raises(NoDataError):
        load_tables({"never_loaded": source_table, "loaded": empty_table})
    assert not spark.catalog.tableExists("never_loaded")


def test_load_does_not_drop_managed_table_at_source_path(spark):
    schema = {"value": "int", "game_date": "date"}
    make_df(spark, schema, [(1, date_at_offset(0))]).write.partitionBy(
        "game_date"
    ).saveAsTable("owner")
    source_table = PartitionedTable(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/owner", schema
    )
    with pytest.raises(OutputExistsError):
        load_tables({"owner": source_table})
    assert collect_sorted_rows(source_table.read()) == [(1, date_at_offset(0))]
