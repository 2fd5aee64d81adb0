"""Tests for raw store compaction and repair. The corrupt payloads are synthetic test data."""

from datetime import UTC, timedelta
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matchlake.plans.runs import Run
from matchlake.plans.upkeep import compact, repair
from matchlake.session import session_settings
from matchlake.sources import run_files, schemas
from matchlake.sources.filesystem import FileSystem
from matchlake.sources.raw_input import read_raw_input
from matchlake.sources.raw_store import AppendOnlyTable, RawStore
from tests.builders import NOON, date_at_offset, make_match_document, make_df, run_copy
from tests.compare import collect_sorted_rows
from tests.faults import data_files, stopped_at


@pytest.fixture
def store(spark, tmp_path):
    return RawStore(spark, str(tmp_path))


def append_raw_matches(store, keys, day_offset=0.0, payload="éé"):
    df = make_df(
        store.spark,
        schemas.BRONZE_MATCHES,
        [(key, None, None, payload) for key in keys],
    )
    store.matches.add(Run.start(NOON + timedelta(days=day_offset)).stamp(df))


def read_keys_per_file(store) -> list[str]:
    file_uris = {
        uri for (uri,) in collect_sorted_rows(store.matches.stored_files(), "file_name")
    }
    tables = (pq.ParquetFile(uri.removeprefix("file:")).read() for uri in file_uris)
    return sorted("".join(table["match_key"].to_pylist()) for table in tables)


def test_compaction_preserves_write_order_and_rewrites_only_changed_partitions(
    spark, store, tmp_path
):
    for keys, day_offset in (("ed", 0), ("c", 0.1), ("ba", 0.2), ("x", 1), ("y", 1)):
        append_raw_matches(store, keys, day_offset)
    rows_before = collect_sorted_rows(store.matches.read())
    with stopped_at(FileSystem, "rename_if_free"):
        compact(store, target_bytes=12)
    assert compact(store, target_bytes=12) == 2
    assert read_keys_per_file(store) == ["ab", "dec", "xy"]
    assert collect_sorted_rows(store.matches.read()) == rows_before
    assert read_raw_input(spark, store.matches.path).count() == len(rows_before)

    compacted_files = data_files(tmp_path)
    append_raw_matches(store, "a", payload="offered again")
    assert compact(store) == 0 and data_files(tmp_path) == compacted_files
    append_raw_matches(store, "z", 1)
    assert compact(store) == 1 and read_keys_per_file(store) == ["ab", "dec", "xyz"]


def test_compaction_preserves_concurrent_append(store, monkeypatch):
    append_raw_matches(store, "a")
    append_raw_matches(store, "b")
    original_rename = FileSystem.rename_if_free

    def rename_after_concurrent_append(fs, source, target):
        monkeypatch.undo()
        append_raw_matches(store, "c")
        return original_rename(fs, source, target)

    monkeypatch.setattr(FileSystem, "rename_if_free", rename_after_concurrent_append)
    compact(store)
    assert read_keys_per_file(store) == ["ab", "c"]


def test_compaction_query_numbers_rows_in_one_file_per_date(ask):
    day_offsets = {"b": 0, "a": 0.1, "c": 0, "d": 1}
    documents = [
        (key, key, NOON + timedelta(days=day_offset), "")
        for key, day_offset in day_offsets.items()
    ]
    rows = ask("compact_raw_store", bronze_matches=documents)
    assert [row[3:5] for row in rows] == [
        (date_at_offset(0), 3),
        (date_at_offset(0), 1),
        (date_at_offset(0), 2),
        (date_at_offset(1), 1),
    ]
    assert [len(list(group)) for _, group in groupby(row[-1] for row in rows)] == [3, 1]
    assert ask("compact_raw_store") == []


def test_compaction_query_starts_from_one_file_per_run_and_date(ask):
    documents = [
        (f"M{n}", ("run", "", None)[n % 3], NOON + timedelta(days=n % 2), "")
        for n in range(30)
    ]
    rows = ask("compact_raw_store", bronze_matches=documents)
    assert [row[:2] for row in rows] == sorted(row[:2] for row in documents)
    first_commit_dir = Path(rows[0][-1].removeprefix("file:")).parents[2] / "commit=1"
    run_ids_per_file = [
        pq.ParquetFile(first_commit_dir / name).read()["run_id"]
        for name in data_files(first_commit_dir)
    ]
    assert [(len(run_ids), len(run_ids.unique())) for run_ids in run_ids_per_file] == [
        (5, 1)
    ] * 6


@pytest.mark.parametrize("remote", [False, True])
def test_write_run_files_preserves_rows_and_splits_large_runs(
    spark, tmp_path, monkeypatch, remote
):
    store_root = str(tmp_path)
    if remote:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.runs.link./raw", f"file:{store_root}"
        )
        store_root = "viewfs://runs/raw"
    run_ids = ["small", "small", None, None, "", *["large"] * 60]
    rows = [
        (f"M{n}", run_id, NOON + timedelta(days=n % 2), "é" * n)
        for n, run_id in enumerate(run_ids)
    ]
    documents_df = make_df(spark, schemas.BRONZE_MATCHES, rows)
    monkeypatch.setattr(run_files, "DOCUMENTS_PER_FILE", 10)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        run_files.write_run_files(documents_df, f"{store_root}/matches/commit=1")
    assert collect_sorted_rows(
        RawStore(spark, store_root).matches.read()
    ) == collect_sorted_rows(documents_df)
    for name in data_files(tmp_path):
        arrow_table = pq.ParquetFile(tmp_path / name).read()
        (ingested_at,) = arrow_table["ingested_at"].unique().to_pylist()
        assert f"ingest_date={ingested_at.astimezone(UTC).date()}" in name
        assert len(arrow_table["run_id"].unique()) == 1 and arrow_table.num_rows < 20


def test_compaction_does_not_reread_small_files(store, monkeypatch):
    append_raw_matches(store, "a")
    append_raw_matches(store, "b", 1)
    small_files = set(store.matches.read().inputFiles())
    reread_files = []
    original_replace_dates = AppendOnlyTable.replace_dates

    def spy_replace_dates(table, df, through_commit):
        reread_files.append(small_files & set(df.inputFiles()))
        original_replace_dates(table, df, through_commit)

    monkeypatch.setattr(AppendOnlyTable, "replace_dates", spy_replace_dates)
    compact(store)
    assert reread_files == [set()]


def test_read_excludes_files_replaced_by_compaction(store):
    append_raw_matches(store, "a")
    append_raw_matches(store, "x", 1)
    compact(store)
    append_raw_matches(store, "y", 1)
    compact(store)
    append_raw_matches(store, "b")
    assert read_keys_per_file(store) == ["a", "b", "xy"]
    assert len(store.matches.read().inputFiles()) == 3


def test_repair_prefers_earliest_valid_copy_and_recovers_from_failure(spark, store):
    stored_payloads = {
        "fine": make_match_document("fine"),
        "cut": "{",
        "wrong": make_match_document("other"),
        "hopeless": "",
    }
    stored_matches = [
        *((key, "run", NOON, payload) for key, payload in stored_payloads.items()),
        ("hand", None, NOON, "{"),
    ]
    run_copies = [
        run_copy("first but cut", "cut", "{", days=-1),
        run_copy("sound", "cut", make_match_document("cut")),
        run_copy("later", "cut", make_match_document("cut", gameId=2), days=1),
    ]
    service_payloads = [
        (key, make_match_document(key, gameId=3)) for key in ("cut", "wrong", "lost")
    ]
    repair_inputs = (
        make_df(
            spark,
            schemas.RUN_MANIFESTS,
            [{"unique_match_ids": ["fine", "lost", None, "lost"]}],
        ),
        make_df(spark, schemas.BRONZE_RUN_COPIES, run_copies),
        make_df(spark, schemas.MATCH_PAYLOADS, service_payloads),
    )
    stored_matches = make_df(spark, schemas.BRONZE_MATCHES, stored_matches)
    run = Run.start(NOON)
    with stopped_at(
        AppendOnlyTable, "add", when=lambda table, _: table is store.matches
    ):
        repair(stored_matches, *repair_inputs, store, run)

    assert collect_sorted_rows(repair(stored_matches, *repair_inputs, store, run)) == [
        ("cut", "broken", "run_copy", "sound"),
        ("hopeless", "broken", "none", None),
        ("lost", "lost", "service", None),
        ("wrong", "broken", "service", None),
    ]
    expected = {
        **stored_payloads,
        "hand": "{",
        **dict(service_payloads),
        "cut": make_match_document("cut"),
    }
    assert collect_sorted_rows(store.matches.read(), "match_key", "payload") == sorted(
        expected.items()
    )
    assert collect_sorted_rows(store.superseded.read(), "payload") == [
        ("{",),
        (stored_payloads["wrong"],),
    ]
    assert collect_sorted_rows(store.unrestored.read(), "match_key") == [("hopeless",)]
    rerun_report_df = repair(
        store.matches.read(),
        *repair_inputs,
        RawStore(spark, f"{store.root}/again"),
        run,
    )
    assert collect_sorted_rows(rerun_report_df, "source") == [("none",)]
