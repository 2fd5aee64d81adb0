"""Tests for insert-only appends, partition rewrites, leases and the shared scratch directory."""

import os
import time
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from matchlake.errors import AlreadyRunningError, JobError
from matchlake.session import run_in_parallel, session_settings
from matchlake.sources.filesystem import FileSystem
from matchlake.sources.lease import exclusive_run
from matchlake.sources.partitioned import PartitionedTable
from matchlake.sources.raw_store import AppendOnlyTable
from matchlake.sources.scratch import (
    make_scratch_path,
    get_shared_dir,
    successive_tables,
)
from tests.builders import date_at_offset, make_df
from tests.compare import collect_sorted_rows
from tests.faults import data_files, stopped_at

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}
DATED_KEY_VALUE_SCHEMA = {**KEY_VALUE_SCHEMA, "game_date": "date"}


@pytest.fixture
def table(spark, tmp_path):
    return AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])


def make_key_value_df(spark, keys, value):
    return make_df(
        spark,
        {**KEY_VALUE_SCHEMA, "ingest_date": "date"},
        [(key, value, date_at_offset(0)) for key in keys],
    )


def test_first_write_wins_and_duplicate_append_is_noop(spark, table, tmp_path):
    assert table.read().isEmpty()
    table.add(make_key_value_df(spark, "ab", 1))
    table.add(make_key_value_df(spark, "bB", 2))
    assert collect_sorted_rows(table.read()) == [("B", 2), ("a", 1), ("b", 1)]

    table.add(make_key_value_df(spark, "aB", 3))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["commit=1", "commit=2"]


def test_commit_conflict_retry_appends_only_new_keys(spark, table, monkeypatch):
    original_rename = FileSystem.rename_if_free

    def rename_after_concurrent_append(fs, source, target):
        monkeypatch.undo()
        table.add(make_key_value_df(spark, "ab", 1))
        return original_rename(fs, source, target)

    monkeypatch.setattr(FileSystem, "rename_if_free", rename_after_concurrent_append)
    table.add(make_key_value_df(spark, "bc", 2))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1), ("c", 2)]


def test_commit_conflict_with_disjoint_keys_reuses_staged_files(
    spark, table, tmp_path, monkeypatch
):
    original_rename = FileSystem.rename_if_free
    staged_files = set()

    def rename_after_concurrent_append(fs, source, target):
        monkeypatch.undo()
        staged_files.update(data_files(Path(source)))
        table.add(make_key_value_df(spark, "ab", 1))
        return original_rename(fs, source, target)

    monkeypatch.setattr(FileSystem, "rename_if_free", rename_after_concurrent_append)
    table.add(make_key_value_df(spark, "c", 2))
    assert data_files(tmp_path / "commit=2") == staged_files
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1), ("c", 2)]


def test_concurrent_writers_store_each_key_once(spark, table):
    writers = [
        partial(table.add, make_key_value_df(spark, f"xy{writer_id}", writer_id))
        for writer_id in range(4)
    ]
    run_in_parallel(spark, *writers)
    assert [key for key, _ in collect_sorted_rows(table.read())] == list("0123xy")


def test_rename_detects_target_created_after_existence_check(
    spark, tmp_path, monkeypatch
):
    for name in ("_mine", "taken"):
        (tmp_path / name).mkdir()
        (tmp_path / name / f"part-{name}").touch()
    fs = FileSystem(spark, str(tmp_path))
    monkeypatch.setattr(fs, "exists", lambda _: monkeypatch.undo())

    assert not fs.rename_if_free(str(tmp_path / "_mine"), str(tmp_path / "taken"))
    assert data_files(tmp_path) == {"_mine/part-_mine", "taken/part-taken"}


def test_interrupted_rewrite_loses_no_rows(spark, tmp_path):
    partitioned_table = PartitionedTable(
        spark, str(tmp_path / "table"), DATED_KEY_VALUE_SCHEMA
    )
    partitioned_table.write(
        make_df(
            spark,
            DATED_KEY_VALUE_SCHEMA,
            [("stays", 1, date_at_offset(0)), ("goes", 1, None)],
        )
    )
    with stopped_at(PartitionedTable, "overwrite_partitions"):
        partitioned_table.rewrite(
            partitioned_table.read_for_update().filter("key = 'stays'"),
            may_empty=[None],
        )
    # Simulate the worst case: the old partition is deleted before its replacement is written.
    for path in (tmp_path / "table" / f"game_date={date_at_offset(0)}").iterdir():
        path.unlink()

    partitioned_table.rewrite(partitioned_table.read_for_update().replace(1, 2))
    assert collect_sorted_rows(partitioned_table.read_for_update()) == [
        ("stays", 2, date_at_offset(0))
    ]


def test_lease_is_exclusive_while_renewed(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path), lapse_seconds=2):
        time.sleep(2.5)
        with pytest.raises(AlreadyRunningError), exclusive_run(spark, str(tmp_path), 2):
            pass
    assert not list(tmp_path.iterdir())


def test_expired_lease_is_ignored_but_not_deleted(spark, tmp_path):
    marker = tmp_path / "_lease-killed" / "alive"
    marker.parent.mkdir()
    marker.touch()
    os.utime(marker, (time.time() - 600,) * 2)
    with exclusive_run(spark, str(tmp_path)):
        pass
    assert marker.exists()


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert make_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_session_settings_are_restored_after_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_session_setting_persists_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    original_conf = spark.conf.getAll
    first_context = session_settings(spark, {conf_key: "5"})
    first_context.__enter__()
    with session_settings(spark, {conf_key: "5"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "5"
    assert spark.conf.getAll == original_conf


def test_successive_tables_retains_only_latest_table(spark):
    with successive_tables("counting") as materialize:
        df = spark.range(1)
        for _ in range(3):
            df = materialize(df.selectExpr("id + 1 AS id"))
            assert len(list(Path(get_shared_dir(spark)).glob("*counting*"))) == 1
        assert collect_sorted_rows(df) == [(3,)]
    assert not list(Path(get_shared_dir(spark)).glob("*counting*"))
