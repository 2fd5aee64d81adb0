"""End-to-end CLI tests, from input files to output tables."""

import pyarrow.parquet as pq
import pytest

from matchlake.cli import main
from matchlake.plans import refresh
from matchlake.sources.lease import exclusive_run
from matchlake.sources.schemas import INPUT_TABLES
from tests.builders import make_arrow_table, make_match_document, entries
from tests.compare import collect_sorted_rows
from tests.faults import stopped_at


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        exit_code = main([str(arg) for arg in args], spark)
        return exit_code, "".join(capsys.readouterr())

    return run_cli


@pytest.fixture
def data(tmp_path):
    """Write inputs for two ladder players with one match each. The second match has no result."""
    tables = {
        "ladder_entries": [
            ("RANKED_SOLO_5x5", "GOLD", "I", 1, n, f"p{n}") for n in (1, 2)
        ],
        "player_accounts": [("p1", "Ann", "T")],
        "player_requests": [(1, "Ann", "T"), (2, "Nobody", "T")],
        "match_history": [("p1", "M1", 420, 1), ("p2", "M2", 420, 2)],
        "match_payloads": [
            ("M1", make_match_document("M1")),
            ("M2", make_match_document("M2", participants=entries(win=None))),
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), tmp_path / f"{name}.parquet"
        )
    return tmp_path


def test_transform_prints_counts_and_fails_if_output_exists(run, tmp_path):
    (tmp_path / "match.json").write_text(make_match_document())
    command = (
        "transform",
        "--input",
        tmp_path / "match.json",
        "--output",
        tmp_path / "silver",
    )
    assert run(*command) == (
        0,
        "raw_matches=1, raw_participants=10, rejected_participants=0, rejected_matches=0, "
        "silver_matches=1, silver_participants=10\n",
    )
    exit_code, output = run(*command)
    assert exit_code == 1 and "overwrite" in output


def test_refresh_recovers_from_interruption_and_fails_on_invalid_data(spark, run, data):
    command = (
        "refresh",
        "--data",
        data,
        "--store",
        data / "raw",
        "--output",
        data / "lake",
    )
    with exclusive_run(spark, str(data / "lake")):
        exit_code, output = run(*command)
    assert exit_code == 1 and "Another run" in output

    with stopped_at(refresh, "load_tables"):
        run(*command, "--player-count", 1)
    assert run(*command, "--player-count", 1)[0] == 0
    query = "SELECT player_games, win_rate FROM gold_champion_performance"
    assert collect_sorted_rows(spark.sql(query)) == [(1, 0.0)] * 5 + [(1, 1.0)] * 5
    assert run("sql", "--input", data / "lake", query)[1].count("|1.0") == 5

    for _ in ("first try", "retry under the same run id"):
        exit_code, output = run(*command, "--clock", "2026-02-02")
        assert exit_code == 1 and "silver_participants.not_null_won (1)" in output
    (failed_rows_path,) = (data / "lake" / "test_failures").glob(
        "*/silver_participants/not_null_won"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(failed_rows_path)), "match_id"
    ) == [("M2",)]


def test_ingest_players_reports_unknown_accounts(run, data):
    command = ("ingest-players", "--data", data, "--store", data / "raw")
    exit_code, output = run(*command)
    assert exit_code == 1 and "stored=1, unknown_account=1" in output
    assert run(*command, "--player", "Ann", "T")[0] == 0


def test_scheduled_ingestion_is_idempotent(run, data):
    command = (
        "ingest-cohort",
        "--data",
        data,
        "--store",
        data / "raw",
        "--clock",
        "2026-02-02",
    )
    exit_code, output = run(*command)
    assert (
        exit_code == 0 and "players=2, unique_match_count=2, uploaded_new=2" in output
    )
    assert (data / "raw" / output.partition("manifest_location=")[2].strip()).is_dir()
    assert run(*command) == (0, output)
    assert run("compact", "--store", data / "raw") == (0, "dates=1\n")
    assert run(*command) == (0, output)


def test_query_saves_result_as_parquet(spark, run, awkward_dir, tmp_path):
    output_path = tmp_path / "result"
    assert (
        run("query", "top_win_rate", "--data", awkward_dir, "--save", output_path)[0]
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(output_path)), "win_rank") == [
        (n,) for n in range(1, 8)
    ]
