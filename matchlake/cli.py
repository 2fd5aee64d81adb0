"""Run ingestion, transform, gold and streaming jobs, or a predefined query."""

import argparse
import hashlib
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchlake.errors import IngestionError, JobError
from matchlake.operators.discovery import (
    DEFAULT_COHORT,
    FULL_LADDER,
    Cohort,
    LadderFilter,
)
from matchlake.plans import ingest, publish, run_copies, transform, upkeep
from matchlake.plans.ingest import MatchService
from matchlake.plans.refresh import refresh
from matchlake.plans.runs import Run
from matchlake.plans.transform import SilverTables
from matchlake.queries.index import all_queries
from matchlake.session import SMALL_FILE_SETTINGS, build_session
from matchlake.sources import catalog, schemas
from matchlake.sources.filesystem import FileSystem
from matchlake.sources.partitioned import WRITE_MODES, PartitionedTable
from matchlake.sources.raw_input import read_raw_input
from matchlake.sources.raw_store import RawStore
from matchlake.sources.tables import (
    read_parquet,
    read_table,
    read_tables,
    create_single_row_df,
)
from matchlake.streaming import documents, whole_matches
from matchlake.streaming.live_gold import StreamingGoldTable
from matchlake.streaming.match_volume import MatchVolume
from matchlake.streaming.player_cards import PlayerCards
from matchlake.streaming.quality_gate import QualityGate
from matchlake.streaming.runner import read_parquet_stream

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success or 1 on a ``JobError``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    spark = spark or build_session(f"matchlake {args.command}", SMALL_FILE_SETTINGS)
    try:
        args.handler(spark, args)
    except JobError as error:
        print(f"Error: {error}", file=sys.stderr)
        return 1
    return 0


def _ingest_cohort(spark: SparkSession, args: Arguments) -> None:
    """Ingest recent ranked matches for the first players on a ladder page."""
    service = MatchService.read(spark, args.data)
    store = _build_raw_store(spark, args)
    _print_metrics(
        ingest.ingest_cohort(
            service, store, _start_or_resume_run(args), _build_cohort(args)
        ).summary()
    )


def _ingest_ladder(spark: SparkSession, args: Arguments) -> None:
    """Ingest recent ranked matches for an entire ladder, tier or division."""
    service = MatchService.read(spark, args.data)
    store = _build_raw_store(spark, args)
    result = ingest.ingest_ladder(
        service,
        store,
        _start_or_resume_run(args),
        _build_ladder_slice(args),
        args.matches_per_player,
    )
    _print_metrics(result.summary())


def _ingest_players(spark: SparkSession, args: Arguments) -> None:
    """Ingest the latest matches of one player, or all in player_requests, as run-scoped copies."""
    service = MatchService.read(spark, args.data)
    store = _build_raw_store(spark, args)
    if args.player:
        game_name, tag_line = args.player
        request = {
            "game_name": game_name,
            "tag_line": tag_line,
            "match_count": args.count,
        }
        requests = create_single_row_df(
            spark, request, schemas.to_ddl(schemas.PLAYER_REQUESTS)
        )
    else:
        requests = read_table(spark, args.data, "player_requests")
    results = ingest.ingest_players(
        service, requests, store, _start_or_resume_run(args, suffix="")
    )
    status_counts = _count_by_outcome(results, "status")
    _print_metrics(status_counts)
    if set(status_counts) - {"stored"}:
        results.filter(col("status") != "stored").select(
            "request_id", "match_id", "status"
        ).show()
        raise IngestionError(
            "Some requests could not be served. The others were stored."
        )


def _merge_copies(spark: SparkSession, args: Arguments) -> None:
    """Merge run-scoped copies into the append-only store."""
    copies = read_parquet(spark, args.input, schemas.BRONZE_RUN_COPIES)
    merge_results = run_copies.merge_run_copies(copies, _build_raw_store(spark, args))
    _print_metrics(_count_by_outcome(merge_results, "verdict"))


def _expire_copies(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the run-scoped store, dropping superseded copies older than 90 days."""
    copies = read_parquet(spark, args.input, schemas.BRONZE_RUN_COPIES)
    report = run_copies.expire_run_copies(
        copies, args.output, args.clock or datetime.now(UTC)
    )
    metric_columns = report.drop("ingest_date").columns
    _print_metrics(
        report.agg(*[F.sum(name).alias(name) for name in metric_columns])
        .first()
        .asDict()
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files in the append-only store into a few large files."""
    _print_metrics(
        {"dates": upkeep.compact(RawStore(spark, args.store), args.target_bytes)}
    )


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Write a new store with missing and corrupt documents restored."""
    table_names = (
        "bronze_matches",
        "run_manifests",
        "bronze_run_copies",
        "match_payloads",
    )
    tables = read_tables(spark, args.data, *table_names)
    _print_metrics(
        _count_by_outcome(
            upkeep.repair(
                *tables, RawStore(spark, args.output), _start_or_resume_run(args)
            ),
            "source",
        )
    )


def _transform(spark: SparkSession, args: Arguments) -> None:
    """Build both silver tables from a raw table, a JSON file, or a folder or glob of JSON files."""
    raw = read_raw_input(spark, args.input)
    tables = SilverTables(spark, args.output)
    _print_metrics(transform.bronze_to_silver(raw, tables, args.mode))


def _teams(spark: SparkSession, args: Arguments) -> None:
    """Build the silver teams table, including bans and objectives."""
    raw = read_raw_input(spark, args.input)
    tables = SilverTables(spark, args.output)
    transform.write_teams(raw, tables, args.mode)
    _print_metrics({"silver_teams": tables.teams.read().count()})


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Quarantine documents and player entries that fail silver validation, with the reasons."""
    raw = read_raw_input(spark, args.input)
    documents_path = f"{args.output}/documents"
    entries_path = f"{args.output}/participants"
    _print_metrics(
        _count_by_outcome(
            transform.quarantine_documents(raw, documents_path, args.mode), "reason"
        )
    )
    _print_metrics(
        _count_by_outcome(
            transform.quarantine_entries(raw, entries_path, args.mode), "reason"
        )
    )


def _reparse(spark: SparkSession, args: Arguments) -> None:
    """Load quarantined documents into silver if they pass a relaxed roster size rule."""
    path = f"{args.input}/documents"
    tables = SilverTables(spark, args.output)
    _print_metrics(
        {
            "admitted": transform.reparse_quarantine(
                path, tables, tuple(args.roster)
            ).count()
        }
    )


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert newly fetched documents into existing silver tables."""
    raw = read_raw_input(spark, args.input)
    tables = SilverTables(spark, args.output)
    _print_metrics(_count_by_outcome(transform.upsert_silver(raw, tables), "action"))


def _load(spark: SparkSession, args: Arguments) -> None:
    """Create or replace the catalog tables for the two silver folders."""
    tables = SilverTables(spark, args.input).by_name()
    transform.load_tables(tables)
    _print_metrics({name: table.path for name, table in tables.items()})


def _gold(spark: SparkSession, args: Arguments) -> None:
    """Load silver, rebuild the gold catalog table and run the data tests."""
    _load(spark, args)
    gold = publish.build_gold(spark, args.output)
    report = publish.run_data_tests(
        spark.table(catalog.SILVER_PARTICIPANTS_TABLE), gold
    )
    report.summary.show(truncate=False)
    report.write_offenders(f"{args.output}/test_failures/{Run.start().run_id}")
    report.raise_on_failure()


def _refresh_gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild only the gold date partitions that have new player rows."""
    participants = read_parquet(spark, args.input, schemas.WAREHOUSE_PARTICIPANTS)
    table = PartitionedTable(spark, args.output, schemas.GOLD_CHAMPION_PERFORMANCE)
    actions = publish.refresh_gold(participants, table, args.since)
    _print_metrics(_count_by_outcome(actions, "refresh_action"))


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Ingest the cohort, rebuild and load silver, then rebuild and test gold."""
    service = MatchService.read(spark, args.data)
    store = _build_raw_store(spark, args)
    result = refresh(
        service, store, args.output, _start_or_resume_run(args), _build_cohort(args)
    )
    _print_metrics({**result.ingestion.summary(), **result.silver_counts})


def _stream_landing(spark: SparkSession, args: Arguments) -> None:
    """Stream run-scoped copies into the raw store, deduplicating by match."""
    copies = read_parquet_stream(spark, args.input, schemas.BRONZE_RUN_COPIES)
    documents.land_arrivals(copies, _build_raw_store(spark, args), args.checkpoint)


def _stream_silver(spark: SparkSession, args: Arguments) -> None:
    """Update both silver tables from a stream of run-scoped copies."""
    copies = read_parquet_stream(spark, args.input, schemas.BRONZE_RUN_COPIES)
    documents.update_silver(copies, SilverTables(spark, args.output), args.checkpoint)


def _stream_gold(spark: SparkSession, args: Arguments) -> None:
    """Update a gold table from a stream of player rows."""
    players = read_parquet_stream(spark, args.input, schemas.WAREHOUSE_PARTICIPANTS)
    StreamingGoldTable(spark, args.output).update(players, args.checkpoint)


def _stream_volume(spark: SparkSession, args: Arguments) -> None:
    """Update sliding-window match counts from a stream of match rows."""
    matches = read_parquet_stream(spark, args.input, schemas.WAREHOUSE_MATCHES)
    MatchVolume(spark, args.output).update(matches, args.checkpoint)


def _stream_rosters(spark: SparkSession, args: Arguments) -> None:
    """Combine the player and match streams and emit matches once they are complete."""
    matches = read_parquet_stream(spark, args.matches, schemas.WAREHOUSE_MATCHES)
    players = read_parquet_stream(spark, args.input, schemas.WAREHOUSE_PARTICIPANTS)
    table = whole_matches.get_complete_matches_table(spark, args.output)
    whole_matches.release_whole_matches(matches, players, table, args.checkpoint)


def _stream_cards(spark: SparkSession, args: Arguments) -> None:
    """Update the player cards from a stream of player rows."""
    players = read_parquet_stream(spark, args.input, schemas.WAREHOUSE_PARTICIPANTS)
    PlayerCards(spark, args.output).update(players, args.checkpoint)


def _stream_gate(spark: SparkSession, args: Arguments) -> None:
    """Validate a stream of player rows and route each to the clean or quarantine table."""
    players = read_parquet_stream(spark, args.input, schemas.WAREHOUSE_PARTICIPANTS)
    QualityGate(spark, args.output).admit(players, args.checkpoint)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query against the silver and gold tables in a folder."""
    transform.load_tables(SilverTables(spark, args.input).by_name())
    gold_path = f"{args.input}/{catalog.GOLD_TABLE}"
    if FileSystem(spark, gold_path).exists(gold_path):
        spark.read.parquet(gold_path).createOrReplaceTempView(catalog.GOLD_TABLE)
    try:
        _output_result(spark.sql(args.statement), args)
    finally:
        spark.catalog.dropTempView(catalog.GOLD_TABLE)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query against the input tables and show or save its result."""
    _output_result(all_queries()[args.name](spark, args.data), args)


def _output_result(result: DataFrame, args: Arguments) -> None:
    if args.save:
        result.write.parquet(args.save, args.mode)
    else:
        result.show(truncate=False)


def _build_raw_store(spark: SparkSession, args: Arguments) -> RawStore:
    inherited = (
        read_parquet(spark, args.inherit, schemas.BRONZE_MATCHES)
        if args.inherit
        else None
    )
    return RawStore(spark, args.store, inherited)


def _build_ladder_slice(args: Arguments) -> LadderFilter:
    return LadderFilter(args.ladder, args.tier, args.division, args.page)


def _build_cohort(args: Arguments) -> Cohort:
    try:
        return Cohort(
            _build_ladder_slice(args), args.player_count, args.matches_per_player
        )
    except ValueError as error:
        raise JobError(error) from error


def _start_or_resume_run(args: Arguments, suffix: str | None = None) -> Run:
    """Start or resume a run, printing its id first so that it is available if the run fails.

    With ``--clock``, the id is derived from the arguments, so a scheduler retry reuses the same id.
    """
    if suffix is None and args.clock:
        options = sorted(item for item in vars(args).items() if item[0] != "handler")
        suffix = hashlib.sha256(repr(options).encode()).hexdigest()[:8]
    run = args.resume or Run.start(args.clock, suffix)
    _print_metrics({"run_id": run.run_id})
    return run


def _count_by_outcome(df: DataFrame, outcome_column: str) -> dict[str, int]:
    """Count rows per value of a low-cardinality outcome column."""
    return dict(sorted(df.groupBy(outcome_column).count().collect()))


def _print_metrics(metrics: Mapping[str, object]) -> None:
    print(", ".join(f"{name}={value}" for name, value in metrics.items()), flush=True)


def _parse_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "a Spark SQL query"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--input": {"required": True, "help": "file or folder to read"},
    "--output": {"required": True, "help": "folder to write"},
    "--matches": {"required": True, "help": "folder in which match rows arrive"},
    "--checkpoint": {
        "required": True,
        "help": "the stream's own folder for progress and state",
    },
    "--store": {"required": True, "help": "root of the raw store"},
    "--inherit": {"help": "an earlier raw table whose matches count as already stored"},
    "--save": {"help": "folder for the result as Parquet"},
    "--mode": {"choices": WRITE_MODES, "default": "error", "help": "if output exists"},
    "--since": {
        "required": True,
        "type": _parse_datetime,
        "help": "when gold was last built",
    },
    "--clock": {
        "type": _parse_datetime,
        "help": "the time of the run, ISO 8601 (default: now)",
    },
    "--resume": {
        "type": Run,
        "metavar": "RUN_ID",
        "help": "finish a run that was stopped",
    },
    "--player": {
        "nargs": 2,
        "metavar": ("NAME", "TAG"),
        "help": "one player's public name",
    },
    "--count": {
        "type": int,
        "help": "how many of that player's matches, 1 to 5 (default: 3)",
    },
    "--target-bytes": {
        "type": int,
        "default": upkeep.TARGET_FILE_BYTES,
        "help": "per file",
    },
    "--roster": {
        "required": True,
        "nargs": 2,
        "type": int,
        "metavar": ("LEAST", "MOST"),
    },
    "--ladder": {"default": FULL_LADDER.queue_type, "help": "default: %(default)s"},
    "--tier": {"help": "default: %(default)s"},
    "--division": {"help": "default: %(default)s"},
    "--page": {"type": int, "help": "default: %(default)s"},
    "--player-count": {"type": int, "default": DEFAULT_COHORT.player_count},
    "--matches-per-player": {"type": int, "default": DEFAULT_COHORT.matches_per_player},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *options: str, **defaults: object
    ) -> None:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        command.set_defaults(handler=handler, **defaults)

    store_opts = ("--store", "--inherit")
    io_opts = ("--input", "--output")
    run_opts = ("--data", *store_opts, "--clock", "--resume")
    ladder_opts = ("--ladder", "--tier", "--division", "--page", "--matches-per-player")
    page = DEFAULT_COHORT.page
    cohort_defaults = {
        "tier": page.tier,
        "division": page.division,
        "page": page.page_no,
    }

    add_command(
        "ingest-cohort",
        _ingest_cohort,
        *run_opts,
        *ladder_opts,
        "--player-count",
        **cohort_defaults,
    )
    add_command("ingest-ladder", _ingest_ladder, *run_opts, *ladder_opts)
    add_command("ingest-players", _ingest_players, *run_opts, "--player", "--count")
    add_command("merge-copies", _merge_copies, "--input", *store_opts)
    add_command("expire-copies", _expire_copies, *io_opts, "--clock")
    add_command("compact", _compact, "--store", "--target-bytes")
    add_command("repair", _repair, "--data", "--output", "--clock", "--resume")
    add_command("transform", _transform, *io_opts, "--mode")
    add_command("teams", _teams, *io_opts, "--mode")
    add_command("quarantine", _quarantine, *io_opts, "--mode")
    add_command("reparse", _reparse, *io_opts, "--roster")
    add_command("upsert", _upsert, *io_opts)
    add_command("load", _load, "--input")
    add_command("gold", _gold, *io_opts)
    add_command("refresh-gold", _refresh_gold, *io_opts, "--since")
    add_command(
        "refresh",
        _refresh,
        *run_opts,
        "--output",
        *ladder_opts,
        "--player-count",
        **cohort_defaults,
    )
    add_command(
        "stream-landing", _stream_landing, "--input", *store_opts, "--checkpoint"
    )
    add_command("stream-silver", _stream_silver, *io_opts, "--checkpoint")
    add_command("stream-gold", _stream_gold, *io_opts, "--checkpoint")
    add_command("stream-volume", _stream_volume, *io_opts, "--checkpoint")
    add_command(
        "stream-rosters", _stream_rosters, *io_opts, "--matches", "--checkpoint"
    )
    add_command("stream-cards", _stream_cards, *io_opts, "--checkpoint")
    add_command("stream-gate", _stream_gate, *io_opts, "--checkpoint")
    add_command("sql", _sql, "statement", "--input", "--save", "--mode")
    add_command("query", _query, "name", "--data", "--save", "--mode")
    return parser
