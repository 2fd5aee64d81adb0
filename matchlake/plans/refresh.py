"""End-to-end refresh, from ladder ingestion to the tested gold table, in one Spark application."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchlake.operators.discovery import DEFAULT_COHORT, Cohort
from matchlake.plans.ingest import IngestionResult, MatchService, ingest_cohort
from matchlake.plans.publish import QualityReport, build_gold, run_data_tests
from matchlake.plans.runs import Run
from matchlake.plans.transform import SilverTables, bronze_to_silver, load_tables
from matchlake.sources.catalog import SILVER_PARTICIPANTS_TABLE
from matchlake.sources.lease import exclusive_run
from matchlake.sources.raw_input import select_keyed_payloads
from matchlake.sources.raw_store import RawStore


@dataclass(frozen=True)
class RefreshResult:
    """The results of each refresh stage."""

    ingestion: IngestionResult
    silver_counts: dict[str, int]
    gold: DataFrame
    quality: QualityReport


def refresh(
    service: MatchService,
    store: RawStore,
    output: str,
    run: Run,
    cohort: Cohort = DEFAULT_COHORT,
    strict: bool = True,
) -> RefreshResult:
    """Ingest a cohort, rebuild and load silver, then rebuild and test gold, all under ``output``.

    Ingestion is append-only and every later stage fully overwrites its output, so a rerun after
    an interruption at any point produces the same tables. Concurrent refreshes of the same output
    are rejected. If ``strict``, invalid ingestion input or a failed data test fails the run, and
    rows that fail a test are written to ``<output>/test_failures/<run id>``.
    """
    spark = service.ladder.sparkSession
    with exclusive_run(spark, output):
        ingestion = ingest_cohort(service, store, run, cohort, strict)
        tables = SilverTables(spark, output)
        counts = bronze_to_silver(
            select_keyed_payloads(store.matches.read()), tables, mode="overwrite"
        )
        load_tables(tables.by_name())
        gold = build_gold(spark, output)
        quality_report = run_data_tests(spark.table(SILVER_PARTICIPANTS_TABLE), gold)
        if strict:
            quality_report.write_offenders(f"{output}/test_failures/{run.run_id}")
            quality_report.raise_on_failure()
        return RefreshResult(ingestion, counts, gold, quality_report)
