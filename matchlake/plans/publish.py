"""Jobs that build, refresh and test the gold table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, when

from matchlake.errors import DataTestError
from matchlake.operators.gold import (
    GOLD_KEY,
    aggregate_champion_performance,
    select_gold_input,
    aggregate_group_totals,
    with_rates,
)
from matchlake.operators.joins import union_by_name
from matchlake.operators.quality import GOLD_TESTS, SILVER_TESTS
from matchlake.sources.catalog import (
    GOLD_TABLE,
    SILVER_PARTICIPANTS_TABLE,
    replace_table,
)
from matchlake.sources.filesystem import FileSystem
from matchlake.sources.partitioned import (
    PartitionedTable,
    in_partitions,
    collect_partition_values,
)
from matchlake.sources.scratch import checkpoint


@dataclass(frozen=True)
class QualityReport:
    """A ``summary`` row per data test, and failing rows (``offenders``) by table and test name."""

    summary: DataFrame
    offenders: dict[tuple[str, str], DataFrame]

    def failures(self) -> dict[tuple[str, str], int]:
        """Return the number of failing rows for each failed test."""
        failed_tests = self.summary.filter(~col("passed")).collect()
        return {(row.table_name, row.check_name): row.failures for row in failed_tests}

    def write_offenders(self, output_dir: str) -> None:
        """Write each failed test's rows to ``<table>/<test>`` under the run's ``output_dir``.

        A rerun overwrites its previous output, including for tests that now pass.
        """
        fs = FileSystem(self.summary.sparkSession, output_dir)
        failures = self.failures()
        for (table, check), failing_rows in self.offenders.items():
            path = f"{output_dir}/{table}/{check}"
            if (table, check) in failures or fs.exists(path):
                failing_rows.write.parquet(path, mode="overwrite")

    def raise_on_failure(self) -> None:
        failed_tests = [
            f"{table}.{check} ({count})"
            for (table, check), count in self.failures().items()
        ]
        if failed_tests:
            raise DataTestError(
                f"Data tests found offending rows: {', '.join(sorted(failed_tests))}."
            )


def build_gold(
    spark: SparkSession, output_dir: str, source_table: str = SILVER_PARTICIPANTS_TABLE
) -> DataFrame:
    """Rebuild the gold catalog table under ``output_dir`` from a participants catalog table."""
    return replace_table(
        aggregate_champion_performance(spark.table(source_table)),
        GOLD_TABLE,
        output_dir,
    )


def run_data_tests(participants: DataFrame, gold: DataFrame) -> QualityReport:
    """Run all tests on silver and gold in one job. A failing test does not stop the others."""
    suites = [(SILVER_TESTS, participants), (GOLD_TESTS, gold)]
    return QualityReport(
        checkpoint(union_by_name(*[suite.report(df) for suite, df in suites])),
        {
            (suite.table_name, check): failing_rows
            for suite, df in suites
            for check, failing_rows in suite.offenders(df).items()
        },
    )


def refresh_gold(
    participants: DataFrame, gold: PartitionedTable, loaded_since: datetime
) -> DataFrame:
    """Rebuild the gold date partitions with source rows loaded at or after ``loaded_since``.

    Each affected partition is recomputed from all its rows, because distinct match counts and
    averages are not additive. This also makes the refresh idempotent. Returns the
    ``refresh_action``, 'inserted' or 'updated', of each group with new rows.
    """
    is_new = col("loaded_at") >= loaded_since
    affected_dates = collect_partition_values(participants.filter(is_new), "game_date")
    gold_input = select_gold_input(
        participants.filter(in_partitions("game_date", affected_dates)), "loaded_at"
    )
    action = when(bool_and(is_new), "inserted").when(bool_or(is_new), "updated")
    rebuilt_df = checkpoint(
        with_rates(aggregate_group_totals(gold_input, action.alias("refresh_action")))
    )
    if affected_dates:
        gold.overwrite_partitions(rebuilt_df)
    return rebuilt_df.select(*GOLD_KEY, "refresh_action").dropna(
        subset=["refresh_action"]
    )
