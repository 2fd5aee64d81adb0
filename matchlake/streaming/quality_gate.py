"""Apply the silver data quality checks to streaming participant rows."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from matchlake.functions.times import utc_date
from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.operators.quality import SILVER_TESTS
from matchlake.session import run_in_parallel
from matchlake.sources.partitioned import in_partitions, collect_partition_values
from matchlake.sources.schemas import WAREHOUSE_PARTICIPANTS
from matchlake.sources.scratch import materialized
from matchlake.streaming.runner import IdempotentAppendTable, process_available_batches

ACCEPTED = "accepted"
DUPLICATE = "duplicate"

_PARTICIPANT_KEY = ("match_id", "participant_id")


class QualityGate:
    """A ``clean`` and a ``quarantine`` table under one root, both partitioned by ``game_date``.

    Identical rows in a batch are quarantined as a single row with a ``copies`` count, so a
    heavily duplicated row neither skews a task nor bloats the table.
    """

    def __init__(self, spark: SparkSession, root: str):
        quarantine_schema = {
            **WAREHOUSE_PARTICIPANTS,
            "verdict": "string",
            "copies": "bigint",
        }
        self.clean = IdempotentAppendTable(
            spark, f"{root}/clean", WAREHOUSE_PARTICIPANTS, "game_date"
        )
        self.quarantine = IdempotentAppendTable(
            spark, f"{root}/quarantine", quarantine_schema, "game_date"
        )

    def admit(self, participants: DataFrame, checkpoint: str) -> None:
        """Accept the first row for each participant key unless a required column is null."""
        process_available_batches(participants, checkpoint, self._sort_batch)

    def verdicts(self) -> DataFrame:
        """Return all clean and quarantined rows with their ``verdict`` and ``copies``."""
        combined_df = union_by_name(self.clean.read(), self.quarantine.read())
        return combined_df.fillna({"verdict": ACCEPTED, "copies": 1})

    def summary(self) -> DataFrame:
        """Count rows and distinct matches per load date and verdict."""
        return (
            self.verdicts()
            .groupBy(utc_date("loaded_at").alias("load_date"), "verdict")
            .agg(
                F.sum("copies").alias("row_count"),
                count_distinct("match_id").alias("matches"),
            )
        )

    def _sort_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate a batch and route its rows to the clean and quarantine tables.

        Only the few rows with a duplicate key are deduplicated on all columns. Full rows are
        scanned twice: once to stage the duplicate and invalid rows, and once to write the rest
        to the clean table. The quarantine table is written from the staged rows.
        """
        is_duplicate = isnotnull("copies")
        is_valid = isnull(_first_null_reason())
        with materialized(
            self._repeated_seats(batch_df, batch_id), "repeated-seats"
        ) as duplicate_keys_df:
            flagged_df = skew_safe_join(
                batch_df, duplicate_keys_df, _PARTICIPANT_KEY, "left"
            ).filter(is_duplicate | ~is_valid)
            with materialized(flagged_df, "set-aside") as staged_df:
                duplicates_df = staged_df.filter(is_duplicate).distinct()
                first_seen_df = union_by_name(
                    skew_safe_join(
                        batch_df, duplicate_keys_df, _PARTICIPANT_KEY, "left_anti"
                    ),
                    duplicates_df.filter("is_new"),
                )
                quarantine_df = _build_quarantine_rows(
                    union_by_name(staged_df.filter(~is_duplicate), duplicates_df)
                )
                run_in_parallel(
                    batch_df.sparkSession,
                    lambda: self.clean.append(first_seen_df.filter(is_valid), batch_id),
                    lambda: self.quarantine.append(quarantine_df, batch_id),
                )

    def _repeated_seats(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's duplicated participant keys.

        ``copies`` counts the extra rows, and ``is_new`` marks keys first seen in this batch.
        Duplicates are identical, so the lookup in earlier batches is limited to this batch's game
        dates and load time range, both collected in one pass. This prunes nearly all of both
        tables from the scan.
        """
        observation = Observation()
        loaded_at_micros = unix_micros("loaded_at")
        observed_df = batch_df.observe(
            observation,
            F.min(loaded_at_micros).alias("min"),
            F.max(loaded_at_micros).alias("max"),
        )
        game_dates = collect_partition_values(observed_df, "game_date")
        bounds = observation.get if game_dates else {}
        min_loaded_at, max_loaded_at = (
            timestamp_micros(lit(bounds.get(bound))) for bound in ("min", "max")
        )
        history_df = union_by_name(
            self.clean.before(batch_id), self.quarantine.before(batch_id)
        ).filter(
            in_partitions("game_date", game_dates)
            & col("loaded_at").between(min_loaded_at, max_loaded_at)
        )
        is_new = count("*") == count("arrived")
        return (
            union_by_name(
                batch_df.select(*_PARTICIPANT_KEY, lit(1).alias("arrived")),
                history_df.select(*_PARTICIPANT_KEY),
            )
            .groupBy(*_PARTICIPANT_KEY)
            .agg(
                is_new.alias("is_new"),
                (count("arrived") - is_new.cast("int")).alias("copies"),
            )
            .filter(col("copies") > 0)
        )


def _first_null_reason() -> Column:
    """Return ``null_<column>`` for the first null required column, or null if there is none."""
    return coalesce(
        *[when(isnull(name), f"null_{name}") for name in SILVER_TESTS.required]
    )


def _build_quarantine_rows(df: DataFrame) -> DataFrame:
    """Build one quarantine row for a key's first occurrence if invalid, and one for duplicates."""
    null_reason = when(isnull("copies") | col("is_new"), _first_null_reason())
    duplicate_reason = when(isnotnull("copies"), DUPLICATE)
    return (
        df.withColumn("verdict", explode(array(null_reason, duplicate_reason)))
        .filter(isnotnull("verdict"))
        .withColumn(
            "copies", when(col("verdict") == DUPLICATE, col("copies")).otherwise(1)
        )
    )
