"""Incrementally update the gold table from a stream of participant rows."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from matchlake.operators.gold import (
    GOLD_KEY,
    GOLD_TOTALS_SCHEMA,
    select_gold_input,
    aggregate_group_totals,
    with_rates,
)
from matchlake.operators.joins import union_by_name
from matchlake.sources.schemas import GOLD_CHAMPION_PERFORMANCE
from matchlake.streaming.runner import process_available_updates
from matchlake.streaming.running_totals import RunningTotals, deduplicate_stream

_DEDUP_KEY = ("is_seat", "match_id", "participant_id", *GOLD_KEY)


class StreamingGoldTable:
    """A gold table partitioned by ``game_date``, with running sums for recomputing its averages."""

    def __init__(self, spark: SparkSession, path: str):
        columns = {**GOLD_CHAMPION_PERFORMANCE, **GOLD_TOTALS_SCHEMA}
        self._totals = RunningTotals(
            spark, path, columns, GOLD_KEY, "game_date", _merge
        )

    def read(self) -> DataFrame:
        return self._totals.read().select(*GOLD_CHAMPION_PERFORMANCE)

    def update(self, participants: DataFrame, checkpoint_dir: str) -> None:
        """Merge new rows into the totals. Unlike the batch job, this deduplicates its input."""
        deduplicated_df = deduplicate_stream(
            _build_participant_and_match_rows(
                select_gold_input(participants, "participant_id")
            ),
            _DEDUP_KEY,
        )
        process_available_updates(
            deduplicated_df,
            checkpoint_dir,
            lambda batch_df, batch_id: self._totals.add(
                _compute_deltas(batch_df), batch_id
            ),
        )


def _build_participant_and_match_rows(participants: DataFrame) -> DataFrame:
    """Explode each row into a participant-level row and a match-level row for its gold group.

    Deduplicating at both levels keeps ``matches_played`` exact when a match spans several batches.
    """
    exploded_df = participants.withColumn("is_seat", explode(lit([True, False])))
    return exploded_df.withColumn(
        "participant_id", when(col("is_seat"), col("participant_id"))
    )


def _compute_deltas(batch_df: DataFrame) -> DataFrame:
    participant_totals = aggregate_group_totals(batch_df.filter("is_seat")).drop(
        "matches_played"
    )
    grouped_matches = batch_df.filter("NOT is_seat").groupBy(*GOLD_KEY)
    return union_by_name(
        participant_totals, grouped_matches.agg(count("*").alias("matches_played"))
    )


def _merge(groups: GroupedData) -> DataFrame:
    return with_rates(
        groups.agg(*[F.sum(name).alias(name) for name in GOLD_TOTALS_SCHEMA])
    )
