"""Match counts per queue over three-hour sliding event-time windows, for a live dashboard."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, window

from matchlake.functions.times import utc_date
from matchlake.streaming.runner import process_available_updates
from matchlake.streaming.running_totals import RunningTotals, deduplicate_stream

LATE_ARRIVAL_THRESHOLD = timedelta(hours=48)

_KEY_COLUMNS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "queue_id": "int",
}
_SUM_COLUMNS = {
    "matches": "bigint",
    "total_duration_seconds": "bigint",
    "late_matches": "bigint",
}


class MatchVolume:
    """Match totals over windows that slide hourly, partitioned by window start date."""

    def __init__(self, spark: SparkSession, path: str):
        columns = {**_KEY_COLUMNS, **_SUM_COLUMNS, "window_date": "date"}
        self._totals = RunningTotals(
            spark, path, columns, list(_KEY_COLUMNS), "window_date", _merge
        )

    def read(self) -> DataFrame:
        return self._totals.read().drop("window_date")

    def update(self, matches: DataFrame, checkpoint_dir: str) -> None:
        """Deduplicate and count new matches. Late arrivals always update their three windows."""
        timestamped_df = matches.filter(col("game_created_at").isNotNull()).select(
            "match_id",
            "queue_id",
            "game_created_at",
            "game_duration_seconds",
            "loaded_at",
        )
        deduplicated_df = deduplicate_stream(timestamped_df, ["match_id"])
        process_available_updates(
            deduplicated_df,
            checkpoint_dir,
            lambda batch_df, batch_id: self._totals.add(
                _compute_deltas(batch_df), batch_id
            ),
        )


def _compute_deltas(batch_df: DataFrame) -> DataFrame:
    # Use epoch microseconds: timestamp subtraction is affected by DST in the session time zone.
    delay_micros = unix_micros("loaded_at") - unix_micros("game_created_at")
    window_totals = batch_df.groupBy(
        window("game_created_at", "3 hours", "1 hour"), "queue_id"
    ).agg(
        count("*").alias("matches"),
        F.sum("game_duration_seconds").alias("total_duration_seconds"),
        count_if(
            delay_micros > LATE_ARRIVAL_THRESHOLD // timedelta(microseconds=1)
        ).alias("late_matches"),
    )
    return window_totals.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        utc_date("window.start").alias("window_date"),
        "queue_id",
        *_SUM_COLUMNS,
    )


def _merge(groups: GroupedData) -> DataFrame:
    return groups.agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
