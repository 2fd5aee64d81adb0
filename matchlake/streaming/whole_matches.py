"""Emit each 5v5 match once its match row and all ten participant rows have arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    greatest,
    least,
    size,
    sort_array,
    struct,
)

from matchlake.game import CLASSIC_MODE, FULL_ROSTER
from matchlake.operators.joins import union_by_name
from matchlake.sources.partitioned import in_partitions, collect_partition_values
from matchlake.streaming.runner import IdempotentAppendTable, process_available_updates

COMPLETE_MATCHES = {
    "match_id": "string",
    "queue_id": "int",
    "game_date": "date",
    "first_seen_at": "timestamp",
    "whole_at": "timestamp",
}


def get_complete_matches_table(spark: SparkSession, path: str) -> IdempotentAppendTable:
    """Return the table of complete matches, partitioned by ``game_date``."""
    return IdempotentAppendTable(spark, path, COMPLETE_MATCHES, "game_date")


def release_whole_matches(
    matches: DataFrame,
    participants: DataFrame,
    table: IdempotentAppendTable,
    checkpoint: str,
) -> None:
    """Append each match exactly once, when both its match row and full roster have arrived.

    Both streams feed one aggregation per match, whose state holds the match row and a load time
    per participant. Unlike a stream-stream join, this needs no bound on the lag between streams,
    and duplicate rows have no effect. Each stream is expected to arrive in ``loaded_at`` order.
    """
    headers_df = matches.filter(col("game_mode") == CLASSIC_MODE).select(
        "match_id", struct("loaded_at", "queue_id", "game_date").alias("header")
    )
    roster_df = participants.select(
        "match_id", struct("loaded_at", "participant_id").alias("seat")
    )
    participant_load_times = col("seats.loaded_at")
    complete_matches_df = (
        union_by_name(headers_df, roster_df)
        .groupBy("match_id")
        .agg(
            F.min("header").alias("header"),
            sort_array(collect_set("seat")).alias("seats"),
        )
        .filter(col("header").isNotNull() & (size("seats") >= FULL_ROSTER))
        .select(
            "match_id",
            "header.queue_id",
            "header.game_date",
            least("header.loaded_at", get(participant_load_times, 0)).alias(
                "first_seen_at"
            ),
            greatest(
                "header.loaded_at", get(participant_load_times, FULL_ROSTER - 1)
            ).alias("whole_at"),
        )
    )

    def append_new_matches(batch_df: DataFrame, batch_id: int) -> None:
        game_dates = collect_partition_values(batch_df, "game_date")
        existing_df = table.before(batch_id).filter(
            in_partitions("game_date", game_dates)
        )
        table.append(
            batch_df.join(existing_df.select("match_id"), "match_id", "left_anti"),
            batch_id,
        )

    process_available_updates(complete_matches_df, checkpoint, append_new_matches)
