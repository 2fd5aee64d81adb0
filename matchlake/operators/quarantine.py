"""Rejection reasons for raw documents and player entries excluded from silver.

Validation results are joined back on the document's unique ``source_key`` rather than on
``match_id``, which any number of duplicates may share.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, when

from matchlake.functions.text import is_non_empty, null_if_empty
from matchlake.operators import silver
from matchlake.sources.documents import parse_documents, explode_player_entries
from matchlake.sources.scratch import checkpoint, materialize


def get_rejected_documents(raw: DataFrame) -> DataFrame:
    """Return documents that yield no silver match row, with payload and first rejection reason."""
    selected_documents = silver.merge_match_documents(
        parse_documents(raw, player_columns=())
    ).select("header.source_key", "accepted", "roster_size")
    rejected_keys = (
        raw.select("source_key")
        .join(selected_documents, "source_key", "left")
        .filter(~col("accepted").eqNullSafe(True))
        .drop("accepted")
    )
    rejected = raw.join(materialize(rejected_keys, "rejected-keys"), "source_key")
    reason = (
        when(~col("readable"), "unreadable")
        .when(~is_non_empty("match_id"), "no_match_id")
        .when(~silver.has_duration(), "bad_duration")
        .when(col("roster_size").isNull(), "duplicate")
        .otherwise("bad_roster")
    )
    return parse_documents(rejected, player_columns=()).select(
        "source_key",
        reason.alias("reason"),
        null_if_empty("match_id").alias("match_id"),
        "game_mode",
        "game_duration_seconds",
        "roster_size",
        "payload",
    )


def get_rejected_entries(raw: DataFrame) -> DataFrame:
    """Return player entries that yield no silver row, each with its first rejection reason."""
    documents = checkpoint(parse_documents(raw, player_columns=()).drop("payload"))
    selected_entries = (
        silver.merge_match_documents(documents)
        .select("accepted", inline("players"))
        .select("source_key", "entry_index", "accepted")
    )
    reason = (
        when(~is_non_empty("match_id"), "no_match_id")
        .when(~is_non_empty("puuid"), "no_puuid")
        .when(~is_non_empty("champion_name"), "no_champion_name")
        .when(~silver.has_combat_stats(), "bad_combat_stats")
        .when(col("accepted").isNull(), "duplicate")
        .otherwise("match_rejected")
    )
    return (
        explode_player_entries(documents)
        .join(selected_entries, ["source_key", "entry_index"], "left")
        .filter(~col("accepted").eqNullSafe(True))
        .select(
            "source_key",
            "entry_index",
            reason.alias("reason"),
            null_if_empty("match_id").alias("match_id"),
            "participant_id",
            null_if_empty("puuid").alias("puuid"),
        )
    )
