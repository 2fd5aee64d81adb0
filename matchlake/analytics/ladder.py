"""Ranked ladder reports: invalid entries, stratified samples, coverage and crawl distance."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    count,
    count_if,
    least,
    lit,
    sha2,
    try_divide,
    when,
)

from matchlake.functions.text import is_non_empty, null_if_empty
from matchlake.game import SOLO_LADDER
from matchlake.operators import discovery
from matchlake.operators.discovery import SLICE_KEY, Cohort
from matchlake.operators.graph import breadth_first_search
from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.operators.ordering import top_per_group
from matchlake.sources.scratch import checkpoint, materialize

AMBIGUOUS_TIER = "AMBIGUOUS"
UNLISTED_TIER = "UNLISTED"


def with_ladder_tier(players: DataFrame, ladder: DataFrame) -> DataFrame:
    """Add each account's solo ``tier``: 'AMBIGUOUS' if it has several, 'UNLISTED' if none."""
    resolved_tier = when(F.min("tier") == F.max("tier"), F.min("tier")).otherwise(
        AMBIGUOUS_TIER
    )
    solo_entries = ladder.filter(col("queue_type") == SOLO_LADDER)
    tiers = solo_entries.groupBy("puuid").agg(resolved_tier.alias("tier"))
    return players.join(tiers, "puuid", "left").fillna({"tier": UNLISTED_TIER})


def faulty_entries(ladder: DataFrame) -> DataFrame:
    """Return ladder entries that would fail an ingestion run or make it fetch a player twice."""
    entries = ladder.distinct()
    entries_with_puuid = entries.filter(is_non_empty("puuid"))
    duplicates = (
        entries_with_puuid.groupBy("queue_type", "puuid")
        .agg(lit("repeated_player").alias("problem"), count("*").alias("listings"))
        .filter(col("listings") > 1)
    )
    return union_by_name(
        skew_safe_join(entries_with_puuid, duplicates, ["queue_type", "puuid"]),
        discovery.find_entries_without_puuid(entries).withColumn(
            "problem", lit("missing_puuid")
        ),
    )


def sample_cohorts(
    ladder: DataFrame, run_date: date, sample_size: int = 10
) -> DataFrame:
    """Sample ``sample_size`` players per slice using a deterministic hash seeded by ``run_date``.

    ``weight`` is the number of players in the slice that each sampled player represents.
    """
    players = _get_distinct_slice_players(ladder)
    hashed = players.withColumn("lot", sha2(concat(lit(f"{run_date}:"), "puuid"), 256))
    sampled = top_per_group(hashed, SLICE_KEY, ["lot"], sample_size, "draw_order").drop(
        "lot"
    )
    slice_sizes = players.groupBy(*SLICE_KEY).agg(count("*").alias("slice_players"))
    weight = col("slice_players") / least("slice_players", lit(sample_size))
    return sampled.join(slice_sizes, list(SLICE_KEY)).withColumn("weight", weight)


def coverage(ladder: DataFrame, history: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute the share of each slice's ranked matches that is present in the raw store."""
    stored_ids = stored.select(
        col("match_key").alias("match_id"), lit(1).alias("stored")
    )
    ranked_history = discovery.filter_ranked_history(history).select(
        "puuid", "match_id"
    )
    player_matches = checkpoint(
        skew_safe_join(
            _get_distinct_slice_players(ladder),
            ranked_history.join(stored_ids, "match_id", "left"),
            ["puuid"],
        )
    )
    per_player = player_matches.groupBy(*SLICE_KEY, "puuid").agg(
        bool_and(col("stored").isNotNull()).alias("complete")
    )
    per_match = player_matches.select(*SLICE_KEY, "match_id", "stored").distinct()
    ladder_players = ladder.select(
        *SLICE_KEY, null_if_empty("puuid").alias("puuid")
    ).distinct()
    return (
        union_by_name(ladder_players, per_player.drop("puuid"), per_match)
        .groupBy(*SLICE_KEY)
        .agg(
            count("puuid").alias("players"),
            count("complete").alias("active_players"),
            count("match_id").alias("ranked_matches"),
            count("stored").alias("stored_matches"),
            try_divide(count("stored"), count("match_id")).alias("coverage"),
            count_if("complete").alias("complete_players"),
        )
    )


def crawl_reach(
    ladder: DataFrame, history: DataFrame, cohort: Cohort = discovery.DEFAULT_COHORT
) -> DataFrame:
    """Compute each reachable player's hop distance from a cohort via shared ranked matches."""
    ranked_history = (
        discovery.filter_ranked_history(history).select("puuid", "match_id").distinct()
    )
    ranked_history = materialize(ranked_history, "ranked-history")
    seed_players = cohort.entries(ladder).filter(is_non_empty("puuid")).select("puuid")
    reachable = breadth_first_search(ranked_history, seed_players).select(
        col("member").alias("puuid"), "hops", col("origin").alias("origin_puuid")
    )
    match_counts = ranked_history.groupBy("puuid").agg(
        count("*").alias("ranked_matches")
    )
    return reachable.join(match_counts, "puuid", "left").fillna(0, ["ranked_matches"])


def _get_distinct_slice_players(ladder: DataFrame) -> DataFrame:
    return ladder.filter(is_non_empty("puuid")).select(*SLICE_KEY, "puuid").distinct()
