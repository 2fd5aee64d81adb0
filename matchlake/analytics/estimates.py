"""Bounded-size summaries: active players, damage quantiles and frequent champion trios."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from matchlake.operators.rosters import (
    explode_combinations,
    deduplicate_participants,
    collect_team_champions,
)
from matchlake.sources.scratch import materialize

# A sketch retains 2**14 hashes (128 KB): exact up to that many players, about 1% error above it.
SKETCH_SIZE_LOG2 = 14

DAMAGE_QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}


def daily_player_sketches(participants: DataFrame) -> DataFrame:
    """Build one theta ``sketch`` of active accounts per game date.

    A theta sketch retains the smallest hashes, so its estimates are independent of row order.
    """
    sketch = theta_sketch_agg(xxhash64("puuid"), SKETCH_SIZE_LOG2)
    valid_participants = participants.filter(col("game_date").isNotNull())
    return valid_participants.groupBy("game_date").agg(sketch.alias("sketch"))


def active_players(sketches: DataFrame, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Estimate distinct players over trailing windows of ``spans`` days for each sketch date."""
    age_days = col("age")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(spans) - 1))))
        .groupBy(date_add("game_date", age_days).alias("game_date"))
        .agg(
            F.min(age_days).alias("youngest"),
            *[
                _estimate_distinct_players(when(age_days < span, col("sketch"))).alias(
                    f"players_{span}d"
                )
                for span in spans
            ],
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def estimate_players_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct players from ``start_date`` to ``end_date``, inclusive."""
    in_range = sketches.filter(col("game_date").between(start_date, end_date))
    return in_range.agg(_estimate_distinct_players(col("sketch"))).first()[0]


def damage_quantiles(participants: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate damage-per-minute quantiles by version and champion, within ``rank_error``."""
    valid_participants = participants.dropna(
        subset=["champion_id", "damage_to_champions"]
    ).filter(col("game_duration_seconds") > 0)
    damage_per_minute = (
        col("damage_to_champions").cast("double") * 60 / col("game_duration_seconds")
    )
    quantiles = percentile_approx(
        "rate", list(DAMAGE_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        deduplicate_participants(
            valid_participants,
            "game_version",
            "champion_id",
            damage_per_minute.alias("rate"),
        )
        .groupBy("game_version", "champion_id")
        .agg(
            count("*").alias("games"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DAMAGE_QUANTILES)
            ],
        )
    )


def frequent_trios(participants: DataFrame, inverse_support: int = 5000) -> DataFrame:
    """Return champion trios that make up at least ``1 / inverse_support`` of all trio occurrences.

    Champion cardinality is low enough for every task to keep a counter per trio, so the
    aggregation state is bounded regardless of input size and the counts are exact.
    """
    trio_cols = ("champion_a", "champion_b", "champion_c")
    counts = (
        explode_combinations(
            collect_team_champions(participants), "champions", *trio_cols
        )
        .groupBy(*trio_cols)
        .agg(count("*").alias("estimated_teams"))
    )
    counts = materialize(counts, "trios")
    return counts.withColumn(
        "total_occurrences", counts.agg(F.sum("estimated_teams")).scalar()
    ).filter(col("estimated_teams") * inverse_support >= col("total_occurrences"))


def _estimate_distinct_players(sketch: Column) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketch, SKETCH_SIZE_LOG2))
