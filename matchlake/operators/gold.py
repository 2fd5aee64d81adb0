"""Daily champion performance aggregates and common analytical queries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    min_by,
    row_number,
    struct,
)

from matchlake.functions import metrics
from matchlake.functions.ratios import to_hundredths, mean_of_hundredths
from matchlake.sources import schemas
from matchlake.sources.catalog import SILVER_PARTICIPANTS_TABLE

GOLD_KEY = ("game_date", "game_version", "champion_id", "champion_name")
AVERAGED_METRICS = ("kda", "cs", "damage_per_minute")

# Totals used to derive the gold rates. They are additive across disjoint sets of matches.
GOLD_TOTALS_SCHEMA = {
    **dict.fromkeys(("player_games", "matches_played", "wins", "losses"), "bigint"),
    **{f"{name}_total": "double" for name in AVERAGED_METRICS},
    **{f"{name}_count": "bigint" for name in AVERAGED_METRICS},
}

# Ranking runs after aggregation, so the window sees only one row per champion name.
_LEADERBOARD_SQL = """
    SELECT champion_name,
           count(*) AS player_rows,
           count_if(won) AS wins,
           CAST(row_number() OVER (ORDER BY count_if(won) DESC, champion_name) AS BIGINT)
               AS leaderboard_rank
    FROM IDENTIFIER(:table)
    GROUP BY champion_name
    ORDER BY leaderboard_rank
"""


def select_gold_input(participants: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the participant columns needed to build the gold table.

    Silver already stores the three metrics. Warehouse rows lack them, so they are derived here.
    """
    if "kda" not in participants.columns:
        participants = participants.withColumns(
            {
                "kda": metrics.kda(),
                "cs": metrics.creep_score(),
                "damage_per_minute": metrics.damage_per_minute(),
            }
        )
    return participants.select(
        *GOLD_KEY, "match_id", "won", *AVERAGED_METRICS, *extra_columns
    )


def aggregate_group_totals(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``select_gold_input`` rows into ``GOLD_TOTALS_SCHEMA`` plus any ``extra_aggs``."""
    return df.groupBy(*GOLD_KEY).agg(
        count("*").alias("player_games"),
        count_distinct("match_id").alias("matches_played"),
        count_if("won").alias("wins"),
        count_if(~col("won")).alias("losses"),
        *[
            F.sum(to_hundredths(col(name))).alias(f"{name}_total")
            for name in AVERAGED_METRICS
        ],
        *[count(name).alias(f"{name}_count") for name in AVERAGED_METRICS],
        *extra_aggs,
    )


def with_rates(totals: DataFrame) -> DataFrame:
    """Add the win rate and the three averages to per-group totals."""
    averages = {
        f"average_{name}": mean_of_hundredths(
            col(f"{name}_total"), col(f"{name}_count")
        )
        for name in AVERAGED_METRICS
    }
    return totals.withColumns({"win_rate": metrics.win_rate(), **averages})


def aggregate_champion_performance(participants: DataFrame) -> DataFrame:
    """Aggregate games, results and average metrics by date, version, champion id and name.

    Rows are not deduplicated. A null result is neither a win nor a loss but still counts in
    the win rate's denominator. Averages ignore nulls.
    """
    totals = aggregate_group_totals(select_gold_input(participants))
    return with_rates(totals).select(*schemas.GOLD_CHAMPION_PERFORMANCE)


def win_rate_by_patch(gold: DataFrame) -> DataFrame:
    """Roll up gold by patch, computing the win rate from summed counts rather than daily rates."""
    group_keys = ["game_version", "champion_id", "champion_name"]
    count_cols = ["player_games", "wins", "losses"]
    return (
        gold.groupBy(*group_keys)
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            count("game_date").alias("days"),
        )
        .select(
            *group_keys,
            *count_cols,
            metrics.win_rate().alias("win_rate"),
            col("days").alias("days_played"),
        )
    )


def most_common_name() -> Column:
    """Aggregate to the champion name with the most ``player_games``, breaking ties by name."""
    return min_by("champion_name", struct(-col("player_games"), "champion_name"))


def top_win_rate(gold: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top champions by win rate across all dates, versions and name variants."""
    totals = [F.sum(name).alias(name) for name in ("player_games", "wins")]
    rank_order = [desc("win_rate"), "champion_id"]
    return (
        gold.filter(col("champion_id").isNotNull())
        .groupBy("champion_id", "champion_name")
        .agg(*totals)
        .groupBy("champion_id")
        .agg(most_common_name().alias("champion_name"), *totals)
        .withColumn("win_rate", metrics.win_rate())
        .orderBy(*rank_order)
        .limit(limit)
        .withColumn("win_rank", row_number().over(Window.orderBy(*rank_order)))
    )


def champion_leaderboard(
    spark: SparkSession, table: str = SILVER_PARTICIPANTS_TABLE
) -> DataFrame:
    """Return row and win counts per champion name in a participant table, ranked by wins."""
    return spark.sql(_LEADERBOARD_SQL, {"table": table})
