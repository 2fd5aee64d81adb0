"""Per-match player performance metrics and win rate statistics."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, log1p, sqrt, try_divide, when

from matchlake.functions.ratios import rounded_ratio

# Statistics whose per-minute rates characterize play style.
STYLE_STATISTICS = (
    "kills",
    "deaths",
    "assists",
    "lane_minions_killed",
    "neutral_minions_killed",
    "damage_to_champions",
    "vision_score",
)


def kda_denominator(deaths: Column) -> Column:
    """Return the KDA denominator, treating zero deaths as one."""
    return when(deaths == 0, 1).otherwise(deaths)


def takedowns() -> Column:
    """Return kills plus assists, as a bigint to avoid overflow."""
    return col("kills").cast("bigint") + col("assists")


def kda() -> Column:
    """Return takedowns per death, rounded to two decimals."""
    return rounded_ratio(takedowns(), kda_denominator(col("deaths")), 2)


def creep_score() -> Column:
    """Return lane plus neutral minions killed, or null if either is null."""
    return col("lane_minions_killed").cast("bigint") + col("neutral_minions_killed")


def damage_per_minute() -> Column:
    """Return damage to champions per minute to two decimals; null if duration is zero or null."""
    return rounded_ratio(
        col("damage_to_champions"), col("game_duration_seconds"), 2, factor=60
    )


def log_rate(statistic: str) -> Column:
    """Return ``log(1 + amount per minute)``, roughly normally distributed; null if amount < 0."""
    amount = when(col(statistic) >= 0, col(statistic).cast("double"))
    return log1p(try_divide(amount * 60, "game_duration_seconds"))


def win_rate(wins_column: str = "wins", games_column: str = "player_games") -> Column:
    """Return the fraction of games won, rounded to four decimals."""
    return rounded_ratio(col(wins_column), col(games_column), 4)


def win_rate_aggregates(count_alias: str) -> list[Column]:
    """Return aggregates for the row count (as ``count_alias``), ``wins`` and exact ``win_rate``."""
    games, wins = count("*"), count_if("won")
    return [
        games.alias(count_alias),
        wins.alias("wins"),
        (wins / games).alias("win_rate"),
    ]


def wilson_lower_bound(wins: Column, games: Column, z: float = 1.96) -> Column:
    """Return the Wilson score lower bound of the win rate, which penalizes small samples."""
    margin = z * sqrt(wins.cast("double") * (games - wins) / games + z * z / 4)
    return when(wins == 0, 0.0).otherwise((wins + z * z / 2 - margin) / (games + z * z))
