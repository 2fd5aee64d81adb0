"""Silver-to-gold steps: per-participant metrics, individual aggregates and not-null checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from matchlake.functions import metrics
from matchlake.functions.ratios import rounded_ratio
from matchlake.operators.gold import GOLD_KEY, select_gold_input
from matchlake.operators.quality import GOLD_TESTS, SILVER_TESTS, count_nulls
from matchlake.queries import common_sql as sql
from matchlake.queries.gold import (
    CHAMPION_LEADERBOARD_SQL,
    QUALITY_REPORT_SQL,
    champion_leaderboard,
)
from matchlake.queries.inputs import build_warehouse_gold, read_warehouse_players

_SELECT_SEAT = "SELECT match_id, participant_id"
_SELECT_GOLD_KEY = f"WITH {sql.WAREHOUSE_GOLD_CTES} SELECT {', '.join(GOLD_KEY)}"


def kda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each participant's KDA: kills plus assists per death."""
    return _select_participant_metrics(spark, data_dir, kda=metrics.kda())


KDA_SQL = f"{_SELECT_SEAT}, {sql.KDA} AS kda FROM warehouse_participants"


def creep_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each participant's creep score: lane plus neutral minions killed."""
    return _select_participant_metrics(spark, data_dir, cs=metrics.creep_score())


CREEP_SCORE_SQL = f"{_SELECT_SEAT}, {sql.CREEP_SCORE} AS cs FROM warehouse_participants"


def damage_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each participant's damage to champions per minute."""
    return _select_participant_metrics(
        spark, data_dir, damage_per_minute=metrics.damage_per_minute()
    )


DAMAGE_PER_MINUTE_SQL = f"""
{_SELECT_SEAT}, {sql.DAMAGE_PER_MINUTE} AS damage_per_minute FROM warehouse_participants"""


def round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's KDA unrounded and at the two precisions used in the tables."""
    denominator = metrics.kda_denominator(col("deaths"))
    return _select_participant_metrics(
        spark,
        data_dir,
        unrounded=metrics.takedowns() / denominator,
        two_decimals=rounded_ratio(metrics.takedowns(), denominator, 2),
        four_decimals=rounded_ratio(metrics.takedowns(), denominator, 4),
    )


ROUND_METRICS_SQL = f"""
{_SELECT_SEAT}, takedowns / divisor AS unrounded,
       {sql.rounded_quotient("takedowns", "divisor", 2)} AS two_decimals,
       {sql.rounded_quotient("takedowns", "divisor", 4)} AS four_decimals
FROM (SELECT *, CAST(kills AS BIGINT) + assists AS takedowns, if(deaths = 0, 1, deaths) AS divisor
      FROM warehouse_participants)"""


def safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each participant's kills per death to four decimals; division by zero yields null."""
    ratio = rounded_ratio(col("kills"), col("deaths"), 4)
    return _select_participant_metrics(spark, data_dir, kills_per_death=ratio)


SAFE_DIVIDE_SQL = f"""
{_SELECT_SEAT}, {sql.rounded_quotient("kills", "deaths", 4)} AS kills_per_death
FROM warehouse_participants"""


def project_gold_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine participant columns used to build the gold table."""
    return select_gold_input(read_warehouse_players(spark, data_dir))


PROJECT_GOLD_INPUT_SQL = f"""
{_SELECT_GOLD_KEY}, match_id, won, kda, cs, damage_per_minute FROM player_rows"""


def gold_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count participant rows per gold grouping key."""
    return build_warehouse_gold(spark, data_dir).select(*GOLD_KEY, "player_games")


GOLD_PLAYER_GAMES_SQL = f"{_SELECT_GOLD_KEY}, player_games FROM gold"


def gold_matches_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct match count per gold grouping key."""
    return build_warehouse_gold(spark, data_dir).select(*GOLD_KEY, "matches_played")


GOLD_MATCHES_PLAYED_SQL = f"{_SELECT_GOLD_KEY}, matches_played FROM gold"


def gold_wins_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins and losses per gold grouping key. A null result counts as neither."""
    return build_warehouse_gold(spark, data_dir).select(*GOLD_KEY, "wins", "losses")


GOLD_WINS_LOSSES_SQL = f"{_SELECT_GOLD_KEY}, wins, losses FROM gold"


def gold_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate per gold grouping key as wins divided by all participant rows."""
    return build_warehouse_gold(spark, data_dir).select(*GOLD_KEY, "win_rate")


GOLD_WIN_RATE_SQL = f"{_SELECT_GOLD_KEY}, win_rate FROM gold"


def gold_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average KDA, creep score and damage per minute for each gold grouping key."""
    average_columns = ("average_kda", "average_cs", "average_damage_per_minute")
    return build_warehouse_gold(spark, data_dir).select(*GOLD_KEY, *average_columns)


GOLD_AVERAGES_SQL = f"""
{_SELECT_GOLD_KEY}, average_kda, average_cs, average_damage_per_minute FROM gold"""


def champion_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count participant rows and wins per champion name across all dates."""
    return champion_leaderboard(spark, data_dir).drop("leaderboard_rank")


CHAMPION_WINS_SQL = (
    f"SELECT * EXCLUDE (leaderboard_rank) FROM ({CHAMPION_LEADERBOARD_SQL})"
)


def check_silver_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each of the participant table's seven required columns."""
    return count_nulls(read_warehouse_players(spark, data_dir), SILVER_TESTS.required)


_NULL_TESTS_SQL = f"""
SELECT check_name, failures FROM ({QUALITY_REPORT_SQL}) WHERE starts_with(check_name, 'not_null')"""
CHECK_SILVER_NOT_NULL_SQL = f"{_NULL_TESTS_SQL} AND table_name = 'silver_participants'"


def check_gold_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each of the gold table's seven required columns."""
    return count_nulls(build_warehouse_gold(spark, data_dir), GOLD_TESTS.required)


CHECK_GOLD_NOT_NULL_SQL = (
    f"{_NULL_TESTS_SQL} AND table_name = 'gold_champion_performance'"
)


def _select_participant_metrics(
    spark: SparkSession, data_dir: str, **figures: Column
) -> DataFrame:
    metric_columns = [column.alias(name) for name, column in figures.items()]
    return read_warehouse_players(spark, data_dir).select(
        "match_id", "participant_id", *metric_columns
    )
