"""Team Elo ratings, updated once a week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    posexplode,
    when,
)

from matchlake.functions.times import week_start
from matchlake.game import TEAM_SIZE
from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.operators.rosters import get_dated_matches, get_decided_lineups
from matchlake.sources.partitioned import PartitionedTable, collect_partition_values
from matchlake.sources.scratch import materialize, make_scratch_path, successive_tables
from matchlake.sources.tables import create_empty_df

INITIAL_RATING = 1500.0
# A team rated this much higher is expected to win ten times as often as it loses.
RATING_SCALE = 400
# The weekly update is the K-factor times the mean residual (actual minus expected score). It is
# scaled down proportionally for weeks with fewer than FULL_WEEK_GAMES games.
WEEKLY_K_FACTOR = 320
FULL_WEEK_GAMES = 10

RATINGS_SCHEMA = {
    "puuid": "string",
    "games": "bigint",
    "rating": "double",
    "peak_rating": "double",
}


def compute_weekly_elo(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each player's final and peak rating over the decided 5v5 matches.

    Weeks run sequentially because each depends on the last; matches within a week run in
    parallel. Lineups are partitioned by week once, so each iteration reads only its partition.
    """
    spark = participants.sparkSession
    rated = (
        get_decided_lineups(participants, "puuid")
        .join(get_dated_matches(matches), "match_id")
        .withColumn("week", week_start("game_date"))
        .drop("game_date")
    )
    by_week = PartitionedTable(
        spark, make_scratch_path(spark, "lineups"), dict(rated.dtypes), "week"
    )
    by_week.write(rated)
    lineups = by_week.read()

    ratings = create_empty_df(spark, RATINGS_SCHEMA)
    with successive_tables("ratings") as store:
        for week in sorted(collect_partition_values(lineups, "week")):
            ratings = store(
                update_ratings_for_week(ratings, lineups.filter(col("week") == week))
            )
        return materialize(ratings, "ratings")


def update_ratings_for_week(ratings: DataFrame, lineups: DataFrame) -> DataFrame:
    """Apply one week of matches, using start-of-week ratings for all expected scores."""
    participants = lineups.select(
        "match_id",
        "team_100_won",
        posexplode(concat("team_100", "team_200")).alias("seat", "puuid"),
    )
    is_team_100 = col("seat") < TEAM_SIZE
    team_sign = when(is_team_100, 1).otherwise(-1)
    signed_rating = team_sign * coalesce("rating", lit(INITIAL_RATING))
    rating_diff = (
        team_sign
        * F.sum(signed_rating).over(Window.partitionBy("match_id"))
        / TEAM_SIZE
    )
    expected = 1 / (1 + F.pow(10.0, -rating_diff / RATING_SCALE))
    actual = (col("team_100_won") == is_team_100).cast("int")
    residuals = skew_safe_join(
        participants, ratings.select("puuid", "rating"), ["puuid"], "left"
    ).select("puuid", (actual - expected).alias("surprise"))

    games = count("surprise")
    delta = WEEKLY_K_FACTOR * F.sum("surprise") / greatest(games, lit(FULL_WEEK_GAMES))
    rating = coalesce(F.max("rating"), lit(INITIAL_RATING)) + coalesce(delta, lit(0.0))
    return (
        union_by_name(ratings, residuals)
        .groupBy("puuid")
        .agg(
            (coalesce(F.max("games"), lit(0)) + games).alias("games"),
            rating.alias("rating"),
            greatest(lit(INITIAL_RATING), F.max("peak_rating"), rating).alias(
                "peak_rating"
            ),
        )
    )
