"""Rating, prediction and clustering models trained on the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchlake.models import (
    churn,
    draft,
    playstyles,
    positions,
    ratings,
    suspicious,
    tastes,
)
from matchlake.operators.joins import union_by_name
from matchlake.queries.inputs import warehouse_matches, read_warehouse_players
from matchlake.queries.season import HOLDOUT_DATE
from matchlake.sources.scratch import make_scratch_path
from matchlake.sources.tables import has_table, read_table


def champion_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each champion's effect on winning, controlling for allies and opponents."""
    return draft.estimate_champion_strength(read_warehouse_players(spark, data_dir))


def draft_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the win probability for each holdout match from its champion picks."""
    players = read_warehouse_players(spark, data_dir)
    matches = warehouse_matches(spark, data_dir)
    return draft.train_and_score(
        players, matches, HOLDOUT_DATE, make_scratch_path(spark, "draft")
    )


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's team Elo rating using weekly updates."""
    players = read_warehouse_players(spark, data_dir)
    matches = warehouse_matches(spark, data_dir)
    return ratings.compute_weekly_elo(players, matches)


def position_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the position of each unlabelled or holdout participant."""
    players = read_warehouse_players(spark, data_dir)
    matches = warehouse_matches(spark, data_dir)
    model_path = make_scratch_path(spark, "positions")
    return positions.train_and_score(players, matches, HOLDOUT_DATE, model_path)


def champion_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unplayed champions per player using collaborative filtering."""
    model_path = make_scratch_path(spark, "recommendations")
    return tastes.train_and_recommend(
        read_warehouse_players(spark, data_dir), HOLDOUT_DATE, model_path
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each regular player's five approximate nearest neighbours by champion picks."""
    return tastes.find_similar_players(read_warehouse_players(spark, data_dir))


def player_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's predicted churn probability and actual churn label."""
    model_path = make_scratch_path(spark, "churn")
    return churn.train_and_score(
        read_warehouse_players(spark, data_dir), HOLDOUT_DATE, model_path
    )


def playstyle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular players into eight playstyles."""
    model_path = make_scratch_path(spark, "playstyles")
    return playstyles.cluster_players(
        read_warehouse_players(spark, data_dir), model_path
    )


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each season's regular accounts, flagging abrupt changes or play far above tier."""
    ladder = read_table(spark, data_dir, "ladder_entries")
    tables_by_season = {
        "warehouse": (
            read_warehouse_players(spark, data_dir),
            warehouse_matches(spark, data_dir),
        ),
    }
    if has_table(spark, data_dir, "summer_participants"):
        tables_by_season["summer"] = (
            read_table(spark, data_dir, "summer_participants"),
            None,
        )
    return union_by_name(
        *[
            suspicious.score_accounts(*tables, ladder).withColumn("season", lit(season))
            for season, tables in tables_by_season.items()
        ]
    )
