"""Predict which players are about to churn so that ingestion can skip them."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from matchlake.models.evaluation import evaluate_probabilities, report_metrics
from matchlake.operators.rosters import deduplicate_participants
from matchlake.sources.scratch import checkpoint

# A player has churned after this many days without a game.
HORIZON_DAYS = 21


@dataclass(frozen=True)
class ChurnModel:
    """Logistic regression on the recency, frequency and regularity of player activity."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, snapshots: DataFrame) -> Self:
        """Train on snapshots with a known ``churned`` label.

        One all-zero example per class is added to keep the fit well-defined early in a season,
        before any player has had time to churn.
        """
        examples = snapshots.select(
            array(*_features()).alias("values"),
            col("churned").cast("double").alias("label"),
        )
        synthetic_examples = snapshots.sparkSession.range(2, numPartitions=1).select(
            array_repeat(lit(0.0), len(_features())), col("id").cast("double")
        )
        training = examples.union(synthetic_examples).withColumn(
            "features", array_to_vector("values")
        )
        return cls(
            LogisticRegression(regParam=0.02, maxIter=20, tol=1e-4).fit(training)
        )

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.regression.save(path)

    def predict(self, snapshots: DataFrame) -> DataFrame:
        """Add each player's ``churn_probability``."""
        features = snapshots.withColumn(
            "features", array_to_vector(array(*_features()))
        )
        churn_probability = vector_to_array("probability")[1].alias("churn_probability")
        return self.regression.transform(features).select(
            *snapshots.columns, churn_probability
        )


def build_activity_snapshots(participants: DataFrame, *dates: date) -> DataFrame:
    """Aggregate player activity before each ``as_of`` date and label who ``churned`` after it."""
    age, games = col("age"), col("count")
    past_age = when(age > 0, age)

    def count_games_if(condition: Column) -> Column:
        return F.sum(when(condition, games).otherwise(0))

    return (
        deduplicate_participants(
            participants.filter(col("game_date").isNotNull()), "puuid", "game_date"
        )
        .groupBy("puuid", "game_date")
        .count()
        .withColumn("as_of", explode(lit(list(dates))))
        .withColumn("age", datediff("as_of", "game_date"))
        .groupBy("as_of", "puuid")
        .agg(
            count_games_if(age > 0).alias("games_before"),
            count_games_if(age.between(1, 7)).alias("games_last_week"),
            count_games_if(age.between(1, HORIZON_DAYS)).alias("games_lately"),
            count(past_age).alias("days_played"),
            F.min(past_age).alias("days_idle"),
            F.max(past_age).alias("days_known"),
            (count_games_if(age.between(1 - HORIZON_DAYS, 0)) == 0).alias("churned"),
        )
        .filter(col("games_before") > 0)
    )


def train_and_score(
    participants: DataFrame, cutoff: date, output_dir: str
) -> DataFrame:
    """Predict churn at ``cutoff`` with a model trained on a snapshot from one horizon earlier.

    This prevents data on or after ``cutoff`` from leaking into training features or labels. The
    model is saved to ``<output_dir>/model`` and its holdout metrics to ``<output_dir>/quality``.
    """
    training_cutoff = cutoff - timedelta(days=HORIZON_DAYS)
    snapshots = checkpoint(
        build_activity_snapshots(participants, training_cutoff, cutoff)
    )
    model = ChurnModel.fit(snapshots.filter(col("as_of") == training_cutoff))
    model.save(f"{output_dir}/model")
    scored = model.predict(snapshots.filter(col("as_of") == cutoff)).select(
        "puuid", "games_before", "days_idle", "churned", "churn_probability"
    )
    metrics = evaluate_probabilities(scored, "churned", "churn_probability")
    report_metrics(scored.sparkSession, metrics, f"{output_dir}/quality")
    return scored


def _features() -> list[Column]:
    days_idle = col("days_idle")
    # Smooth the denominator by a week so that a single active day does not look like daily play.
    activity_rate = col("days_played") / (col("days_known") - days_idle + 7)
    return [
        log(days_idle),
        log(activity_rate),
        log1p(activity_rate * days_idle),
        log1p("games_last_week"),
        log1p("games_lately"),
    ]
