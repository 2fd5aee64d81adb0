"""Predict a player's actual position from their champion and per-minute statistics.

The model is naive Bayes, combining each champion's position frequencies with a Gaussian per
position and statistic. Training is a single aggregation, and null statistics are ignored at
prediction time.
"""

from dataclasses import dataclass
from datetime import date
from math import log
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from matchlake.functions.metrics import STYLE_STATISTICS, log_rate
from matchlake.game import CLASSIC_MODE, POSITIONS
from matchlake.models.evaluation import report_metrics
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.rosters import (
    deduplicate_matches,
    is_full_length,
    join_match_participants,
)
from matchlake.sources.scratch import checkpoint
from matchlake.sources.tables import write_and_read

STATISTICS = (*STYLE_STATISTICS, "gold_earned")

# Additive smoothing, so that no champion has zero probability in any position.
_PRIOR_GAMES = 0.5
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class PositionModel:
    """Naive Bayes model. ``totals`` has game counts and moments per champion and position."""

    totals: DataFrame

    @classmethod
    def train(cls, labelled: DataFrame, path: str) -> Self:
        """Train on rows with a ``known_position`` and save the model to ``path``."""
        moments = [
            moment.alias(f"{name}_{suffix}")
            for name in STATISTICS
            for suffix, moment in {
                "count": count(name),
                "sum": F.sum(name),
                "squares": F.sum(col(name) * col(name)),
            }.items()
        ]
        totals = (
            _with_features(labelled)
            .groupBy("champion_id", "known_position")
            .agg(count("*").alias("games"), *moments)
        )
        return cls(write_and_read(totals, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.parquet(path))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely position as ``predicted_position`` and drop the statistic columns."""
        position_counts = (
            self.totals.groupBy("champion_id")
            .pivot("known_position", list(POSITIONS))
            .sum("games")
        )
        gaussians = self._curves()
        scores = [
            struct(
                _log_likelihood(name, gaussians).alias("score"), lit(name).alias("name")
            )
            for name in gaussians or POSITIONS
        ]
        return (
            skew_safe_join(_with_features(df), position_counts, ["champion_id"], "left")
            .withColumn("predicted_position", array_max(array(*scores))["name"])
            .drop(*POSITIONS, *STATISTICS)
        )

    def _curves(self) -> dict[str, Row]:
        """Return the mean and variance of each statistic for each position seen in training."""
        gaussian_params = []
        for name in STATISTICS:
            mean, mean_square = (
                try_divide(F.sum(f"{name}_{suffix}"), F.sum(f"{name}_count"))
                for suffix in ("sum", "squares")
            )
            variance = greatest(mean_square - mean * mean, lit(_MIN_VARIANCE))
            gaussian_params.append(
                when(mean.isNotNull(), array(mean, variance)).alias(name)
            )
        rows = self.totals.groupBy("known_position").agg(*gaussian_params).collect()
        return {row.known_position: row for row in rows}


def get_classic_participants(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Return 5v5 participants that have a game date, with a ``known_position`` where valid."""
    position = col("team_position")
    return join_match_participants(
        deduplicate_matches(matches.filter(col("game_mode") == CLASSIC_MODE)),
        participants.filter(col("game_date").isNotNull()),
        when(position.isin(*POSITIONS), position).alias("known_position"),
        *("game_date", "champion_id", "game_duration_seconds", *STATISTICS),
    )


def train_and_score(
    participants: DataFrame, matches: DataFrame, cutoff: date, output_dir: str
) -> DataFrame:
    """Train on labelled participants before ``cutoff`` and predict positions for all others.

    Writes the model to ``<output_dir>/model`` and holdout accuracy to ``<output_dir>/quality``.
    """
    classic_participants = checkpoint(get_classic_participants(participants, matches))
    is_training = col("known_position").isNotNull() & (col("game_date") < cutoff)
    model = PositionModel.train(
        classic_participants.filter(is_training), f"{output_dir}/model"
    )
    predictions = checkpoint(
        model.predict(classic_participants.filter(~is_training)).select(
            "match_id", "participant_id", "known_position", "predicted_position"
        )
    )
    is_correct = (col("known_position") == col("predicted_position")).cast("int")
    metrics = predictions.agg(
        count(is_correct).alias("rows"), avg(is_correct).alias("accuracy")
    )
    report_metrics(
        predictions.sparkSession, metrics.first().asDict(), f"{output_dir}/quality"
    )
    return predictions


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: when(is_full_length(), log_rate(name)) for name in STATISTICS}
    )


def _log_likelihood(position: str, gaussians: dict[str, Row]) -> Column:
    total = F.log(coalesce(position, lit(0)) + _PRIOR_GAMES)
    for name in STATISTICS:
        if gaussians and all(params[name] for params in gaussians.values()):
            mean, variance = gaussians[position][name]
            neg_log_likelihood = (col(name) - mean) ** 2 / (2 * variance) + log(
                variance
            ) / 2
            total -= coalesce(neg_log_likelihood, lit(0.0))
    return total
