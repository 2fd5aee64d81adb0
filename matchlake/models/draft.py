"""Logistic regression of match outcome on the champions drafted by both teams.

Team 100 wins with probability ``1 / (1 + exp(-x))``, where x is the intercept (side advantage)
plus the coefficients of its five champions minus those of the other five.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    exp,
    explode,
    forall,
    isnotnull,
    lit,
)

from matchlake.errors import JobError
from matchlake.game import FULL_ROSTER, TEAM_SIZE
from matchlake.models.evaluation import evaluate_probabilities, report_metrics
from matchlake.operators.rosters import get_dated_matches, get_decided_lineups
from matchlake.sources.scratch import checkpoint

# Champion effects are small. A zero-mean prior with standard deviation 0.2 helps on short seasons.
PREDICTION_L2_PENALTY = 25.0

_MAX_NEWTON_STEPS = 50
_CONVERGENCE_TOLERANCE = 1e-7
# Bounds on the conjugate gradient solver's relative tolerance, which tightens as the fit converges.
_COARSE_SOLVE, _FINE_SOLVE = 0.1, 1e-4
# The intercept is stored with a null champion_id.
_MODEL_SCHEMA = "champion_id bigint, effect double"


@dataclass(frozen=True)
class DraftModel:
    """Team 100's side advantage and one coefficient per sorted champion id, in log odds."""

    side: float
    champion_ids: np.ndarray
    effects: np.ndarray

    @classmethod
    def fit(cls, drafts: DataFrame, penalty: float = 1.0) -> Self:
        """Maximise the log-likelihood minus ``penalty / 2`` times the sum of squared coefficients.

        Newton's method converges to full precision. Each step is solved by conjugate gradients
        with one pass over the matches per iteration, so only model-sized results are collected.
        """
        rows = drafts.select(_picks().alias("picks"), "team_100_won")
        champions = np.sort(
            rows.select(explode("picks")).distinct().toArrow()[0].to_numpy()
        )
        weights = np.zeros(len(champions) + 1)
        step_norm = 1.0
        for _ in range(_MAX_NEWTON_STEPS):
            derivatives = partial(
                _penalised_derivatives, rows, champions, penalty, weights
            )
            step = _newton_step(
                derivatives, np.clip(step_norm, _FINE_SOLVE, _COARSE_SOLVE)
            )
            weights = weights + step
            step_norm = np.abs(step).max()
            if step_norm < _CONVERGENCE_TOLERANCE:
                return cls(float(weights[-1]), champions, weights[:-1])
        raise JobError(f"Champion effects did not settle in {_MAX_NEWTON_STEPS} steps.")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        model_table = (
            spark.read.schema(_MODEL_SCHEMA)
            .parquet(path)
            .toArrow()
            .sort_by("champion_id")
        )
        effects = model_table["effect"].to_numpy()
        return cls(
            float(effects[-1]), model_table["champion_id"][:-1].to_numpy(), effects[:-1]
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame of ``champion_id`` and ``effect``."""
        ids = pa.array([*self.champion_ids.tolist(), None], pa.int64())
        columns = {"champion_id": ids, "effect": np.append(self.effects, self.side)}
        return spark.createDataFrame(pa.table(columns))

    def save(self, spark: SparkSession, path: str) -> None:
        self.table(spark).write.parquet(path)

    def win_probability(self) -> Column:
        """Return team 100's win probability for a complete draft, ignoring unknown champions."""
        ids = pa.array(self.champion_ids, pa.int64())
        effects = np.append(self.effects, 0.0)

        @arrow_udf("double")
        def sum_effects(teams: pa.Array) -> pa.Array:
            indices = pc.index_in(teams.flatten(), ids).fill_null(-1).to_numpy()
            rows = teams.value_parent_indices().to_numpy()
            return pa.array(
                np.bincount(rows, effects[indices], len(teams)), pa.float64()
            )

        return 1 / (
            1 + exp(sum_effects("team_200") - sum_effects("team_100") - self.side)
        )


def get_complete_drafts(participants: DataFrame) -> DataFrame:
    """Return decided 5v5 matches in which all ten champions are known."""
    return get_decided_lineups(participants, "champion_id").filter(
        forall(_picks(), isnotnull)
    )


def estimate_champion_strength(participants: DataFrame) -> DataFrame:
    """Estimate each champion's odds ratio: the factor it applies to its team's odds of winning."""
    drafts = checkpoint(get_complete_drafts(participants).drop("match_id"))
    model = DraftModel.fit(drafts)
    return (
        drafts.select(explode(_picks()).alias("champion_id"))
        .groupBy("champion_id")
        .agg(count("*").alias("games"))
        .join(model.table(drafts.sparkSession), "champion_id")
        .select("champion_id", "games", exp("effect").alias("odds_ratio"))
        .withColumn("side_odds_ratio", exp(lit(model.side)))
    )


def train_and_score(
    participants: DataFrame, matches: DataFrame, cutoff: date, output_dir: str
) -> DataFrame:
    """Train on matches before ``cutoff`` and predict win probabilities for those on or after it.

    Writes the model to ``<output_dir>/model`` and holdout metrics to ``<output_dir>/quality``.
    """
    spark = participants.sparkSession
    drafts = checkpoint(
        get_complete_drafts(participants).join(get_dated_matches(matches), "match_id")
    )
    model = DraftModel.fit(
        drafts.filter(col("game_date") < cutoff), PREDICTION_L2_PENALTY
    )
    model.save(spark, f"{output_dir}/model")
    predictions = drafts.filter(col("game_date") >= cutoff).select(
        "match_id", "team_100_won", model.win_probability().alias("win_probability")
    )
    metrics = evaluate_probabilities(predictions, "team_100_won", "win_probability")
    report_metrics(spark, metrics, f"{output_dir}/quality")
    return predictions


def _picks() -> Column:
    return concat("team_100", "team_200")


def _newton_step(
    derivatives: Callable[..., np.ndarray], tolerance: float
) -> np.ndarray:
    """Solve ``hessian @ step = gradient`` by conjugate gradients with a Jacobi preconditioner."""
    residual, diagonal, _ = derivatives()
    step = np.zeros_like(residual)
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > tolerance**2 * initial_error:
        hessian_product = derivatives(direction)[-1]
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return step


def _penalised_derivatives(
    rows: DataFrame,
    champions: np.ndarray,
    penalty: float,
    weights: np.ndarray,
    direction: np.ndarray | None = None,
) -> np.ndarray:
    """Return the gradient, approximate Hessian diagonal and ``hessian @ direction`` at ``weights``.

    The Hessian is negated to be positive definite. The last entry of each is for the intercept.
    """
    direction = np.zeros_like(weights) if direction is None else direction
    signs = np.append(np.repeat([1.0, -1.0], TEAM_SIZE), 1.0)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picks = champions.searchsorted(batch["picks"].flatten().to_numpy())
            terms = np.insert(
                picks.reshape(-1, FULL_ROSTER), FULL_ROSTER, len(champions), axis=1
            )
            win_prob = 0.5 + 0.5 * np.tanh(weights[terms] @ signs / 2)
            variance = win_prob * (1 - win_prob)
            contributions = (
                np.outer(
                    batch["team_100_won"].to_numpy(zero_copy_only=False) - win_prob,
                    signs,
                ),
                np.outer(variance, signs**2),
                np.outer(variance * (direction[terms] @ signs), signs),
            )
            unique_terms, indices = np.unique(terms.ravel(), return_inverse=True)
            sums = [
                np.bincount(indices, contribution.ravel())
                for contribution in contributions
            ]
            yield pa.record_batch(
                [unique_terms, *sums], ["term", "slope", "diagonal", "bent"]
            )

    sums = rows.mapInArrow(
        sum_batches, "term bigint, slope double, diagonal double, bent double"
    )
    terms, *totals = (
        sums.groupBy("term").sum("slope", "diagonal", "bent").toArrow().columns
    )
    derivatives = penalty * np.stack([-weights, np.ones_like(weights), direction])
    derivatives[:, terms.to_numpy()] += [total.to_numpy() for total in totals]
    return derivatives
