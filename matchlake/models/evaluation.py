"""Compute and report evaluation metrics on holdout data."""

import json
import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

Metrics = dict[str, float | None]

log = logging.getLogger(__name__)


def evaluate_probabilities(
    predictions: DataFrame, label_col: str, probability_col: str
) -> Metrics:
    """Return the row count, Brier score and ROC AUC. AUC is ``None`` unless both classes occur."""
    labelled = predictions.select(
        col(label_col).cast("double").alias("label"), probability_col
    )
    row_count, base_rate, brier_score = labelled.agg(
        count("*"), avg("label"), avg((col(probability_col) - col("label")) ** 2)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    roc_auc = evaluator.evaluate(labelled) if row_count and 0 < base_rate < 1 else None
    return {"rows": row_count, "brier_score": brier_score, "area_under_roc": roc_auc}


def report_metrics(spark: SparkSession, metrics: Metrics, path: str) -> None:
    """Log the metrics and write them to ``path`` as a single JSON record."""
    log.info("Held-out quality at %s: %s", path, metrics)
    record = spark.range(0, 1, numPartitions=1).select(lit(json.dumps(metrics)))
    record.write.text(path)
