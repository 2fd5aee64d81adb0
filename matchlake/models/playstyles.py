"""Cluster players by playstyle using k-means on their per-second statistics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from matchlake.functions.metrics import STYLE_STATISTICS
from matchlake.operators.rosters import deduplicate_participants, is_full_length
from matchlake.sources.scratch import checkpoint
from matchlake.sources.tables import write_and_read


def compute_player_rates(participants: DataFrame, min_games: int = 10) -> DataFrame:
    """Compute per-second statistics for each player with at least ``min_games`` complete games."""
    valid_rows = participants.dropna(subset=list(STYLE_STATISTICS)).filter(
        is_full_length()
    )
    seconds = F.sum("game_duration_seconds")
    rates = [
        (F.sum(col(name).cast("double")) / seconds).alias(name)
        for name in STYLE_STATISTICS
    ]
    return (
        deduplicate_participants(
            valid_rows, "puuid", "game_duration_seconds", *STYLE_STATISTICS
        )
        .groupBy("puuid")
        .agg(count("*").alias("games"), *rates)
        .filter(col("games") >= min_games)
    )


def cluster_players(
    participants: DataFrame, output_dir: str, num_clusters: int = 8
) -> DataFrame:
    """Return each player's ``cluster_id`` and ``distance`` from that cluster's centroid.

    Writes each statistic's mean and standard deviation to ``<output_dir>/scaling``, and the
    centroids, in standardised units, to ``<output_dir>/centres``.
    """
    rates = checkpoint(compute_player_rates(participants))
    moments = [
        struct(avg(name).alias("mean"), stddev_pop(name).alias("deviation")).alias(name)
        for name in STYLE_STATISTICS
    ]
    scaling = rates.agg(count("*").alias("players"), *moments)
    scaling = write_and_read(scaling, f"{output_dir}/scaling").first()
    players = rates.withColumns(
        {name: _standardize(name, *scaling[name]) for name in STYLE_STATISTICS}
    )
    if scaling.players:
        features = players.withColumn(
            "features", array_to_vector(array(*STYLE_STATISTICS))
        )
        k_means = KMeans(k=num_clusters, predictionCol="cluster_id", seed=1, tol=0.02)
        players = k_means.fit(features).transform(features)
    else:
        players = players.withColumn("cluster_id", lit(0))

    centroid = struct(*[avg(name).alias(name) for name in STYLE_STATISTICS]).alias(
        "centre"
    )
    centroids = write_and_read(
        players.groupBy("cluster_id").agg(centroid), f"{output_dir}/centres"
    )
    distance = sqrt(
        sum((col(name) - col("centre")[name]) ** 2 for name in STYLE_STATISTICS)
    )
    # Safe to broadcast: there is only one row per cluster.
    joined = players.join(broadcast(centroids), "cluster_id")
    return joined.select("puuid", "games", "cluster_id", distance.alias("distance"))


def _standardize(name: str, mean: float | None, stddev: float | None) -> Column:
    return (col(name) - mean) / stddev if stddev else lit(0.0)
