"""Player similarity search and champion recommendations based on pick history."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lit,
    log1p,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from matchlake.functions.ratios import integer_divide
from matchlake.models.evaluation import Metrics, report_metrics
from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.operators.ordering import with_row_number, top_per_group
from matchlake.operators.rosters import deduplicate_participants
from matchlake.sources.scratch import checkpoint, materialize


def build_champion_profiles(participants: DataFrame) -> DataFrame:
    """Return one row per player with ``champions``, most played first, and ``games`` on each."""
    picks = sort_array(collect_list(struct("count", "champion_id")), asc=False)
    return (
        deduplicate_participants(
            participants.filter(col("champion_id").isNotNull()), "puuid", "champion_id"
        )
        .groupBy("puuid", "champion_id")
        .count()
        .groupBy("puuid")
        .agg(
            picks["champion_id"].alias("champions"),
            picks["count"].alias("games"),
            F.sum("count").alias("total_games"),
        )
    )


def find_similar_players(
    participants: DataFrame,
    num_neighbours: int = 5,
    min_games: int = 10,
    num_favourites: int = 4,
    block_size: int = 1024,
) -> DataFrame:
    """Find each player's approximate nearest neighbours by cosine similarity of champion counts.

    A player's most played champions dominate the similarity, so the top ``num_favourites`` serve
    as blocking keys, with one row each. Rows are sorted by that key, then by the other favourites,
    and split into fixed-size blocks that are searched exhaustively. A popular champion just spans
    more blocks, so the cost per player is constant. Similarities are exact, but neighbours may
    be missed.
    """
    profiles = build_champion_profiles(participants).filter(
        col("total_games") >= min_games
    )
    other_favourites = array_remove(
        F.slice("champions", 1, num_favourites + 1), col("favourite")
    )
    candidates = profiles.withColumn(
        "favourite", explode(F.slice("champions", 1, num_favourites))
    )
    numbered = with_row_number(
        candidates, [], ["favourite", other_favourites, "puuid"], "place"
    )

    def search_block(block: pa.Table) -> pa.Table:
        puuids = block["puuid"].to_numpy()
        players = block.take(np.unique(puuids, return_index=True)[1])
        champions, games = (
            players[name].combine_chunks() for name in ("champions", "games")
        )
        ids, columns = np.unique(champions.flatten().to_numpy(), return_inverse=True)
        counts = np.zeros((len(players), len(ids)))
        counts[champions.value_parent_indices().to_numpy(), columns] = (
            games.flatten().to_numpy()
        )

        norms = np.linalg.norm(counts, axis=1)
        similarities = np.minimum(counts @ counts.T / np.outer(norms, norms), 1)
        np.fill_diagonal(similarities, 0)
        nearest = np.argsort(-similarities, axis=1, kind="stable")[:, :num_neighbours]
        player_indices = np.repeat(np.arange(len(players)), nearest.shape[1])
        return pa.table(
            {
                "puuid": players["puuid"].take(player_indices),
                "neighbor_puuid": players["puuid"].take(nearest.ravel()),
                "similarity": similarities[player_indices, nearest.ravel()],
            }
        )

    neighbours = sort_array(
        collect_set(struct("similarity", "neighbor_puuid")), asc=False
    )
    return (
        numbered.groupBy(integer_divide(col("place") - 1, block_size))
        .applyInArrow(
            search_block, "puuid string, neighbor_puuid string, similarity double"
        )
        .filter(col("similarity") > 0)
        .groupBy("puuid")
        .agg(F.slice(neighbours, 1, num_neighbours).alias("nearest"))
        .select("puuid", posexplode("nearest").alias("index", "neighbour"))
        .select(
            "puuid",
            (col("index") + 1).alias("neighbor_rank"),
            "neighbour.neighbor_puuid",
            "neighbour.similarity",
        )
    )


def recommend_champions(
    profiles: DataFrame, top_n: int = 5, block_size: int = 256
) -> DataFrame:
    """Recommend ``top_n`` unplayed champions per player using item-based collaborative filtering.

    A preference vector holds the L2-normalised log game counts of all a player's champions. A
    candidate's score is the sum of its cosine similarities to the played champions, weighted by
    preference. Popular champions fill any remaining slots with a score of zero.
    ``block_size`` only splits long profiles across tasks and does not affect scores.
    """
    blocks = materialize(_build_preference_blocks(profiles, block_size), "tastes")
    similarities = materialize(_compute_champion_similarity(blocks), "alike-champions")
    weights = blocks.select("puuid", inline("taste"))
    candidates = skew_safe_join(weights, similarities, ["favourite"]).select(
        "puuid", "champion_id", (col("weight") * col("cosine")).alias("score")
    )
    popular = recommend_most_popular(profiles, top_n).withColumn("score", lit(0.0))
    played = weights.selectExpr("puuid", "favourite AS champion_id", "true AS played")
    scored = (
        union_by_name(candidates, popular, played)
        .groupBy("puuid", "champion_id")
        .agg(F.round(F.sum("score"), 9).alias("score"), F.max("played").alias("played"))
        .filter(isnull("played"))
    )
    order_by = [desc("score"), "champion_id"]
    recommendations = top_per_group(
        scored, ["puuid"], order_by, top_n, "recommendation_rank"
    )
    return recommendations.select(
        "puuid", "recommendation_rank", "champion_id", "score"
    )


def recommend_most_popular(profiles: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the popularity baseline: each player's unplayed champions with the most players."""
    num_candidates = size("champions") + top_n
    by_popularity = sort_array(collect_list(struct(-col("count"), "champion_id")))
    ranking = (
        profiles.select(explode("champions").alias("champion_id"))
        .groupBy("champion_id")
        .count()
        .orderBy(desc("count"), "champion_id")
        .limit(profiles.agg(F.max(num_candidates)).first()[0] or 0)
        .agg(by_popularity["champion_id"])
    )
    unplayed = F.slice(
        array_except(F.slice("ranking", 1, num_candidates), "champions"), 1, top_n
    )
    ranked = profiles.withColumn("ranking", ranking.scalar())
    return ranked.select("puuid", explode(unplayed).alias("champion_id"))


def evaluate_recommendations(
    recommended: DataFrame, baseline: DataFrame, holdout: DataFrame
) -> Metrics:
    """Count the recommended and baseline player-champion pairs that appear in ``holdout``."""
    join_keys = ["puuid", "champion_id"]
    combined = union_by_name(recommended.select(*join_keys, "score"), baseline)
    matched = combined.join(
        holdout.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    hits = [
        count("score").alias("hits"),
        count_if(isnull("score")).alias("baseline_hits"),
    ]
    return matched.agg(*hits).first().asDict()


def train_and_recommend(
    participants: DataFrame, cutoff: date, output_dir: str
) -> DataFrame:
    """Recommend from games before ``cutoff`` and write holdout hits to ``<output_dir>/quality``."""
    profiles = checkpoint(
        build_champion_profiles(participants.filter(col("game_date") < cutoff))
    )
    recommended = checkpoint(recommend_champions(profiles))
    holdout = participants.filter(col("game_date") >= cutoff)
    metrics = evaluate_recommendations(
        recommended, recommend_most_popular(profiles), holdout
    )
    report_metrics(participants.sparkSession, metrics, f"{output_dir}/quality")
    return recommended


def _build_preference_blocks(profiles: DataFrame, block_size: int) -> DataFrame:
    """Split each preference vector into numbered blocks of ``favourite`` and ``weight`` structs."""
    sum_squares = aggregate(
        "games", lit(0.0), lambda acc, games: acc + log1p(games) ** 2
    )

    def build_preference(champion: Column, games: Column) -> Column:
        weight = log1p(games) / col("length")
        return struct(champion.alias("favourite"), weight.alias("weight"))

    def build_block(offset: Column) -> Column:
        slices = (
            F.slice(name, offset + 1, block_size) for name in ("champions", "games")
        )
        return zip_with(*slices, build_preference)

    blocks = transform(sequence(lit(0), size("games"), lit(block_size)), build_block)
    with_norm = profiles.withColumn("length", sqrt(sum_squares))
    return with_norm.select("puuid", posexplode(blocks).alias("block", "taste"))


def _compute_champion_similarity(blocks: DataFrame) -> DataFrame:
    """Compute the cosine similarity of weights for each pair of champions that share a player."""
    norms = blocks.select(inline("taste")).groupBy("favourite")
    norms = norms.agg(sqrt(F.sum(col("weight") ** 2)))
    # Block pairs are small until exploded, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    products = (
        skew_safe_join(blocks, blocks.toDF("puuid", "other_block", "others"), ["puuid"])
        .repartition(num_partitions, "puuid", "block", "other_block")
        .select(inline("taste"), "others")
        .select(
            "favourite", "weight", inline("others").alias("champion_id", "other_weight")
        )
        .filter(col("favourite") != col("champion_id"))
        .groupBy("favourite", "champion_id")
        .agg(F.sum(col("weight") * col("other_weight")).alias("cosine"))
    )
    for join_key in ("favourite", "champion_id"):
        products = skew_safe_join(products, norms.toDF(join_key, "length"), [join_key])
        products = products.withColumn("cosine", col("cosine") / col("length")).drop(
            "length"
        )
    return products
