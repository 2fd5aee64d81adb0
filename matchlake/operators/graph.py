"""Connected components and shortest paths via iterative joins, truncating lineage at each step."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.sources.scratch import materialize, make_scratch_path, successive_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component
    is a star. A chain converges in a logarithmic number of iterations, and a node's neighbours
    are only aggregated to their minimum, never collected into a list.
    """
    endpoints = edges.columns
    links = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("lower")
    )
    with successive_tables("links") as save_iteration:
        links = save_iteration(links.filter(col("node") != col("lower")).distinct())
        while not _is_star_forest(links):
            links = save_iteration(_small_star(_large_star(links)))
        roots = links.select(col("lower").alias("node"), "lower").distinct()
        return materialize(
            links.unionByName(roots).toDF("node", "component"), "components"
        )


def breadth_first_search(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Run an exhaustive breadth-first search from ``origins`` over ``(member, group)`` rows.

    Members of a group are one hop apart. Traversing from member to group to member avoids
    enumerating the pairs within a group. Returns each reachable ``member`` with its ``hops`` and
    the minimum ``origin`` at that distance.
    """
    spark = memberships.sparkSession
    memberships = memberships.toDF("member", "group")
    scratch_path = make_scratch_path(spark, "search")
    frontier = origins.toDF("member").distinct().withColumn("origin", col("member"))
    reader = spark.read.schema(frontier.schema)
    levels: list[DataFrame] = []
    for hops in count():
        frontier.write.parquet(f"{scratch_path}/hops={hops}")
        levels.append(reader.parquet(f"{scratch_path}/hops={hops}"))
        if levels[-1].isEmpty():
            break
        groups = _propagate_origins(memberships, levels[-1], "member", "group")
        reached = _propagate_origins(memberships, groups, "group", "member")
        # Visited neighbours can only be in the current or previous level, so exclude just those.
        frontier = reached.join(
            union_by_name(*levels[-2:]).select("member"), "member", "left_anti"
        )
    return reader.parquet(scratch_path)


def _propagate_origins(
    memberships: DataFrame, origins: DataFrame, source: str, target: str
) -> DataFrame:
    joined = skew_safe_join(memberships, origins, [source])
    return joined.groupBy(target).agg(F.min("origin").alias("origin"))


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "lower")
    joined = skew_safe_join(links, min_neighbours, ["lower"], "left")
    return joined.select("node", coalesce("least", "lower").alias("lower")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_safe_join(links, _min_neighbours(links), ["node"])
    source_node = when(col("lower") == col("least"), col("node")).otherwise(
        col("lower")
    )
    return joined.select(
        source_node.alias("node"), col("least").alias("lower")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    endpoints = union_by_name(links, links.select(col("lower").alias("node")))
    non_star = (F.count("lower") > 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(non_star.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
