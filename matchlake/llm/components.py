"""Connected components of near duplicates, contracted within tasks and then across the cluster."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from matchlake.llm.batches import Batches, map_batches
from matchlake.operators.graph import connected_components
from matchlake.operators.joins import skew_safe_join

LINK_SCHEMA = "node long, root long"
LINKS_PER_TASK = 1_000_000


class UnionFind:
    """Vectorized union-find over the integers in ``range(size)``."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each pair. Afterwards ``roots`` maps each index to its component's minimum."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def spanning_links(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Return a spanning forest over ``nodes`` that links each non-root node to its root."""
        is_non_root = self.roots != np.arange(len(nodes))
        return pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[self.roots[is_non_root]]}
        )


def with_component_id(
    df: DataFrame,
    links: DataFrame,
    node_col: str,
    id_col: str,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Add ``component_id``, the minimum ``id_col`` in the connected component of ``node_col``.

    ``links`` must be materialized, with columns ``node`` and ``root``. It is repartitioned according
    to its row count and contracted within each partition. The distributed algorithm then merges
    components that span partitions.
    """
    num_partitions = max(1, math.ceil(links.count() / links_per_task))
    partitioned = links.select("node", "root").repartition(num_partitions)
    components = connected_components(
        map_batches(partitioned, _contract_links, LINK_SCHEMA)
    ).toDF(node_col, "_class")
    members = skew_safe_join(df, components, [node_col], "left").withColumn(
        "_class", coalesce("_class", node_col)
    )
    component_ids = members.groupBy("_class").agg(F.min(id_col).alias("component_id"))
    return skew_safe_join(members, component_ids, ["_class"]).drop("_class")


def _contract_links(batches: Batches) -> Batches:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(
            np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
        )
        union_find = UnionFind(len(nodes))
        union_find.link(*indices.reshape(2, -1))
        yield union_find.spanning_links(nodes)
