"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each iteration assigns every node a parent, the node with the lowest hash among itself and its
neighbours, and rewrites the edges between the parents. The graph never grows and shrinks by a
constant factor per iteration in expectation, so even a long chain takes O(log n) iterations.
High-degree nodes do not skew parent selection: it is a ``min``, which is aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from consort.sources.scratch import checkpointed, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with their connected component.

    Args:
        edges: Two columns of non-null node ids, both of the same orderable type.

    Returns:
        One row per ``node`` that has an edge to another node, with ``component``, the minimum
        node id in its component, and ``size``, the number of nodes in that component.
    """
    remaining = staged(_deduplicate_edges(edges.toDF("low", "high")), "edges")
    parent_maps: list[DataFrame] = []
    while not parent_maps or not remaining.isEmpty():
        # Use each seed twice: the second iteration collapses the stars left by the first.
        parents = checkpointed(_choose_parents(remaining, seed=len(parent_maps) // 2))
        parent_maps.append(parents)
        remaining = staged(_contract_edges(remaining, parents), "edges")

    roots = parent_maps.pop()
    while parent_maps:
        parent_roots = roots.toDF("parent", "root")
        joined = parent_maps.pop().join(parent_roots, "parent", "left")
        roots = joined.select("node", coalesce("root", "parent").alias("parent"))
    roots = checkpointed(roots)
    component_stats = roots.groupBy("parent").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return roots.join(checkpointed(component_stats), "parent").drop("parent")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("low", "high").alias("low"), greatest("low", "high").alias("high")
    return edges.where(col("low") != col("high")).select(*endpoints).distinct()


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    candidates = [
        struct(xxhash64(side, lit(seed)).alias("hash"), col(side).alias("id"))
        for side in ("low", "high")
    ]
    node_edges = edges.withColumn("node", explode(array("low", "high")))
    return node_edges.groupBy("node").agg(
        F.min(least(*candidates))["id"].alias("parent")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for side in ("low", "high"):
        edges = edges.join(parents.toDF(side, "parent"), side).withColumn(
            side, col("parent")
        )
        edges = edges.drop("parent")
    return _deduplicate_edges(edges)
