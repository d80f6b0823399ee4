"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.common import stored


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with ``least``, the smallest of u and all its partners."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("least"))
    return pairs.join(smallest, "u").withColumn("least", F.least("u", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of the edges (``a``, ``b``).

    Nodes are re-linked in turn to the smallest neighbour, once for the larger and once for the smaller
    partners of each node, until the edges are stars around the smallest node of each component.
    Loops and edges with a null end are ignored; a node without other edges is not returned.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = stored(edges, "component-edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        linked = _with_smallest(large)
        small = linked.select(F.col("v").alias("u"), F.col("least").alias("v")).union(linked.select("u", F.col("least").alias("v")))
        edges = stored(small.where("u != v").distinct(), "component-edges")
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
