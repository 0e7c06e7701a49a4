"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporal_marts.llm.common import checkpointed


def _toward_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: tie neighbours of each node to the smallest node around it.

    ``edges`` lead from the larger node ``a`` to the smaller ``b``.
    """
    if larger_only:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    smallest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    tied = around.join(smallest, "a")
    if larger_only:
        return tied.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return tied.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        smallest.select("a", F.col("low").alias("b"))
    )


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node with an edge.

    Alternates star steps over all neighbours and over smaller neighbours until
    every edge points at its component's smallest node.  The rounds grow with
    the logarithm of the longest chain; each is stored, so a lost executor
    costs no more than its share of one round.
    """
    current = checkpointed(
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
    )
    while True:
        # All edges are stars once no centre is itself tied to a smaller node
        # and no node has two centres.
        loose = current.join(current.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        double = current.groupBy("a").count().filter("count > 1").select("a")
        if loose.select("a").union(double).isEmpty():
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        current = _toward_minimum(current, larger_only=True).distinct()
        current = checkpointed(_toward_minimum(current, larger_only=False).distinct())
