"""Connected components of a large graph, by alternating large and small stars.

Every step replaces a node's links by links to its smallest neighbour, which keeps the
components and flattens them to stars in a logarithmic number of rounds.  A round groups and
joins links on their nodes; no component is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.stage import stage


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node (``larger_only``: those above it) to its smallest neighbour."""
    least = stage(edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")))
    found = edges.join(least, "a")
    if larger_only:
        found = found.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = found.select("a", "b", "least").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
    return found.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for each node but the roots.

    ``edges`` has the node columns ``a`` and ``b``; loops and repeated links change nothing.
    """
    down = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stage(edges.filter("a <> b").select(down.alias("e")).select("e.*").distinct())
    known = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if tuple(state) == known or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        known = tuple(state)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stage(_star(stage(_star(both, larger_only=True)), larger_only=False))
