"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.storage import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").filter("b > a").select(F.col("m").alias("a"), "b").filter("a != b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    moved = edges.join(least, "b").select(F.col("m").alias("a"), F.col("a").alias("b")).filter("a != b")
    return moved.union(least.select(F.col("m").alias("a"), "b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """Component of each node of ``links`` (a, b): node and root, the smallest node of its component.

    Repeats two steps that make all chains shorter until nothing changes: then every node
    hangs on its root. The number of rounds grows with the logarithm of the longest chain.
    """
    edges = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a != b").distinct())
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while (now := edges.select(state.alias("s")).first().s) != before:
        before = now
        edges = saved(_small_star(_large_star(edges)))
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(roots)
