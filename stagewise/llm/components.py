"""Connected components of a graph held in two-column tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes.  First every node points its
    larger neighbours to its smallest one, then its smaller neighbours.  Stars
    merge at each turn, so the number of turns grows with the logarithm of the
    longest chain.  A node of many neighbours is folded to one minimum per task
    before the shuffle.  Each turn is written to the checkpoint folder.
    """
    links = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    links = links.distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("low"))
        nearest = nearest.select("a", F.least("a", "low").alias("low"))
        large = (
            both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, "a")
            .where("b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b")))
        )
        links = small.distinct().checkpoint()
        now = links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
