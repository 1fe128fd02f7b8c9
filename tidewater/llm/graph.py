"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import saved


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, root`` for every node of ``links``; the root is a component's smallest node.

    Rounds of two steps hang nodes onto ever smaller neighbours: first all larger neighbours
    of a node, then all smaller ones, move to the smallest that it knows. The number of
    rounds grows with the logarithm of the longest chain. A node with very many links is
    summed up before the shuffle and split by the skew join, never gathered. Each round is
    checkpointed, so a lost executor costs one round at most. No link gives no rows.
    """
    a, b = F.col(left), F.col(right)
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small")).distinct())
    while not _only_stars(edges):
        both = edges.select(F.col("big").alias("at"), F.col("small").alias("to")).union(edges.select("small", "big"))
        least = both.groupBy("at").agg(F.least("at", F.min("to")).alias("least"))
        edges = (both.where("to > at").join(least, "at")
                 .select(F.col("to").alias("big"), F.col("least").alias("small")).distinct())
        least = edges.groupBy("big").agg(F.min("small").alias("least"))
        hung = edges.join(least, "big")
        edges = saved(hung.where("small > least").select(F.col("small").alias("big"), F.col("least").alias("small"))
                      .union(least.select("big", "least")).distinct())
    stars = edges.select(F.col("big").alias("node"), F.col("small").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either hangs on one other node or only has nodes hanging on it."""
    ends = (edges.select(F.col("big").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
            .union(edges.select("small", F.lit(0), F.lit(1))))
    return (ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
            .where("hangs > 1 or hangs = 1 and holds = 1").isEmpty())
