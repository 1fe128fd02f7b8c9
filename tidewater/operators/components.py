"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


def connected_components(edges: DataFrame, within: str) -> DataFrame:
    """``within, node, root`` for every node of ``within, u, v``; components don't cross values
    of ``within``, and the root is the smallest node of each.

    In every round all larger neighbours of a node, then all smaller ones, move to the smallest
    that it knows, until each component is a star. The rounds grow with the logarithm of the
    longest chain. Least neighbours are combined before the shuffle, and a node with very many
    neighbours is split by the skew join. Each round is checkpointed.
    """
    hung = cut_lineage(edges.where("u <> v").select(within, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    known = None
    while (state := hung.agg(F.count(F.lit(1)), F.sum(F.xxhash64(within, "u", "v").cast("decimal(38,0)"))).first()) != known:
        known = state
        both = hung.unionByName(hung.select(within, F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(within, "u").agg(F.least("u", F.min("v")).alias("low"))
        larger = both.where("v > u").join(least, [within, "u"]).select(within, F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = larger.groupBy(within, "u").agg(F.min("v").alias("low"))
        smaller = larger.join(least, [within, "u"]).where("v > low").select(within, F.col("v").alias("u"), F.col("low").alias("v"))
        hung = cut_lineage(smaller.unionByName(least.withColumnRenamed("low", "v")).distinct())
    stars = hung.select(within, F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.unionByName(stars.select(within, F.col("root").alias("node"), "root").distinct())
