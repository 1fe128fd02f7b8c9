"""Bottleneck distances from the sea over a graph that is too large for one task.

Every node looks at its lightest edge. Any way to the sea starts with an edge at least as heavy,
so the node's distance is the greater of that edge's weight and the distance of the node at its
other end. The node can therefore be merged into that neighbour and its distance read off later;
its other edges pass to the neighbour with their weights unchanged.

A seeded coin decides each step who may merge (tails) and who takes others in (heads), so merges
never form chains. About a quarter of the nodes go in each step, and of parallel edges only the
lightest stays. Once the graph is small enough, one task solves it; the merges are then undone
in reverse order. All steps are joins and sums by node.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import minimax
from tidewater.session import cut_lineage, shared_folder

#: Edges that a single task solves in a few seconds and some hundred MB.
SINGLE_TASK_EDGES = 1_000_000


def _is_sea(node: str) -> Column:
    return F.col(f"{node}.id") == minimax.SEA


def _heads(node: str, step: int) -> Column:
    return _is_sea(node) | (F.pmod(F.xxhash64(F.col(f"{node}.id"), F.lit(step)), F.lit(2)) == 0)


def _merges(edges: DataFrame, step: int) -> DataFrame:
    """``node, into, w`` for the nodes that merge into the neighbour at their lightest edge."""
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other"), "w").unionByName(
        edges.select(F.col("b").alias("node"), F.col("a").alias("other"), "w")).where(~_is_sea("node"))
    lightest = (ends.groupBy("node").agg(F.min(F.struct("w", "other")).alias("edge"))
                .select("node", F.col("edge.other").alias("into"), F.col("edge.w").alias("w")))
    return lightest.where(~_heads("node", step) & _heads("into", step))


def _renamed(edges: DataFrame, merges: DataFrame, end: str) -> DataFrame:
    moved = merges.select(F.col("node").alias(end), "into")
    return edges.join(moved, end, "left").withColumn(end, F.coalesce("into", end)).drop("into")


def _contracted(edges: DataFrame, merges: DataFrame) -> DataFrame:
    # The sea has the smallest id, so it is always end ``a``, and it never merges: its many
    # edges stay out of the join by ``a``.
    edges = _renamed(edges, merges, "b").select("a", "b", "w")
    moved = edges.where(_is_sea("a")).unionByName(
        _renamed(edges.where(~_is_sea("a")), merges, "a").select("a", "b", "w"))
    return (moved.where(F.col("a.id") != F.col("b.id"))
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.min("w").alias("w")))


def _undone(merges: DataFrame, dist: DataFrame) -> DataFrame:
    """Distances of the nodes that merged in one step, from those of the nodes that were left."""
    to_sea = merges.where(_is_sea("into")).select("node", F.col("w").alias("dist"))
    known = dist.select(F.col("u").alias("target"), F.col("dist").alias("reached"))
    inland = (merges.where(~_is_sea("into")).withColumn("target", F.col("into.id")).join(known, "target")
              .where("reached is not null").select("node", F.greatest("w", "reached").alias("dist")))
    return to_sea.unionByName(inland).select(
        F.col("node.id").alias("u"), F.col("node.x").alias("ux"), F.col("node.y").alias("uy"), "dist")


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as a table in the shared folder. A checkpoint would carry over what the optimizer
    has derived about its columns, which doubles with every step."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sea_distances(graph: DataFrame, schema, single: int = SINGLE_TASK_EDGES) -> DataFrame:
    """``u, ux, uy, dist`` of every node of ``graph`` (columns of ``minimax.EDGE_COLUMNS``).

    Nodes that no edge chain joins to the sea are left out or have a null distance.
    """
    sea = F.col("u") == minimax.SEA
    first = F.struct(F.col("u").alias("id"), F.when(sea, 0).otherwise(F.col("ux")).alias("x"),
                     F.when(sea, 0).otherwise(F.col("uy")).alias("y"))
    second = F.struct(F.col("v").alias("id"), F.col("vx").alias("x"), F.col("vy").alias("y"))
    edges = graph.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"), "w")
    steps: list[DataFrame] = []
    folder = None
    while edges.count() > single:
        folder = folder or f"{shared_folder(graph.sparkSession).rstrip('/')}/merges-{uuid.uuid4().hex}"
        merges = _written(_merges(edges, len(steps)), f"{folder}/merges-{len(steps)}")
        edges = _written(_contracted(edges, merges), f"{folder}/edges-{len(steps)}")
        steps.append(merges)
    rest = edges.select(F.lit(0).alias("group"), F.lit("edge").alias("role"),
                        F.col("a.id").alias("u"), F.col("a.x").alias("ux"), F.col("a.y").alias("uy"),
                        F.col("b.id").alias("v"), F.col("b.x").alias("vx"), F.col("b.y").alias("vy"), "w")
    dist = cut_lineage(rest.groupBy("group").applyInPandas(minimax.group_solve, schema))
    if folder is None:
        return dist
    for step in reversed(range(len(steps))):
        dist = _written(dist.unionByName(_undone(steps[step], dist)), f"{folder}/distances-{step}")
    dist = cut_lineage(dist)
    path = graph.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(graph.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return dist
