"""Sea reach of every land cell: the lowest water level at which the sea reaches it.

A cell floods at level L when a chain of side-sharing non-sea cells, each with an
elevation at most L, joins it to a cell next to the sea. Its reach is therefore the
minimax (bottleneck) distance from the sea over the grid, which is what the tiled
solver below computes exactly.

Plan, for a grid of any size:

1. Cells are hash-partitioned by tile (``tile`` x ``tile`` cells) together with a
   one-cell halo copied from the neighbouring tiles. The cell table is shuffled once for
   step 2 and, where the grid is larger than a tile, once more for step 5.
2. Each tile compresses its cell graph to its border cells and the sea (Kruskal; see
   :mod:`tidewater.operators.minimax`). Only border graphs leave the tile.
3. Groups of ``fanout`` x ``fanout`` tiles compress again, for at most ``LEVELS`` levels,
   as the borders of a group grow with its side.
4. What is left is solved in one task if it is small. Otherwise its nodes are merged by
   distributed joins until it is (:mod:`tidewater.operators.contraction`), so no task grows
   with the grid.
5. Exact distances are seeded back down the levels, and finally into the tiles, which
   solve their cells from the sea and from their border cells.

Every level is checkpointed in the shared checkpoint folder, so a lost executor
recomputes one level, not the chain. Tiles are bounded by geometry, so one large zone
cannot make a large task.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType,
)

from tidewater.operators import minimax
from tidewater.operators.contraction import SINGLE_TASK_EDGES, sea_distances
from tidewater.session import cut_lineage

minimax.ship_by_value()

OCEAN = "ocean"
LEVELS = 2

EDGE_SCHEMA = StructType([StructField(c, LongType()) for c in minimax.EDGE_COLUMNS[:-1]]
                         + [StructField("w", DoubleType())])
DIST_SCHEMA = StructType([StructField("u", LongType()), StructField("ux", LongType()),
                          StructField("uy", LongType()), StructField("dist", DoubleType())])
REACH_SCHEMA = StructType([StructField("cell_id", LongType()), StructField("geoid", StringType()),
                           StructField("elevation_m", DoubleType()),
                           StructField("reach_m", DoubleType()),
                           StructField("area_m2", DoubleType()),
                           StructField("grid_x", LongType()), StructField("grid_y", LongType())])


def _cell(c: str, side: int) -> Column:
    return F.floor(F.col(c) / F.lit(side)).cast("long")


def tiled_cells(cells: DataFrame, tile: int) -> DataFrame:
    """Cells keyed by tile, plus halo copies of border cells for the neighbouring tiles."""
    c = cells.select("cell_id", "geoid", "grid_x", "grid_y", "elevation_m",
                     F.col("area_m2").cast("double").alias("area_m2"),
                     F.coalesce(F.col("land_class") == OCEAN, F.lit(False)).alias("sea"))
    c = c.withColumn("tx", _cell("grid_x", tile)).withColumn("ty", _cell("grid_y", tile))
    own = c.select("tx", "ty", "cell_id", "geoid", "grid_x", "grid_y", "elevation_m", "area_m2", "sea",
                   F.lit(False).alias("halo"), F.lit(False).alias("seed"))
    lx = F.col("grid_x") - F.col("tx") * tile
    ly = F.col("grid_y") - F.col("ty") * tile

    def target(cond: Column, dx: int, dy: int) -> Column:
        return F.when(cond, F.struct((F.col("tx") + dx).alias("tx"), (F.col("ty") + dy).alias("ty")))

    targets = F.array(target(lx == 0, -1, 0), target(lx == tile - 1, 1, 0),
                      target(ly == 0, 0, -1), target(ly == tile - 1, 0, 1))
    halo = (c.where((lx == 0) | (lx == tile - 1) | (ly == 0) | (ly == tile - 1))
             .select("cell_id", "grid_x", "grid_y", "elevation_m", "sea",
                     F.explode(F.filter(targets, lambda t: t.isNotNull())).alias("t"))
             .select(F.col("t.tx").alias("tx"), F.col("t.ty").alias("ty"), "cell_id",
                     F.lit(None).cast("string").alias("geoid"), "grid_x", "grid_y",
                     "elevation_m", F.lit(None).cast("double").alias("area_m2"), "sea",
                     F.lit(True).alias("halo"), F.lit(False).alias("seed")))
    return own.unionByName(halo)


def _group(prefix: str, side: int) -> list[Column]:
    return [_cell(f"{prefix}x", side).alias("gx"), _cell(f"{prefix}y", side).alias("gy")]


def _split(graph: DataFrame, side: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Internal edges (with their group), cross edges, and terminal markers at ``side``."""
    g = graph.select("*", *[c.alias(n) for c, n in zip(_group("u", side), ("gux", "guy"))],
                     *[c.alias(n) for c, n in zip(_group("v", side), ("gvx", "gvy"))])
    same = (F.col("u") == minimax.SEA) | ((F.col("gux") == F.col("gvx")) & (F.col("guy") == F.col("gvy")))
    internal = g.where(same).select(F.col("gvx").alias("gx"), F.col("gvy").alias("gy"),
                                    F.lit("edge").alias("role"), *minimax.EDGE_COLUMNS)
    cross = g.where(~same).select(*minimax.EDGE_COLUMNS)
    ends = g.where(~same)
    terms = (ends.select(F.col("gux").alias("gx"), F.col("guy").alias("gy"), "u", "ux", "uy")
             .unionByName(ends.select(F.col("gvx").alias("gx"), F.col("gvy").alias("gy"),
                                      F.col("v").alias("u"), F.col("vx").alias("ux"),
                                      F.col("vy").alias("uy")))
             .distinct()
             .select("gx", "gy", F.lit("term").alias("role"), "u", "ux", "uy",
                     F.col("u").alias("v"), F.col("ux").alias("vx"), F.col("uy").alias("vy"),
                     F.lit(None).cast("double").alias("w")))
    return internal, cross, terms


def _as_seeds(dist: DataFrame, side: int) -> DataFrame:
    return dist.select(*_group("u", side), F.lit("seed").alias("role"), "u", "ux", "uy",
                       F.col("u").alias("v"), F.col("ux").alias("vx"), F.col("uy").alias("vy"),
                       F.col("dist").alias("w"))


def sea_reach(cells: DataFrame, tile: int = 256, fanout: int = 8, single: int = SINGLE_TASK_EDGES) -> DataFrame:
    """reach_m of every non-sea cell: cell_id, geoid, elevation_m, reach_m, area_m2, and its
    position counted from the grid's corner.

    ``cells`` needs cell_id, geoid, grid_x, grid_y, elevation_m and land_class; exact
    repeated rows are allowed (each tile keeps a cell once). ``single`` is the number of border
    edges up to which one task solves the last border graph.
    """
    ext = cells.agg(F.min("grid_x"), F.max("grid_x"), F.min("grid_y"), F.max("grid_y")).first()
    if ext is None or ext[0] is None:
        return cells.sparkSession.createDataFrame([], REACH_SCHEMA)
    # tiles are counted from the grid's own corner, so that coarser tiles end up as one
    # whatever the signs of its coordinates
    left, right, low, high = (int(v) for v in ext)
    cells = cells.withColumns({"grid_x": F.col("grid_x") - left, "grid_y": F.col("grid_y") - low})
    x1, y1 = right - left, high - low

    def fits(side: int) -> bool:
        return x1 < side and y1 < side

    tiles = tiled_cells(cells, tile)
    if fits(tile):
        seeds = None
    else:
        graph = cut_lineage(tiles.groupBy("tx", "ty").applyInPandas(
            minimax.tile_compress, EDGE_SCHEMA))
        saved: list[tuple[int, DataFrame]] = []
        side = tile * fanout
        while not fits(side) and len(saved) < LEVELS:
            internal, cross, terms = _split(graph, side)
            internal = cut_lineage(internal)
            saved.append((side, internal))
            comp = internal.unionByName(terms).groupBy("gx", "gy").applyInPandas(
                minimax.group_compress, EDGE_SCHEMA)
            graph = cut_lineage(comp.unionByName(cross))
            side *= fanout
        dist = sea_distances(graph, DIST_SCHEMA, single)
        for side, internal in reversed(saved):
            dist = cut_lineage(internal.unionByName(_as_seeds(dist, side))
                               .groupBy("gx", "gy").applyInPandas(minimax.group_solve, DIST_SCHEMA))
        seeds = dist.where(F.col("dist").isNotNull()).select(
            _cell("ux", tile).alias("tx"), _cell("uy", tile).alias("ty"),
            F.col("u").alias("cell_id"), F.lit(None).cast("string").alias("geoid"),
            F.col("ux").cast("int").alias("grid_x"), F.col("uy").cast("int").alias("grid_y"),
            F.col("dist").alias("elevation_m"), F.lit(None).cast("double").alias("area_m2"),
            F.lit(False).alias("sea"),
            F.lit(False).alias("halo"), F.lit(True).alias("seed"))
    data = tiles if seeds is None else tiles.unionByName(seeds)
    return data.groupBy("tx", "ty").applyInPandas(minimax.tile_solve, REACH_SCHEMA)

