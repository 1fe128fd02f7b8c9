"""Dry land that the rising sea cuts off from its mainland.

Cells that stay dry at a level and share sides form a part. Today's parts are the landmasses;
as the sea rises, each breaks into smaller ones. The largest part left of a landmass is its
mainland, and people on the others are cut off although their land stays dry.

Plan, for a grid of any size:

1. Each tile of cells finds its own parts for all levels in one pass. Land dry at a high level is
   dry at every lower one, so parts only grow as the level falls, and each level adds its edges to
   the components of the level above it. A tile returns the area of each part by zone, and the
   parts of the cells on its border.
2. Border cells of neighbouring tiles link their parts. Components of this graph, whose size is
   that of the borders and not of the land, are the parts of the whole grid.
3. Areas are summed per part and zone before anything is joined to the mainlands.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import safe_div
from tidewater.operators import parts as kernels
from tidewater.operators.components import connected_components
from tidewater.plans.exposure import FEET_TO_M
from tidewater.session import cut_lineage

cloudpickle.register_pickle_by_value(kernels)  # executors need numpy and pandas alone

PART_SCHEMA = "parts array<long>, geoid string, area_m2 double, x long, y long"


def dry_parts(reach: DataFrame, levels: list[int], tile: int) -> DataFrame:
    """``level, landmass, part, geoid, area_m2`` for the dry land at each of ``levels`` (feet,
    rising, the first one today's). ``level`` counts them from 0. Parts and landmasses are named
    by their smallest cell id."""
    dry = sum(F.coalesce(F.col("reach_m") > F.lit(ft * FEET_TO_M), F.lit(True)).cast("int") for ft in levels)
    cells = reach.select("cell_id", "geoid", F.col("grid_x").cast("long"), F.col("grid_y").cast("long"),
                         F.coalesce("area_m2", F.lit(0.0)).alias("area_m2"), dry.alias("dry"))
    tiles = cells.where("dry > 0").groupBy(F.floor(F.col("grid_x") / tile), F.floor(F.col("grid_y") / tile))
    found = cut_lineage(tiles.applyInPandas(kernels.part_finder(tile), PART_SCHEMA))

    border = found.where(F.col("x").isNotNull()).select("parts", "x", "y")
    links = None
    for dx, dy in ((1, 0), (0, 1)):
        here = border.where(F.pmod(F.col("x") + 1 if dx else F.col("y") + 1, F.lit(tile)) == 0)
        there = border.select(F.col("parts").alias("next_parts"), (F.col("x") - dx).alias("x"), (F.col("y") - dy).alias("y"))
        across = here.join(there, ["x", "y"]).select(F.posexplode(F.arrays_zip("parts", "next_parts")).alias("level", "both"))
        links = across if links is None else links.unionByName(across)
    links = links.select("level", F.col("both.parts").alias("u"), F.col("both.next_parts").alias("v"))
    roots = connected_components(links.where(F.col("u").isNotNull() & F.col("v").isNotNull()), "level")

    areas = (found.where(F.col("x").isNull())
             .select(F.posexplode("parts").alias("level", "node"), F.col("parts")[0].alias("first"), "geoid", "area_m2")
             .groupBy("level", "node", "first", "geoid").agg(F.sum("area_m2").alias("area_m2")))
    today = roots.where("level = 0").select(F.col("node").alias("first"), F.col("root").alias("landmass"))
    return (areas.join(roots, ["level", "node"], "left").join(today, "first", "left")
            .groupBy("level", F.coalesce("landmass", "first").alias("landmass"), F.coalesce("root", "node").alias("part"), "geoid")
            .agg(F.sum("area_m2").alias("area_m2")))


def cut_off_area(reach: DataFrame, scenarios: DataFrame, tile: int = 256) -> DataFrame:
    """``geoid, slr_ft, cut_off_area_m2`` where a zone has land cut off.

    Of a landmass's parts the largest is its mainland; of equal ones, that with the smallest
    cell id. ``reach`` is the result of :func:`tidewater.plans.elevation.sea_reach`.
    """
    levels = sorted({0} | {row[0] for row in scenarios.select("slr_ft").collect()})  # a fixed list of a few rows
    parts = cut_lineage(dry_parts(reach, levels, tile))
    sizes = parts.groupBy("level", "landmass", "part").agg(F.sum("area_m2").alias("size"))
    mainlands = sizes.groupBy("level", "landmass").agg(F.max(F.struct("size", (-F.col("part")).alias("rank"))).alias("main"))
    cut = (parts.where(F.col("geoid").isNotNull()).join(mainlands, ["level", "landmass"])
           .where(F.col("part") != -F.col("main.rank")))
    return (cut.groupBy("geoid", F.element_at(F.lit(levels), F.col("level") + 1).alias("slr_ft"))
            .agg(F.sum("area_m2").cast("long").alias("cut_off_area_m2")))


def cut_off_population(dry: DataFrame, cut_off: DataFrame, zones: DataFrame) -> DataFrame:
    """People on cut-off land: the zone's population spread evenly over its dry land of today."""
    today = dry.where("slr_ft = 0").select("geoid", F.col("dry_area_m2").alias("today_m2"))
    area = F.coalesce("cut_off_area_m2", F.lit(0))
    return (dry.join(cut_off, ["geoid", "slr_ft"], "left").join(today, "geoid", "left")
            .join(zones.select("geoid", "population"), "geoid", "left")
            .select("geoid", "slr_ft", area.alias("cut_off_area_m2"),
                    safe_div(F.col("population") * area, F.col("today_m2")).alias("cut_off_population")))
