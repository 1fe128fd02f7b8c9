"""The tiled sea-reach solver equals a brute-force minimax search over the whole grid."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.catalog import Tables
from tidewater.plans.elevation import sea_reach
from tidewater.schemas import GRID_CELLS
from tests.conftest import data_dir


def brute(pdf: pd.DataFrame) -> dict[int, float]:
    pdf = pdf.drop_duplicates("cell_id")
    pos = {(x, y): (c, e, lc) for c, x, y, e, lc in
           pdf[["cell_id", "grid_x", "grid_y", "elevation_m", "land_class"]].itertuples(index=False)}
    dist: dict[tuple, float] = {}
    heap = []
    steps = ((1, 0), (-1, 0), (0, 1), (0, -1))
    for (x, y), (c, e, lc) in pos.items():
        if lc == "ocean" or e is None or e != e:
            continue
        if any(pos.get((x + dx, y + dy), (0, 0, ""))[2] == "ocean" for dx, dy in steps):
            dist[(x, y)] = e
            heapq.heappush(heap, (e, (x, y)))
    while heap:
        d, (x, y) = heapq.heappop(heap)
        if d > dist[(x, y)]:
            continue
        for dx, dy in steps:
            n = pos.get((x + dx, y + dy))
            if n and n[2] != "ocean" and n[1] == n[1] and n[1] is not None:
                nd = max(d, n[1])
                if nd < dist.get((x + dx, y + dy), math.inf):
                    dist[(x + dx, y + dy)] = nd
                    heapq.heappush(heap, (nd, (x + dx, y + dy)))
    return {pos[k][0]: v for k, v in dist.items()}


def check(spark, grid, tile, fanout, **options):
    got = sea_reach(grid, tile, fanout, **options).toPandas()
    exp = brute(grid.toPandas())
    land = grid.toPandas().drop_duplicates("cell_id")
    assert len(got) == int((land.land_class != "ocean").sum())
    for cid, r in zip(got.cell_id, got.reach_m):
        e = exp.get(cid)
        if e is None:
            assert r != r
        else:
            assert abs(r - e) < 1e-12


def synthetic(spark, w=37, h=29, seed=3, sea=3):
    """A made-up coast: sea on the left, a dune ridge, a low basin, voids, repeats and a
    walled-in island that no chain joins to the sea."""
    rng = np.random.default_rng(seed)
    rows, cid = [], 0
    for y in range(h):
        for x in range(w):
            cid += 1
            if 30 <= x <= 34 and 20 <= y <= 24 and (x in (30, 34) or y in (20, 24)):
                rows.append((cid, "010010009009", x, y, None, 900, "land"))
                continue
            if x < sea:
                rows.append((cid, None, x, y, None if y % 5 == 0 else -2.0, 900, "ocean"))
                continue
            e = float(rng.uniform(0, 3)) + (2.5 if x == 10 else 0.0) - (1.5 if 14 < x < 20 and 8 < y < 20 else 0)
            e = None if rng.uniform() < 0.03 else e
            lc = "inland_water" if x == 25 and y < 6 else "land"
            rows.append((cid, f"0100100{x // 10:02d}{y // 10:03d}", x, y, e, 900, lc))
    rows += rows[:15]
    return spark.createDataFrame(rows, GRID_CELLS)


@pytest.mark.parametrize("tile,fanout,sea", [(4, 2, 3), (8, 3, 3), (64, 8, 3), (4, 2, 10)])
def test_synthetic_grid(spark, tile, fanout, sea):
    check(spark, synthetic(spark, sea=sea), tile, fanout)


@pytest.mark.parametrize("tile,single", [(4, 40), (16, 0)])
def test_last_border_graph_merged_by_joins(spark, tile, single):
    check(spark, synthetic(spark), tile, 2, single=single)


@pytest.mark.parametrize("east,north", [(-17, -9), (-500, 40)])
def test_coordinates_of_any_sign(spark, east, north):
    grid = synthetic(spark).withColumns({"grid_x": F.col("grid_x") + east, "grid_y": F.col("grid_y") + north})
    check(spark, grid, 4, 2)


def test_odd_tables(spark):
    grid = Tables(spark, data_dir("odd")).grid_cells()
    check(spark, grid, 64, 2)


def test_dry_area_matches_brute_force(spark):
    """Dry area per zone and scenario from the brute-force reach, computed in pandas."""
    from tidewater import jobs
    root = data_dir("odd")
    t = Tables(spark, root)
    grid = t.grid_cells().toPandas()
    reach = brute(grid)
    cells = grid.drop_duplicates("cell_id")
    cells = cells[(cells.land_class != "ocean") & cells.geoid.notna()].copy()
    cells["reach"] = cells.cell_id.map(reach)
    scen = t.scenarios().toPandas().slr_ft.tolist()
    exp = {}
    for g, sub in cells.groupby("geoid"):
        land = int(sub.area_m2.sum())
        for s in scen:
            wet = sub[sub.reach.notna() & (sub.reach <= s * 0.3048)].area_m2.sum()
            exp[(g, s)] = (land, land - int(wet))
    got = {(r.geoid, r.slr_ft): (r.land_area_m2, r.dry_area_m2)
           for r in jobs.dry_area(spark, root).collect()}
    assert got == exp
