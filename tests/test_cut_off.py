"""Cut-off land equals a flood fill over the whole grid, for several tile sizes."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tidewater import jobs
from tidewater.catalog import Tables
from tidewater.plans import landmass
from tidewater.plans.elevation import sea_reach
from tidewater.schemas import GRID_CELLS
from tests.conftest import data_dir
from tests.test_sea_reach import brute

LEVELS = [0, 1, 2, 3, 5]


def flood_fill(grid, levels):
    """Cut-off area per zone and level; null areas count as none."""
    cells = grid.drop_duplicates("cell_id")
    cells = cells[cells.land_class != "ocean"]
    reach = brute(grid)
    at = defaultdict(list)
    for row in cells.itertuples():
        at[row.grid_x, row.grid_y].append(row)
    landmass_of, cut = {}, defaultdict(int)
    for level in levels:
        dry = {r.cell_id: r for r in cells.itertuples() if reach.get(r.cell_id, np.inf) > level * 0.3048}
        parts, seen = defaultdict(list), set()
        for cell in sorted(dry):
            if cell in seen:
                continue
            todo, part = [dry[cell]], []
            seen.add(cell)
            while todo:
                here = todo.pop()
                part.append(here)
                for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1)):
                    for there in at.get((here.grid_x + dx, here.grid_y + dy), []):
                        if there.cell_id in dry and there.cell_id not in seen:
                            seen.add(there.cell_id)
                            todo.append(there)
            if level == 0:
                landmass_of |= dict.fromkeys((r.cell_id for r in part), cell)
            parts[landmass_of[cell]].append((sum(r.area_m2 for r in part), -cell, part))
        for found in parts.values():
            for _, _, part in sorted(found, key=lambda p: p[:2])[:-1]:
                for r in part:
                    if isinstance(r.geoid, str):
                        cut[r.geoid, level] += r.area_m2
    return cut


def coast(spark, seed, east=0):
    """A made-up coast with islands, channels, equal parts, voids and land without a zone."""
    rng = np.random.default_rng(seed)
    rows = []
    for n, (x, y) in enumerate((x, y) for x in range(30) for y in range(22)):
        height = float(rng.choice([0.1, 0.5, 0.8, 1.2, 2.5]))
        kind = "ocean" if x < 2 or (x, y) in ((12, 9), (20, 3)) else "land"
        zone = None if rng.uniform() < 0.1 else f"0100100{x // 8:02d}{y // 8:03d}"
        rows.append((1000 - n, zone, x + east, y, None if rng.uniform() < 0.03 else height, 900 if x % 7 else 450, kind))
    return spark.createDataFrame(rows + rows[:20], GRID_CELLS)


@pytest.mark.parametrize("seed,tile,east", [(1, 4, 0), (2, 8, -13), (3, 64, 5)])
def test_cut_off_land_equals_a_flood_fill(spark, seed, tile, east):
    grid = coast(spark, seed, east)
    scenarios = spark.createDataFrame([(level, None) for level in LEVELS], "slr_ft int, year int")
    got = landmass.cut_off_area(sea_reach(grid, tile, 2), scenarios, tile).collect()
    expected = {key: area for key, area in flood_fill(grid.toPandas(), LEVELS).items() if area}
    assert expected and {(r.geoid, r.slr_ft): r.cut_off_area_m2 for r in got if r.cut_off_area_m2} == expected


def test_people_on_cut_off_land(spark):
    root = data_dir("odd")
    t = Tables(spark, root)
    rows = jobs.cut_off_population(spark, root, tile=16).collect()
    dry = {(r.geoid, r.slr_ft): r.dry_area_m2 for r in jobs.dry_area(spark, root).collect()}
    people = {r.geoid: r.population for r in t.census_zones().collect()}
    cut = flood_fill(t.grid_cells().toPandas(), sorted({level for _, level in dry}))
    assert {(r.geoid, r.slr_ft) for r in rows} == set(dry) and len(rows) == len(dry)
    for r in rows:
        area, today = cut.get((r.geoid, r.slr_ft), 0), dry[r.geoid, 0]
        assert r.cut_off_area_m2 == area <= dry[r.geoid, r.slr_ft] and (r.slr_ft or not area)
        if people.get(r.geoid) is None or not today:
            assert r.cut_off_population is None
        else:
            assert r.cut_off_population == pytest.approx(people[r.geoid] * area / today)
