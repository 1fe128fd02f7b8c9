"""Golden values of the back-cast for a three-zone county, and its edge cases.

The county, its zones and all counts below are made up for the test; expected values
come from exact arithmetic on the method's formulas.
"""

from __future__ import annotations

import datetime as dt


from tidewater import jobs
from tidewater.catalog import Tables
from tidewater.schemas import (
    CENSUS_YEARS, COUNTY_CODES, COUNTY_HISTORY, DECENNIAL_RAW, SURVEY_RAW,
)

A, B, C = "130510001001", "130510001002", "130510001003"
H = [80, 90, 120, 150, 175, 180, 220, 260]
P = [320, 342, 420, 480, 525, 504, 583, 680]
STOCK = {A: [10] * 8, B: [30, 10, 0, 0, 20, 20, 20, 20], C: [0, 0, 10, 10, 10, 10, 10, 10]}
CENSUS = {A: (80, 170, 10), B: (120, 360, 0), C: (60, 150, 0)}
T0 = dt.datetime(2013, 2, 1)

FINAL = {
    1940: (58.1818, 261.8182, 0), 1950: (85.5, 256.5, 0), 1960: (122.9268, 245.8537, 51.2195),
    1970: (153.6, 230.4, 96), 1980: (147.8873, 266.1972, 110.9155),
    1990: (131.4783, 262.9565, 109.5652), 2000: (144.4602, 309.5575, 128.9823),
    2010: (170, 360, 150),
}
UPPER = {
    1940: (65.0847, 227.7966, 27.1186), 1950: (87.3191, 218.2979, 36.383),
    1960: (119.0551, 218.2677, 82.6772), 1970: (144, 216, 120), 1980: (145.1613, 246.7742, 133.0645),
    1990: (132.438, 242.8029, 128.7591), 2000: (147.9517, 285.3353, 149.713), 2010: (170, 360, 150),
}
HOUSING = {1940: (20, 60, 0), 1950: (30, 60, 0), 1960: (45, 60, 15), 1970: (60, 60, 30),
           1980: (62.5, 75, 37.5), 1990: (60, 80, 40), 2000: (70, 100, 50), 2010: (80, 120, 60)}


def frames(spark, h=None, p=None, stock=None, census=None, controls=True):
    h, p = list(h or H), list(p or P)
    stock = stock if stock is not None else STOCK
    census = census if census is not None else CENSUS
    codes = spark.createDataFrame([("GA", "13", "51", "Test   County", None)], COUNTY_CODES)
    hist_rows = [("13051", *h, *p)] if controls else []
    history = spark.createDataFrame(hist_rows, COUNTY_HISTORY)
    dec = []
    for g, vals in census.items():
        for var, v in zip(("H00010001", "P0010001", "P0430001"), vals):
            if v is not None or True:
                dec.append((g, "zone", var, v, T0))
    survey = []
    for g, vals in stock.items():
        for k, v in enumerate(vals):
            survey.append((g, "zone", f"B25034_{10 - k:03d}", v, None if v is None else 5, 2012, T0))
    return {"county_codes": codes, "county_history": history,
            "decennial_raw": spark.createDataFrame(dec, DECENNIAL_RAW),
            "survey_raw": spark.createDataFrame(survey, SURVEY_RAW)}


def run(spark, **kw):
    t = Tables(spark, frames=frames(spark, **kw))
    rows = jobs.run_backcast(t).collect()
    return {(r.geoid, r.year): (r.population, r.population_upper) for r in rows}


def near(a, b, tol=1e-3):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_golden_point_and_upper(spark):
    got = run(spark)
    for y in CENSUS_YEARS:
        for i, z in enumerate((A, B, C)):
            assert near(got[(z, y)][0], FINAL[y][i]), (z, y, got[(z, y)])
            assert near(got[(z, y)][1], UPPER[y][i]), (z, y, got[(z, y)])
    # the upper variant is raked to the same totals, so it is not a bound
    assert got[(B, 1940)][1] < got[(B, 1940)][0]


def test_golden_housing(spark):
    t = Tables(spark, frames=frames(spark))
    rows = jobs._housing(t).collect()
    got = {(r.geoid, r.year): r.housing for r in rows}
    for y in CENSUS_YEARS:
        for i, z in enumerate((A, B, C)):
            assert near(got[(z, y)], HOUSING[y][i])


def test_missing_1950_housing_control(spark):
    h = list(H)
    h[1] = None
    got = run(spark, h=h)
    assert all(got[(z, 1950)][0] is None for z in (A, B, C))
    assert near(got[(A, 1960)][0], FINAL[1960][0])


def test_missing_2010_housing_control(spark):
    h = list(H)
    h[-1] = None
    got = run(spark, h=h)
    assert all(got[(z, y)][0] is None for z in (A, B, C) for y in CENSUS_YEARS[:-1])
    assert got[(A, 2010)][0] == 170


def test_county_without_controls(spark):
    got = run(spark, controls=False)
    assert all(got[(z, y)][0] is None for z in (A, B, C) for y in CENSUS_YEARS[:-1])
    assert got[(C, 2010)][0] == 150


def test_null_vintage_voids_later_years(spark):
    stock = {k: list(v) for k, v in STOCK.items()}
    stock[B][3] = None
    got = run(spark, stock=stock)
    for y in (1970, 1980, 1990, 2000):
        assert all(got[(z, y)][0] is None for z in (A, B, C))
    assert near(got[(A, 1960)][0], FINAL[1960][0])


def test_zone_without_census_people(spark):
    census = dict(CENSUS)
    census[C] = (None, None, None)
    got = run(spark, census=census)
    assert all(got[(C, y)][0] is None for y in CENSUS_YEARS)
    assert near(got[(A, 1970)][0], 192) and near(got[(B, 1970)][0], 288)


def test_zone_absent_from_census(spark):
    census = {A: CENSUS[A], B: CENSUS[B]}
    got = run(spark, census=census)
    assert all(got[(C, y)][0] is None for y in CENSUS_YEARS)
    assert near(got[(A, 1970)][0], 192) and near(got[(B, 1970)][0], 288)


def test_census_only_zone(spark):
    census = dict(CENSUS)
    census["130510001009"] = (10, 25, 0)
    got = run(spark, census=census)
    assert got[("130510001009", 2010)][0] == 25
    assert all(got[("130510001009", y)][0] is None for y in CENSUS_YEARS[:-1])
    for y in CENSUS_YEARS:
        assert near(got[(A, y)][0], FINAL[y][0])


def test_conservation_and_rerake(spark):
    """Non-null values of a county sum to its control; raking the result again is a no-op."""
    got = run(spark)
    for k, y in enumerate(CENSUS_YEARS[:-1]):
        total = sum(got[(z, y)][0] for z in (A, B, C))
        assert abs(total - P[k]) < 1e-9
        again = [got[(z, y)][0] * P[k] / total for z in (A, B, C)]
        assert all(abs(a - got[(z, y)][0]) < 1e-9 for a, z in zip(again, (A, B, C)))
