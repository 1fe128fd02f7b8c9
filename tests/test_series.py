"""Series, method comparison, spread and control conflicts, worked out by hand for a made-up county."""

from __future__ import annotations

import pytest

from tidewater import jobs, schemas
from tidewater.catalog import Tables
from tidewater.plans import analysis, counties
from tests.conftest import data_dir
from tests.test_backcast_golden import A, B, C, FINAL, HOUSING, UPPER, frames


def test_series_hold_history_and_projections(spark):
    t = Tables(spark, frames=frames(spark))
    point = jobs._point(t)
    future = spark.createDataFrame([("13051", "mid", 2020, 700), ("13051", "low", 2020, None)], schemas.COUNTY_PROJECTIONS)
    rows = analysis.zone_series(point, jobs._housing(t), analysis.project_population(point, future)).collect()
    history = {(r.geoid, r.year): r for r in rows if r.kind == "history"}
    assert len(history) == 24 and len(rows) == 30
    for year, people in FINAL.items():
        for zone, expected, housing in zip((A, B, C), people, HOUSING[year]):
            r = history[zone, year]
            assert r.population == pytest.approx(expected, abs=1e-3) and r.housing == pytest.approx(housing) and r.series is None
            assert r.pphu is None if not housing else r.pphu == pytest.approx(expected / housing, abs=1e-3)
    projected = [r for r in rows if r.kind == "projection"]
    assert sum(r.population for r in projected if r.series == "mid") == pytest.approx(700)
    assert all(r.population is None for r in projected if r.series == "low")
    assert all(r.housing is None and r.pphu is None for r in projected)


def test_a_rerun_replaces_the_series(spark, scratch_dir):
    root, out = data_dir("odd"), f"{scratch_dir}/series"
    first = jobs.zone_series(spark, root, out=out).count()
    assert jobs.zone_series(spark, root, out=out).count() == first == spark.read.parquet(out).count()


def test_methods_are_judged_on_the_same_zones(spark):
    t = Tables(spark, frames=frames(spark))
    counted = spark.createDataFrame([(A, 1990, 120, None), (B, 1990, 250, 3), (C, 1990, None, 1), ("130510009009", 1990, 5, 1)],
                                    schemas.ZONE_COUNTS)
    found = {r.method: r for r in analysis.compare_methods(
        jobs._point(t), jobs._housing(t), t.census_zones(), t.controls(), counted).collect()}
    # 1990: the county has 504 people in 180 units; A and B have 170 and 360 of 680 people in 2010
    estimates = {"double_rake": FINAL[1990][:2], "housing_only": (60 * 504 / 180, 80 * 504 / 180),
                 "constant_share": (170 / 680 * 504, 360 / 680 * 504)}
    assert set(found) == set(estimates)
    for method, (a, b) in estimates.items():
        error = abs(a - 120) + abs(b - 250)
        assert found[method].zones == 2 and found[method].mean_abs_error == pytest.approx(error / 2, abs=1e-3)
        assert found[method].misplaced == pytest.approx(error / 370, abs=1e-5)


def test_spread_between_point_and_upper(spark):
    t = Tables(spark, frames=frames(spark))
    found = {r.year: r for r in analysis.county_spread(analysis.sensitivity(jobs._both(t))).collect()}
    assert set(found) == set(FINAL) - {2010}
    for year, r in found.items():
        ratios = sorted(u / p for u, p in zip(UPPER[year], FINAL[year]) if p)
        assert r.zones == 3 and r.ratio_min == pytest.approx(ratios[0], abs=1e-3) and r.ratio_max == pytest.approx(ratios[-1], abs=1e-3)
        middle = ratios[1] if len(ratios) == 3 else sum(ratios) / 2
        assert r.ratio_median == pytest.approx(middle, abs=1e-3)
        assert r.same_zone_share == pytest.approx(sum(map(min, UPPER[year], FINAL[year])) / sum(FINAL[year]), abs=1e-4)


def test_every_county_has_controls_or_listed_rows(spark):
    names = schemas.COUNTY_HISTORY.fieldNames()
    row = lambda fips, first: tuple(fips if n == "fips" else first if n == "h1940" else 1 for n in names)
    history = spark.createDataFrame([row("01001", 0), row("01001", None), row("01001", None), row("01003", 2), row("01003", 2)],
                                    schemas.COUNTY_HISTORY)
    listed = counties.quarantine_control_rows(history).collect()
    assert sorted((r.fips, r.h1940 is None) for r in listed) == [("01001", False), ("01001", True)]
    assert {r.fips for r in counties.load_county_controls(history).select("fips").distinct().collect()} == {"01003"}
