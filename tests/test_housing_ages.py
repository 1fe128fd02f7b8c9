"""Fitted housing ages against scaling rows and columns in turn, county by county."""

from __future__ import annotations

import numpy as np

from tidewater.plans.housing_ages import fit_housing_ages
from tidewater.schemas import CENSUS_YEARS


def scaled_in_turn(seeds, housing):
    """Plain iterative proportional fitting of one county."""
    target = housing.sum() * seeds.sum(axis=0) / seeds.sum()
    fitted = seeds.astype(float)
    for _ in range(20_000):
        fitted *= (target / fitted.sum(axis=0))
        fitted *= (housing / fitted.sum(axis=1))[:, None]
    return fitted


def test_fit_equals_scaling_in_turn(spark):
    rng = np.random.default_rng(5)
    counties = {"01001": 1, "01003": 2, "01005": 40}
    vintages, census, expected = [], [], {}
    for fips, n in counties.items():
        estimates = rng.integers(0, 400, (n, 8)) * (rng.random((n, 8)) < 0.5)
        housing = np.maximum((estimates.sum(axis=1) * rng.uniform(0.2, 5, n)).astype(int), 1)
        fitted = scaled_in_turn(estimates + 1, housing)
        for z in range(n):
            geoid = f"{fips}{z:07d}"
            census.append((geoid, fips, int(housing[z])))
            for i, year in enumerate(CENSUS_YEARS):
                vintages.append((geoid, year, int(estimates[z, i])))
                expected[geoid, year] = (fitted[z, i], int(estimates[z, i]), int(housing[z]))
    # left out: no housing, a missing estimate, no census row
    census += [("010019999991", "01001", 0), ("010019999992", "01001", 7)]
    vintages += [(g, y, None if g[-1] == "2" and y == 1950 else 3) for g in ("010019999991", "010019999992", "010019999993") for y in CENSUS_YEARS]
    rows = fit_housing_ages(spark.createDataFrame(vintages, "geoid string, year int, estimate long"),
                            spark.createDataFrame(census, "geoid string, fips string, housing long")).collect()
    assert len(rows) == len(expected)
    for r in rows:
        fitted, estimate, housing = expected[r.geoid, r.year]
        assert (r.estimate, r.housing) == (estimate, housing)
        assert abs(r.fitted - fitted) <= 1e-6 * fitted


def test_no_zones(spark):
    empty = fit_housing_ages(spark.createDataFrame([], "geoid string, year int, estimate long"),
                             spark.createDataFrame([], "geoid string, fips string, housing long"))
    assert empty.count() == 0
