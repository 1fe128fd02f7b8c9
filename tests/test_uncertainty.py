"""Ranges of the back-cast against a plain simulation of the whole method."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater import jobs
from tidewater.catalog import Tables
from tidewater.plans import uncertainty
from tidewater.plans.backcast import SEED_YEARS
from tests.test_backcast_golden import A, B, C, CENSUS, H, P, STOCK, frames


def outcomes(stock, draws=200_000):
    """Population per year, zone and draw, step by step as in the point back-cast."""
    rng = np.random.default_rng(99)
    zones = [A, B, C]
    drawn = np.array([np.maximum(rng.normal(np.array(stock[z])[:, None], 5 / 1.645, (8, draws)), 0) for z in zones])
    cumulative = drawn.cumsum(axis=1)
    size = np.array([(CENSUS[z][1] - CENSUS[z][2]) / CENSUS[z][0] for z in zones]) / (P[7] / H[7])
    found = {}
    for n, year in enumerate(SEED_YEARS):
        housing = H[n] / cumulative[:, n].sum(axis=0) * cumulative[:, n]
        seed = housing * (P[n] / H[n]) * size[:, None]
        found |= {(z, year): seed[i] * P[n] / seed.sum(axis=0) for i, z in enumerate(zones)}
    return found


@pytest.mark.parametrize("bucket_zones", [1, 512])
def test_ranges_hold_nine_tenths_of_the_outcomes(spark, bucket_zones):
    t = Tables(spark, frames=frames(spark))
    rows = uncertainty.backcast_uncertainty(jobs._backcast(t), jobs._both(t), bucket_zones=bucket_zones).collect()
    plain = outcomes(STOCK)
    assert len(rows) == len(plain) == 21
    for r in rows:
        found = plain[r.geoid, r.year]
        assert r.low <= r.high and r.fips == "13051"
        for end, beyond, onto in ((r.low, found < r.low - 1e-9, found <= r.low + 1e-9), (r.high, found > r.high + 1e-9, found >= r.high - 1e-9)):
            assert beyond.mean() <= 0.09 and onto.mean() >= 0.01, (r, end)


def test_ranges_are_missing_where_the_upper_variant_is(spark):
    stock = STOCK | {B: [30, 10, None, 0, 20, 20, 20, 20]}
    t = Tables(spark, frames=frames(spark, stock=stock, h=[0, *H[1:]]))
    upper = {(r.geoid, r.year): r.population_upper for r in jobs._both(t).collect()}
    rows = uncertainty.backcast_uncertainty(jobs._backcast(t), jobs._both(t)).collect()
    assert {r.year for r in rows if r.low is not None} == {1950}
    for r in rows:
        assert (r.low is None) == (r.high is None) == (upper[r.geoid, r.year] is None)
