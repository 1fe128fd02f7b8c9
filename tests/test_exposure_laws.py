"""Laws the exposure reports must satisfy on the odd-row tables (repeats, voids, nulls)."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater import jobs
from tests.conftest import data_dir

TOL = 1e-6


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


@pytest.fixture(scope="module")
def typology(spark, root):
    return jobs.zone_exposure_typology(spark, root).toPandas()


def test_loss_and_classes(typology):
    t = typology.sort_values(["geoid", "slr_ft"])
    ok = t.dropna(subset=["loss"])
    assert ((ok.loss >= -TOL) & (ok.loss <= 1 + TOL)).all()
    assert (ok[ok.slr_ft == 0].loss.abs() < TOL).all()
    assert (ok.groupby("geoid").loss.diff().dropna() >= -TOL).all()
    c = t.dropna(subset=["inundated", "direct", "indirect", "population"])
    assert (c.inundated <= c.direct + TOL).all() and (c.direct <= c.indirect + TOL).all()
    assert (c.indirect <= c.population + TOL).all()


def test_dry_area_never_rises(spark, root):
    d = jobs.dry_area(spark, root).toPandas().sort_values(["geoid", "slr_ft"])
    assert (d.groupby("geoid").dry_area_m2.diff().dropna() <= 0).all()
    assert (d.dry_area_m2 <= d.land_area_m2).all()


def test_tide_sensitivity_matches_typology(spark, root, typology):
    ts = jobs.tide_sensitivity(spark, root).toPandas()
    t2 = ts[ts.tide_ft == 2].set_index(["fips", "slr_ft"]).sort_index()
    ref = typology.groupby(["fips", "slr_ft"])[["direct", "indirect"]].sum(min_count=1).sort_index()
    both = t2.join(ref, rsuffix="_ref")
    assert np.allclose(both.direct.fillna(-1), both.direct_ref.fillna(-1))
    assert np.allclose(both.indirect.fillna(-1), both.indirect_ref.fillna(-1))
    w = ts.sort_values(["fips", "slr_ft", "tide_ft"]).dropna(subset=["direct"])
    assert (w.groupby(["fips", "slr_ft"]).direct.diff().dropna() >= -TOL).all()


def test_historic_2010_is_inundated(spark, root, typology):
    h = jobs.historic_exposure(spark, root).toPandas()
    h10 = h[h.year == 2010].set_index(["fips", "slr_ft"]).exposed.sort_index()
    ref = typology.groupby(["fips", "slr_ft"]).inundated.sum(min_count=1)
    j = h10.to_frame().join(ref)
    assert np.allclose(j.exposed.fillna(-1), j.inundated.fillna(-1))


def test_threshold_approaches_are_ordered(spark, root):
    b = jobs.binary_exposure(spark, root).toPandas().pivot(index="geoid", columns="approach",
                                                             values="at_risk_area_m2")
    assert ((b.lecz >= b.floodplain) & (b.floodplain >= b.mhhw)).all()


def test_probability_classes_sum_to_population(spark, root):
    p = jobs.probability_typology(spark, root).toPandas()
    z = jobs.census_zones(spark, root).toPandas().set_index("geoid").population
    s = p.groupby("geoid").population.sum(min_count=1).dropna()
    j = s.to_frame("sum").join(z.rename("pop"), how="inner").dropna()
    assert np.allclose(j["sum"], j["pop"])


def test_loss_quantiles_are_ordered(spark, root):
    q = jobs.approx_loss_quantiles(spark, root).toPandas()
    assert (q.p50 <= q.p90 + TOL).all()
    assert ((q.p50 >= -TOL) & (q.p90 <= 1 + TOL)).all()


def test_first_loss_level(spark, root, typology):
    f = jobs.first_loss_level(spark, root).toPandas().set_index("geoid")
    lost = typology[typology.loss > 0].groupby("geoid").slr_ft.min()
    got = f.first_slr_ft.dropna().astype(int)
    assert got.sort_index().equals(lost.sort_index().astype(int))


def test_summary_rollup_and_year_table(spark, root, typology):
    s = jobs.exposure_summary(spark, root).toPandas()
    direct = s[s["class"] == "Direct"].set_index(["fips", "slr_ft"]).population.sort_index()
    ref = typology.groupby(["fips", "slr_ft"]).direct.sum(min_count=1).sort_index()
    assert np.allclose(direct.fillna(-1), ref.reindex(direct.index).fillna(-1))
    r = jobs.exposure_rollup(spark, root).toPandas()
    tot = r[(r.level == "all") & (r["class"] == "Indirect")].set_index("slr_ft").population.sort_index()
    ref = s[s["class"] == "Indirect"].groupby("slr_ft").population.sum(min_count=1).sort_index()
    assert np.allclose(tot.fillna(-1), ref.fillna(-1))
    y = jobs.exposure_year_table(spark, root).toPandas()
    assert set(y.year.dropna()) == set(s.year.dropna())


def _rank_ok(values, q, got, n):
    """``got`` is one of ``values`` whose ascending rank is within 0.01 n of ceil(q n)."""
    import math
    v = np.sort(np.asarray(values, dtype=float))
    target = math.ceil(q * n)
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    return lo <= hi and hi >= target - 0.01 * n and lo <= target + 0.01 * n


def test_approx_quantile_ranks(spark, root):
    loss = jobs.land_loss(spark, root).toPandas().dropna(subset=["loss"])
    loss["fips"] = loss.geoid.str[:5]
    q = jobs.approx_loss_quantiles(spark, root).toPandas()
    for r in q.itertuples():
        vals = loss[(loss.fips == r.fips) & (loss.slr_ft == r.slr_ft)].loss
        assert r.n == len(vals)
        assert _rank_ok(vals, 0.5, r.p50, r.n) and _rank_ok(vals, 0.9, r.p90, r.n)
    z = jobs.census_zones(spark, root).toPandas().dropna(subset=["pphu"])
    p = jobs.approx_pphu_quantiles(spark, root).toPandas()
    for r in p.itertuples():
        vals = z[z.fips == r.fips].pphu
        assert r.n == len(vals)
        for qq, got in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert _rank_ok(vals, qq, got, r.n)


def test_projected_exposure_in_2010_is_the_typology(spark, root, typology):
    p = jobs.projected_exposure(spark, root).toPandas()
    y10 = p[p.year == 2010].set_index("geoid").sort_index()
    ref = typology[typology.year == 2010].set_index("geoid").sort_index()
    ref = ref.reindex(y10.index)
    for c in ("inundated", "direct", "indirect"):
        assert np.allclose(y10[c].fillna(-1), ref[c].fillna(-1))
    assert np.allclose(y10.population.fillna(-1), ref.population.astype(float).fillna(-1))
    assert set(p.year.dropna()) <= set(typology.year.dropna())
