"""Releases replace each other as a whole, and a failed check leaves the old one current."""

from __future__ import annotations

import pytest

from tidewater import jobs
from tidewater.sources import releases
from tests.conftest import data_dir


def test_publish_all_or_nothing(spark, scratch_dir):
    place = f"{scratch_dir}/releases"
    tables = lambda n: {"a": spark.range(n), "b": spark.range(2 * n)}
    publish = lambda n, fault=None: releases.publish_tables(tables(n), place, lambda stored: fault, lambda stored: stored["b"])
    assert releases.current_release(spark, place) is None
    assert publish(3).count() == 6
    first = releases.current_release(spark, place)
    with pytest.raises(releases.ReleaseRejected, match="uneven"):
        publish(4, "uneven")
    assert releases.current_release(spark, place) == first
    publish(5)
    second = releases.current_release(spark, place)
    assert second != first and [spark.read.parquet(f"{second}/{t}").count() for t in "ab"] == [5, 10]


def test_release_of_estimates_and_exposure(spark, scratch_dir):
    root, place = data_dir("sf0.001"), f"{scratch_dir}/estimates"
    rows = jobs.publish_release(spark, root, place).collect()
    assert len({(r.dataset, r.state_fp, r.period) for r in rows}) == len(rows)
    folder = releases.current_release(spark, place)
    for name in ("estimates", "upper", "exposure"):
        assert sum(r.rows for r in rows if r.dataset == name) == spark.read.parquet(f"{folder}/{name}").count() > 0


def test_upper_exposure_beside_the_point_one(spark):
    root = data_dir("sf0.001")
    point = {(r.fips, r.year, r.slr_ft): r.exposed for r in jobs.historic_exposure(spark, root).collect()}
    rows = jobs.historic_exposure_upper(spark, root).collect()
    assert {(r.fips, r.year, r.slr_ft) for r in rows} == set(point) and len(rows) == len(point)
    for r in rows:
        assert r.exposed == pytest.approx(point[r.fips, r.year, r.slr_ft])
        assert r.year != 2010 or r.exposed_upper == pytest.approx(r.exposed)
        assert r.slr_ft != 0 or not r.exposed_upper
