"""Reasons for missing estimates, recovered survey values and the effect of revisions, by hand on
a made-up county."""

from __future__ import annotations

import datetime as dt

import pytest

from tidewater import jobs, schemas
from tidewater.catalog import Tables
from tidewater.plans import repair
from tests.test_backcast_golden import A, B, C, CENSUS, H, P, STOCK, frames


def reasons(spark, **kw):
    t = Tables(spark, frames=frames(spark, **kw))
    rows = repair.explain_missing(jobs._backcast(t), jobs._point(t)).collect()
    missing = {(r.geoid, r.year) for r in jobs._point(t).where("population is null").collect()}
    assert {(r.geoid, r.year) for r in rows} == missing and len(rows) == len(missing)
    return {(r.geoid, r.year): (r.reason, r.gap_zones) for r in rows}


def test_each_missing_estimate_has_its_reason(spark):
    assert reasons(spark) == {}
    found = reasons(spark, stock=STOCK | {B: [30, 10, 0, None, 20, 20, 20, 20]})
    assert found[B, 1970] == ("zone_gap", 1) and found[A, 2000] == ("county_gap", 1) and (A, 1960) not in found
    assert set(reasons(spark, controls=False).values()) == {("no_controls", None)}
    assert reasons(spark, h=[H[0], 0, *H[2:]]) == {(z, 1950): ("no_county_size", None) for z in (A, B, C)}
    assert set(reasons(spark, h=[*H[:7], None]).values()) == {("no_base_size", None)}
    found = reasons(spark, census={A: CENSUS[A], B: CENSUS[B]})
    assert found[C, 2010] == ("no_census", None) and found[C, 1940] == ("no_zone_size", None) and (A, 1940) not in found
    found = reasons(spark, stock={A: STOCK[A], B: STOCK[B]})
    assert found == {(C, y): ("no_survey", None) for y in range(1940, 2010, 10)}
    found = reasons(spark, stock={A: [0, *STOCK[A][1:]], C: STOCK[C]}, census={A: CENSUS[A], C: CENSUS[C]})
    assert found == {(z, 1940): ("no_stock", None) for z in (A, C)}
    assert set(reasons(spark, p=[0, *P[1:]]).values()) == {("zero_seed", None)}


def test_a_single_gap_follows_from_the_total(spark):
    now = dt.datetime(2013, 2, 1)
    row = lambda zone, n, estimate: (zone, zone[:5], f"B25034_{n:03d}", 2012, estimate, 3, now)
    zones = {A: [55, 1, 2, None, 4, 5, 6, 7, 8, 9], B: [None, 1, 1, 1, 1, 1, 1, 1, 1, 1], C: [3, None, None, 1, 1, 0, 0, 0, 0, 0],
             "130510002001": [5, 9, None, 0, 0, 0, 0, 0, 0, 0]}
    rows = [row(zone, n + 1, v) for zone, values in zones.items() for n, v in enumerate(values) if (zone, n) != (A, 3)]
    t = Tables(spark, frames=frames(spark))
    current = spark.createDataFrame(rows, "geoid string, fips string, variable string, survey_year int, estimate long, moe long, "
                                          "fetched_at timestamp").select(*t.survey().columns)
    gaps = repair.survey_gaps(current)
    assert {(r.geoid, r.variable[-2:]): (r.estimate, r.open_gaps) for r in gaps.collect()} == {
        (A, "04"): (13, 2), (B, "01"): (9, 2), (C, "02"): (None, 2), (C, "03"): (None, 2), ("130510002001", "03"): (None, 2)}
    full = {(r.geoid, r.variable[-2:]): (r.estimate, r.moe, r.fips) for r in repair.complete_survey(current, gaps).collect()}
    assert len(full) == 40 and full[A, "04"] == (13, None, "13051") and full[B, "01"] == (9, 3, "13051") and full[C, "02"][0] is None


def test_people_moved_by_revisions(spark):
    table = lambda values: spark.createDataFrame([(z, "13051", y, v) for (z, y), v in values.items()], "geoid string, fips string, year int, population double")
    before = table({(A, 1940): 10.0, (B, 1940): 20.0, (C, 1940): None, (A, 1950): 5.0, (A, 2010): 1.0})
    between = table({(A, 1940): 14.0, (B, 1940): 16.0, (C, 1940): 1.0, (A, 1950): 5.0})
    after = table({(A, 1940): 13.0, (B, 1940): 17.0, (C, 1940): 2.0, (A, 1950): None})
    found = {r.year: tuple(r)[2:] for r in repair.revision_impact(before, between, after).collect()}
    assert found == {1940: (2, 1, 0, 3, 4, 1), 1950: (0, 0, 1, None, None, None)}
