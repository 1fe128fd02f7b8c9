"""Values of the exposure reports on small made-up tables, worked out by hand."""

from __future__ import annotations

import pytest

from tidewater.plans import exposure as ex

SUMMARY = "fips string, slr_ft int, year int, class string, class_rank int, population double"


@pytest.fixture(scope="module")
def summary(spark):
    people = {"01001": (50.0, 20.0, 5.0), "01003": (30.0, 20.0, None), "01005": (9.0, 9.0, 9.0)}
    rows = [(fips, slr, year, name, rank, value) for fips, values in people.items() for slr, year in ((1, 2058), (6, None))
            for (name, rank), value in zip((("Indirect", 1), ("Direct", 2), ("Inundated", 3)), values)]
    return spark.createDataFrame(rows, SUMMARY)


def test_stacks_begin_with_the_inundated(summary):
    found = {r["class"]: (r.year, r.total, r.stack_low, r.stack_high) for r in ex.stacked_totals(summary).collect()}
    assert found == {"Inundated": (2058, 14.0, 0.0, 14.0), "Direct": (2058, 49.0, 14.0, 63.0), "Indirect": (2058, 89.0, 63.0, 152.0)}


def test_counties_rank_by_share(spark, summary):
    zones = spark.createDataFrame([("010010001001", "01001", 60), ("010010001002", "01001", 40), ("010030001001", "01003", 100),
                                   ("010050001001", "01005", 0)], "geoid string, fips string, population long")
    rows = [tuple(r) for r in ex.county_exposure_rank(summary.where("slr_ft = 1"), zones).collect()]
    assert sorted(rows) == [(1, 1, "01001", 20.0, 100, 0.2), (1, 2, "01003", 20.0, 100, 0.2)]  # 01005 has no people
    assert [r.fips for r in ex.county_exposure_rank(summary.where("slr_ft = 1"), zones, k=1).collect()] == ["01001"]


def test_density_of_the_land_left(spark):
    dry = spark.createDataFrame([("a", 0, 2_000_000), ("a", 1, 500_000), ("a", 2, 0), ("b", 0, 900)], "geoid string, slr_ft int, dry_area_m2 long")
    zones = spark.createDataFrame([("a", 1000, 10), ("b", None, 10)], "geoid string, population long, housing long")
    assert {(r.geoid, r.slr_ft): r.density for r in ex.dry_density(dry, zones).collect()} == {
        ("a", 0): 500.0, ("a", 1): 2000.0, ("a", 2): None, ("b", 0): None}


def test_people_between_two_decades(spark):
    projected = spark.createDataFrame([("a", "mid", 2050, 100.0), ("a", "mid", 2060, 200.0), ("a", "low", 2050, 7.0), ("a", "mid", 2020, 60.0)],
                                      "geoid string, series string, year int, population double")
    census = spark.createDataFrame([("a", 50)], "geoid string, population long")
    scenarios = spark.createDataFrame([(0, 2010), (1, 2058), (2, 2060), (3, 2015), (4, 2082), (5, None)], "slr_ft int, year int")
    found = {r.slr_ft: r.population for r in ex.projected_population_at(projected, census, census.select("geoid"), scenarios).collect()}
    assert found == {0: 50.0, 1: pytest.approx(180.0), 2: 200.0, 3: pytest.approx(55.0), 4: None}
