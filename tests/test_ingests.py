"""Ingests that run again on new deliveries, and the cell table, on small tables with
results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import AnalysisException

from tidewater import jobs, schemas
from tidewater.operators.reshape import union_extracts
from tidewater.plans import counties

FIRST, LATER, LAST = (dt.datetime(2013, 1, day) for day in (1, 2, 3))
ZONE, OTHER = "010010201001", "010010201002"


def landing(spark, **tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    codes = spark.createDataFrame([("AL", "1", "1", "Autauga County", "H1")], schemas.COUNTY_CODES)
    codes.write.parquet(f"{root}/county_codes.parquet")
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def test_census_upsert_keeps_earlier_keys(spark):
    def run(*rows):
        raw = spark.createDataFrame([(z, None, "P0010001", value, at) for z, value, at in rows],
                                    "geoid string, name string, variable string, value long, fetched_at timestamp")
        df = jobs.ingest_decennial_extracts(spark, landing(spark, decennial_raw=raw), out=out)
        return {r["geoid"]: r["value"] for r in df.collect()}

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/census"
    assert run((ZONE, 5, LATER), (OTHER, 7, FIRST), (ZONE + "\n", 1, LATER)) == {ZONE: 5, OTHER: 7}
    assert run((ZONE, 6, FIRST)) == {ZONE: 5, OTHER: 7}
    assert run((ZONE, 6, LATER)) == {ZONE: 5, OTHER: 7}
    assert run((ZONE, None, LAST)) == {ZONE: None, OTHER: 7}
    assert run((OTHER, 8, LAST), (OTHER, 9, LAST)) == {ZONE: None}


def test_survey_upsert_is_the_same_on_a_rerun(spark):
    raw = spark.createDataFrame(
        [(ZONE, None, "B25034_002", -666666666, 4, 2012, FIRST), (ZONE, None, "B25034_002", 3, 4, 2011, FIRST),
         (OTHER, None, "B25034_003", 3, 4, 2012, FIRST), (OTHER, None, "B25034_003", 3, 5, 2012, FIRST)],
        "geoid string, name string, variable string, estimate long, moe long, survey_year int, fetched_at timestamp")
    root = landing(spark, survey_raw=raw)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/survey"
    for _ in range(2):
        rows = jobs.ingest_survey_extracts(spark, root, out=out).collect()
        assert sorted((r["survey_year"], r["estimate"], r["moe"]) for r in rows) == [(2011, 3, 4), (2012, None, 4)]


def test_counties_with_differing_totals_are_reported(spark):
    names = schemas.COUNTY_HISTORY.fieldNames()
    row = lambda fips, count: tuple(fips if n == "fips" else None if n in ("state", "county_name") else count for n in names)
    kinds = {f.name: f.dataType.simpleString() for f in schemas.COUNTY_HISTORY.fields}
    text = [n for n in names if kinds[n] == "string" and n != "fips"]
    rows = [tuple("x" if n in text else v for n, v in zip(names, row(*r))) for r in (("01001", 1), ("01001", 2), ("01003", 1), ("01003", 1))]
    found = counties.control_conflicts(spark.createDataFrame(rows, schemas.COUNTY_HISTORY)).collect()
    assert [(r["fips"], r["rows"]) for r in found] == [("01001", 2)]


def test_extracts_with_other_columns_are_refused(spark):
    a, b = spark.createDataFrame([(1, 2)], "x int, y int"), spark.createDataFrame([(3,)], "x int")
    assert union_extracts([a, a]).count() == 2
    with pytest.raises(AnalysisException):
        union_extracts([a, b])
