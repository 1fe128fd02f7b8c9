"""Merging deliveries: what happens to each key, on small made-up extracts and on whole tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tidewater import jobs, schemas
from tidewater.catalog import Tables
from tests.conftest import data_dir

FIRST, LATER, LAST = (dt.datetime(2013, 1, day) for day in (1, 2, 3))
ZONE = "010010201001"


def tables(spark, survey=(), census=()):
    codes = spark.createDataFrame([("AL", "1", "1", "Autauga County", "H1")], schemas.COUNTY_CODES)
    return Tables(spark, frames={
        "county_codes": codes,
        "survey_raw": spark.createDataFrame([(ZONE, None, f"B25034_{v:03d}", e, m, 2012, at) for v, e, m, at in survey], schemas.SURVEY_RAW),
        "decennial_raw": spark.createDataFrame([(ZONE, None, v, value, at) for v, value, at in census], schemas.DECENNIAL_RAW)})


def outs():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return f"{folder}/survey", f"{folder}/census"


def listed(report):
    return {(r.source, r.variable): (r.action, r.old_value, r.new_value, r.old_moe, r.new_moe) for r in report.collect()}


def test_each_key_is_listed_with_its_action(spark):
    out = outs()
    before = tables(spark, [(1, 5, 1, FIRST), (2, 5, 1, FIRST), (3, 5, None, FIRST), (4, 5, 1, FIRST), (5, 5, 1, LATER)], [("P", 7, FIRST)])
    assert {a[0] for a in listed(jobs.merge_deliveries_of(before, *out)).values()} == {"inserted"}
    batch = tables(spark, [(1, 5, 2, LATER), (2, 6, 1, LATER), (2, 7, 1, LATER), (3, 5, None, LATER), (5, 9, 9, FIRST),
                           (6, 1, 1, LATER), (7, 1, 1, LATER), (7, 2, 1, LATER)], [("P", None, LATER), ("Q", 1, LATER)])
    assert listed(jobs.merge_deliveries_of(batch, *out)) == {
        ("survey", "B25034_001"): ("changed", 5, 5, 1, 2), ("survey", "B25034_002"): ("withdrawn", 5, None, 1, None),
        ("survey", "B25034_003"): ("confirmed", 5, 5, None, None), ("survey", "B25034_005"): ("confirmed", 5, 5, 1, 1),
        ("survey", "B25034_006"): ("inserted", None, 1, None, 1),
        ("census", "P"): ("changed", 7, None, None, None), ("census", "Q"): ("inserted", None, 1, None, None)}
    stored = {r.variable: r.estimate for r in spark.read.parquet(out[0]).collect()}
    assert stored == {"B25034_001": 5, "B25034_003": 5, "B25034_004": 5, "B25034_005": 5, "B25034_006": 1}
    again = listed(jobs.merge_deliveries_of(batch, *out))
    assert {action for action, *_ in again.values()} == {"confirmed"}
    assert {r.variable: r.estimate for r in spark.read.parquet(out[0]).collect()} == stored


def test_an_older_delivery_does_not_bring_back_a_withdrawn_key(spark):
    out = outs()
    for rows in ([("P", 1, LATER), ("P", 2, LATER)], [("P", 1, FIRST)]):
        assert not listed(jobs.merge_deliveries_of(tables(spark, census=rows), *out))
        assert spark.read.parquet(out[1]).isEmpty()
    assert listed(jobs.merge_deliveries_of(tables(spark, census=[("P", 3, LAST)]), *out)) == {("census", "P"): ("inserted", None, 3, None, None)}


def test_batches_in_any_order_equal_the_whole_ingest(spark):
    t = Tables(spark, data_dir("odd"))
    out = outs()
    for part in (2, 0, 1):  # deliveries dealt into batches by time
        pick = lambda df: df.where(F.pmod(F.xxhash64("fetched_at"), F.lit(3)) == part)
        jobs.merge_deliveries_of(Tables(spark, t.root, {"survey_raw": pick(t.survey_raw()), "decennial_raw": pick(t.decennial_raw())}), *out)
    for path, whole in zip(out, (t.survey(), t.decennial())):
        stored = spark.read.schema(whole.schema).parquet(path)
        assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
