"""Streaming ingest on rows landed by the test: late deliveries, repeats, conflicts and a
restart from the checkpoint. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from tidewater.schemas import COUNTY_CODES, DECENNIAL_RAW, GRID_CELLS
from tidewater.plans.counties import county_keys
from tidewater.streaming import extracts


def _folder(spark, name):
    base = spark.conf.get("spark.checkpoint.dir")
    return os.path.join(base, "stream-tests", f"{name}-{uuid.uuid4().hex}")


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _drain(queries):
    for q in queries:
        q.awaitTermination()


def test_census_stream_latest_wins_across_restarts(spark):
    base = _folder(spark, "census")
    landing, table = f"{base}/landing", f"{base}/table"
    counties = county_keys(spark.createDataFrame([("AA", "01", "001", "One", None)], COUNTY_CODES))
    t1, t2, t3 = (dt.datetime(2013, 2, d) for d in (1, 5, 9))
    g1, g2 = "010010001001", "010010001002"

    def run():
        _drain(extracts.start_census_stream(spark, landing, counties, table, f"{base}/q",
                                            f"{base}/ck", files_per_batch=1))

    # newest first, then an older delivery that must not replace it
    _land(spark, [(g1, "n", "P0010001", 20, t2), (g2, "n", "P0010001", 5, t1)], DECENNIAL_RAW, landing)
    _land(spark, [(g1, "n", "P0010001", 10, t1), (g1, "n", "P0010001", 20, t2)], DECENNIAL_RAW, landing)
    run()
    got = {r.geoid: r.value for r in extracts.census_table(spark, table).collect()}
    assert got == {g1: 20, g2: 5}
    # after a restart: a later delivery wins; two disagreeing rows at one time conflict;
    # a malformed key goes to quarantine
    _land(spark, [(g2, "n", "P0010001", 7, t3), (g1, "n", "P0010001", 30, t3),
                  (g1, "n", "P0010001", 31, t3), ("bad", "n", "P0010001", 1, t3)], DECENNIAL_RAW, landing)
    run()
    got = {r.geoid: r.value for r in extracts.census_table(spark, table).collect()}
    assert got == {g2: 7}
    assert spark.read.parquet(f"{base}/q").where("geoid = 'bad'").count() == 1
