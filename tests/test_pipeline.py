"""The pipeline writes every published table; a rerun replaces rather than appends, and
the refresh job then updates the written estimates in place."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tidewater import jobs, pipeline
from tidewater.catalog import Tables
from tidewater.plans import refresh
from tidewater.schemas import ESTIMATES
from tests.conftest import data_dir


def test_pipeline_writes_and_reruns(spark):
    root = data_dir("sf0.001")
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = pipeline.run(spark, root, wh)
    assert set(names) == set(pipeline.PUBLISHED) | {"export"}
    est = spark.read.schema(ESTIMATES).parquet(os.path.join(wh, "estimates"))
    n = est.count()
    assert n == jobs.backcast_population(spark, root).count()
    pipeline.run(spark, root, wh, only=["estimates"])
    assert spark.read.schema(ESTIMATES).parquet(os.path.join(wh, "estimates")).count() == n
    # refreshing every county (cutoff before any delivery) leaves the same table
    out = refresh.refresh_backcast(Tables(spark, root), os.path.join(wh, "estimates"),
                                   since=dt.datetime(2000, 1, 1))
    assert out.count() == n
    export = [f for f in os.listdir(os.path.join(wh, "export", "variant=point")) if f.endswith(".csv")]
    assert export


def test_a_county_is_written_as_one_file(spark, scratch_dir):
    """However many tasks hold zones of it."""
    rows = spark.range(0, 400, 1, 8).select("id", (F.col("id") % 5).cast("string").alias("fips"))
    path = os.path.join(scratch_dir, "counties")
    refresh.write_partitions(rows, path)
    files = Counter(os.path.basename(os.path.dirname(r[0])) for r in
                    spark.read.parquet(path).select(F.input_file_name()).distinct().collect())
    assert files == {f"fips={n}": 1 for n in range(5)}
    assert spark.read.parquet(path).count() == 400
