"""Exact quantiles and top-k agree with direct computations on made-up values."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.ranking import exact_quantiles, top_k


def test_exact_quantiles(spark):
    rng = np.random.default_rng(7)
    rows = []
    sizes = {0: 1, 1: 2, 2: 7, 3: 2500}
    for g, n in sizes.items():
        vals = rng.integers(0, 40, n) if g == 3 else rng.normal(size=n)
        rows += [(g, float(v)) for v in vals]
    rows += [(4, None), (3, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    # accuracy below the largest group's size forces the bracketing path
    got = exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], accuracy=500)
    got = {r.g: r for r in got.collect()}
    ref = pd.DataFrame([r for r in rows if r[1] is not None], columns=["g", "x"])
    for g, sub in ref.groupby("g"):
        q = np.quantile(sub.x, [0.25, 0.5, 0.75])
        assert got[g].n == len(sub)
        assert np.allclose([got[g].q1, got[g].q2, got[g].q3], q)
    assert got[4].n == 0 and got[4].q2 is None


def test_top_k_matches_window(spark):
    rng = np.random.default_rng(2)
    rows = [(f"c{int(rng.integers(0, 3))}", f"z{i:04d}", float(rng.integers(0, 20))) for i in range(600)]
    df = spark.createDataFrame(rows, "fips string, geoid string, v double")
    order = [F.col("v").desc(), F.col("geoid").asc()]
    got = sorted((r.fips, r.rank, r.geoid) for r in top_k(df, ["fips"], order, 10).collect())
    w = Window.partitionBy("fips").orderBy(*order)
    exp = sorted((r.fips, r.rank, r.geoid) for r in
                 df.withColumn("rank", F.row_number().over(w)).where("rank <= 10").collect())
    assert got == exp


def test_exact_quantiles_take_one_path_for_every_size(spark):
    """Groups of one value up to 200,000, with the default accuracy."""
    sizes = {"a": 1, "b": 2, "c": 5, "d": 500, "e": 200_000}
    rows = None
    for name, n in sizes.items():
        part = spark.range(n).selectExpr(f"'{name}' as g", "cast(pmod(id * 7919, 100003) as double) as v")
        rows = part if rows is None else rows.union(part)
    from tidewater.operators.ranking import exact_quantiles
    got = {r["g"]: r for r in exact_quantiles(rows, ["g"], "v", [0.25, 0.5, 0.9], ["a", "b", "c"]).collect()}
    for name, n in sizes.items():
        expected = np.quantile((np.arange(n) * 7919) % 100003, [0.25, 0.5, 0.9])
        assert np.allclose([got[name]["a"], got[name]["b"], got[name]["c"]], expected), name
