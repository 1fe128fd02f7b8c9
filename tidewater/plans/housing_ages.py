"""Housing of each zone by age, fitted to its full count and its county's age profile.

The survey samples few homes per zone, so its ages there are rough, while the census counts all
homes. Each surveyed value plus one is scaled by a factor of its zone and one of its county and
vintage, so that zones add up to their counted housing and counties keep their surveyed profile.

Given a county's eight vintage factors, each zone's factor follows from its count. What remains is
a smooth convex problem in eight unknowns per county, solved by Newton's method: every step sums
eight by eight terms over the zones, combined before the shuffle, and then moves each county's
factors. A county is therefore never one task, and about six passes over the zones are enough,
where scaling rows and columns in turn would need dozens.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.schemas import CENSUS_YEARS
from tidewater.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need numpy and pandas alone

#: Largest relative error left in a county's sum for a vintage.
TOLERANCE = 1e-10
MOST_STEPS = 60
_YEARS = range(len(CENSUS_YEARS))
_STATE = "fips string, target array<double>, base array<double>, value double, step array<double>, trial array<double>, done boolean"


def newton_step(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge the factors just tried, by county, and choose the next ones.

    ``value`` is the convex function at ``base``. A trial that raises it is taken back by half
    a step; any other becomes the new base.
    """
    n = len(CENSUS_YEARS)
    for batch in rows:
        out = []
        for r in batch.itertuples(index=False):
            target, trial, fitted = (np.asarray(v, float) for v in (r.target, r.trial, r.fitted))
            value = r.logs - target @ trial
            if value > r.value + 1e-12 * abs(r.value):
                step = np.asarray(r.step, float) / 2
                out.append((r.fips, target, r.base, r.value, step, np.asarray(r.base, float) + step, False))
                continue
            slope = fitted - target
            curve = np.diag(fitted) - np.asarray(r.products, float).reshape(n, n)
            # factors matter up to a common scale, so the first one is held
            step = np.append(0.0, -np.linalg.lstsq(curve[1:, 1:], slope[1:], rcond=None)[0])
            done = bool(np.max(np.abs(slope) / target) <= TOLERANCE)
            out.append((r.fips, target, trial, value, step, trial if done else trial + step, done))
        yield pd.DataFrame(out, columns=["fips", "target", "base", "value", "step", "trial", "done"])


def _weights() -> list[Column]:
    return [F.col("seeds")[i] * F.exp(F.col("trial")[i]) for i in _YEARS]


def fit_housing_ages(vintages: DataFrame, census: DataFrame) -> DataFrame:
    """``geoid, fips, year, estimate, housing, fitted`` for zones with housing and all estimates.

    ``vintages`` holds ``geoid, year, estimate``; ``census`` holds ``geoid, fips, housing``.
    """
    surveyed = vintages.groupBy("geoid").agg(*(
        F.max(F.when(F.col("year") == y, F.col("estimate"))).alias(f"e{y}") for y in CENSUS_YEARS))
    zones = cut_lineage(surveyed.dropna().join(census.where("housing > 0").select("geoid", "fips", "housing"), "geoid").select(
        "geoid", "fips", "housing", F.array(*(F.col(f"e{y}") for y in CENSUS_YEARS)).alias("estimates"))
        .withColumn("seeds", F.transform("estimates", lambda e: (e + 1).cast("double"))))
    totals = zones.groupBy("fips").agg(F.sum("housing").alias("counted"), *(F.sum(F.col("seeds")[i]).alias(f"s{i}") for i in _YEARS))
    surveyed_all = sum(F.col(f"s{i}") for i in _YEARS)
    zero = F.array(*(F.lit(0.0) for _ in _YEARS))
    state = cut_lineage(totals.select(
        "fips", F.array(*(F.col("counted") * F.col(f"s{i}") / surveyed_all for i in _YEARS)).alias("target"), zero.alias("base"),
        F.lit(float("inf")).alias("value"), zero.alias("step"), zero.alias("trial"), F.lit(False).alias("done")))
    for _ in range(MOST_STEPS):
        open_counties = state.where("not done")
        if open_counties.isEmpty():
            break
        tried = zones.join(open_counties.select("fips", "trial"), "fips").select(
            "fips", "housing", *(w.alias(f"w{i}") for i, w in enumerate(_weights())))
        tried = tried.withColumn("all", sum(F.col(f"w{i}") for i in _YEARS)).select(
            "fips", "housing", "all", *((F.col(f"w{i}") / F.col("all")).alias(f"p{i}") for i in _YEARS))
        sums = tried.groupBy("fips").agg(
            F.sum(F.col("housing") * F.log("all")).alias("logs"), *(F.sum(F.col("housing") * F.col(f"p{i}")).alias(f"f{i}") for i in _YEARS),
            *(F.sum(F.col("housing") * F.col(f"p{i}") * F.col(f"p{j}")).alias(f"h{i}{j}") for i in _YEARS for j in range(i, len(_YEARS))))
        sums = sums.select("fips", "logs", F.array(*(F.col(f"f{i}") for i in _YEARS)).alias("fitted"),
                           F.array(*(F.col(f"h{min(i, j)}{max(i, j)}") for i in _YEARS for j in _YEARS)).alias("products"))
        state = cut_lineage(open_counties.join(sums, "fips").mapInPandas(newton_step, _STATE).unionByName(state.where("done")))
    else:
        raise RuntimeError(f"housing ages of some counties didn't settle in {MOST_STEPS} steps")
    weights = F.array(*_weights())
    return (zones.join(state.select("fips", "trial"), "fips").withColumn("weights", weights)
            .withColumn("scale", F.col("housing") / sum(F.col("weights")[i] for i in _YEARS))
            .select("geoid", "fips", "housing", F.inline(F.array(*(F.struct(
                F.lit(y).alias("year"), F.col("estimates")[i].alias("estimate"), (F.col("weights")[i] * F.col("scale")).alias("fitted"))
                for i, y in enumerate(CENSUS_YEARS)))))
            .select("geoid", "fips", "year", "estimate", "housing", "fitted"))
