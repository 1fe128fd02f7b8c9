"""Ranges of the back-cast that reflect the survey's margins of error.

The upper variant adds every margin at once, so a zone's share of its county may move either way
or not at all. Here all estimates are drawn at random, independently and within their margins,
and each draw goes through the whole back-cast. A zone's population in year v is then

    P_iv = p_jv x (c_iv r_i) / (sum of c_iv r_i over the county),

since the county's factors cancel in the second rake. The range runs from the 5% to the 95% point
of its outcomes.

Zones are worked on in buckets of about ``BUCKET_ZONES``, so no county is ever one task. Each
bucket sends one row of sums per year; draws are repeated in the second pass, not stored.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import draws as kernels
from tidewater.plans.backcast import SEED_YEARS, Backcast
from tidewater.session import cut_lineage

cloudpickle.register_pickle_by_value(kernels)  # executors need numpy and pandas alone

#: With so many draws, the share of outcomes beyond a range's end stays within a few thousandths
#: of ``TAIL`` for nearly all zones.
DRAWS = 2000
TAIL = 0.05
BUCKET_ZONES = 512


def population_ranges(backcast: Backcast, draws: int = DRAWS, tail: float = TAIL, bucket_zones: int = BUCKET_ZONES) -> DataFrame:
    """``geoid, year, low, high`` for every surveyed zone with a relative household size."""
    years = list(SEED_YEARS)
    size = F.greatest(F.ceil(F.col("zones") / bucket_zones), F.lit(1))
    zones = cut_lineage(
        backcast.stock.select("geoid", "fips", *(F.col(f"{part}{y}").cast("double") for y in years for part in "em"))
        .join(backcast.seeds.where(F.col("ratio").isNotNull()).select("geoid", "ratio"), "geoid")
        .join(backcast.county.select("fips", "zones"), "fips")
        .withColumn("bucket", F.pmod(F.xxhash64("geoid"), size)).drop("zones"))
    sums = (zones.groupBy("fips", "bucket").applyInPandas(kernels.bucket_sums(years, draws), "fips string, year int, total array<double>")
            .groupBy("fips", "year").applyInPandas(kernels.county_sums, "fips string, year int, total array<double>"))
    counted = backcast.controls.select("fips", "year", F.col("population").cast("double").alias("counted"))
    for_buckets = (zones.select("fips", "bucket").distinct()
                   .join(cut_lineage(sums).join(counted, ["fips", "year"], "left"), "fips")
                   .select(F.col("fips").alias("county"), F.col("bucket").alias("part"), "year", "total", "counted"))
    return zones.groupBy("fips", "bucket").cogroup(for_buckets.groupBy("county", "part")).applyInPandas(
        kernels.bucket_ranges(years, draws, tail), "geoid string, year int, low double, high double")


def backcast_uncertainty(backcast: Backcast, population: DataFrame, **options: float) -> DataFrame:
    """The point back-cast with its range, for the years before the base year. A range is missing
    where the upper variant is."""
    ranges = population_ranges(backcast, **options)
    end = lambda name: F.when(F.col("population_upper").isNotNull(), F.nanvl(name, F.lit(None))).alias(name)
    return (population.where(F.col("year").isin(SEED_YEARS)).join(ranges, ["geoid", "year"], "left")
            .select("geoid", "fips", "year", "population", end("low"), end("high")))
