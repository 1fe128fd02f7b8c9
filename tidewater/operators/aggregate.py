"""Aggregates: county values joined back to zones, summaries, approximate quantiles.

County aggregates are ``groupBy`` results (map-side partial aggregation, so one hot
county is combined before the shuffle) joined back on the county; a window over the
county would instead put a whole county in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_controls(totals: DataFrame, controls: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Left join of county aggregates to their controls: a county without controls stays,
    with nulls. Both sides hold one row per county, so adaptive execution broadcasts."""
    return totals.join(controls, keys or ["fips"], "left")


def attach_county_totals(zones: DataFrame, totals: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Attach per-county values to every zone of the county (a left join on the county,
    so a county holding a third of all zones is split by skew-join handling)."""
    return zones.join(totals, keys or ["fips"], "left")


def merge_census(survey: DataFrame, census: DataFrame, key: str = "geoid") -> DataFrame:
    """Full outer join of per-zone survey and census rows: zones on one side only survive.
    ``fips`` is taken from whichever side has it."""
    c = census.withColumnRenamed("fips", "_census_fips")
    j = survey.join(c, key, "full")
    return j.withColumn("fips", F.coalesce("fips", "_census_fips")).drop("_census_fips")


def summarize_columns(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Count, minimum, quartiles, mean and maximum of ``value`` per group (nulls skipped);
    quartiles interpolate linearly between order statistics and never gather a group."""
    from tidewater.operators.ranking import exact_quantiles
    q = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    s = df.groupBy(*keys).agg(F.min(value).cast("double").alias("min"),
                              F.avg(value).alias("mean"), F.max(value).cast("double").alias("max"))
    return q.join(s, keys).select(*keys, "n", "min", "q1", "median", "mean", "q3", "max")


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                     names: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group with the Greenwald-Khanna sketch.

    ``accuracy`` 10000 bounds the rank error by n/10000, well inside 1% of n; the sketch is
    mergeable, so every group is summarised in one partial aggregation.
    """
    v = F.col(value)
    arr = F.percentile_approx(v, probs, accuracy)
    g = df.where(v.isNotNull()).groupBy(*keys).agg(F.count(v).alias("n"), arr.alias("_q"))
    return g.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
