"""What a release of population estimates and exposure must fulfil, and its manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import parent_key
from tidewater.operators.reshape import union_extracts
from tidewater.plans.analysis import conservation_audit
from tidewater.schemas import BASE_YEAR

#: Period and value of each released table; a zone has one row per period.
CONTENTS = {"estimates": ("year", "population"), "upper": ("year", "population"), "exposure": ("slr_ft", "indirect")}


def fault(tables: dict[str, DataFrame], housing: DataFrame, controls: DataFrame) -> str | None:
    """The first check that the tables fail: unique keys, then county totals before the base year."""
    for name, (period, _) in CONTENTS.items():
        if not tables[name].groupBy("geoid", period).count().where("count > 1").isEmpty():
            return f"{name} repeats a zone and {period}"
    off = conservation_audit(tables["estimates"], housing, controls).where((F.col("year") < BASE_YEAR) & ~F.col("balanced"))
    first = off.select("fips", "year").first()
    return first and f"estimates of county {first.fips} don't add up to its counted totals of {first.year}"


def manifest(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, missing values and total per table, state and period."""
    return union_extracts([
        tables[name].groupBy(parent_key("fips", 2).alias("state_fp"), F.col(period).alias("period")).agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(value).isNull(), 1)).alias("missing"),
            F.sum(value).cast("double").alias("total"))
        .select(F.lit(name).alias("dataset"), "state_fp", "period", "rows", "missing", "total")
        for name, (period, value) in CONTENTS.items()])
