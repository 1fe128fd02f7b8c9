"""County list and counted county totals (the controls of the back-cast)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import collapse_spaces, zero_pad
from tidewater.operators.reshape import select_range
from tidewater.schemas import CENSUS_YEARS

MAX_STATE_CODE = 56  # state codes above this are territories, outside the estimates


def filter_states(df: DataFrame, col: str = "state_fp", max_code: int = MAX_STATE_CODE) -> DataFrame:
    """Drop territories: keep rows whose numeric state code is at most ``max_code``."""
    return df.where(F.col(col).try_cast("int") <= max_code)


def fill_missing(df: DataFrame, value: int = 0, cols: list[str] | None = None) -> DataFrame:
    """Read missing counts as ``value`` (the published method treats them as zero)."""
    return df.na.fill(value, subset=cols) if cols else df.na.fill(value)


def load_county_codes(codes: DataFrame) -> DataFrame:
    """Clean county list: padded codes, collapsed names, territories and repeats dropped.

    One row per ``fips``; when one fips still carries differing rows, the row smallest by
    (cleaned name, state, class code), nulls last, is kept.
    """
    df = filter_states(codes).select(
        "state",
        zero_pad("state_fp", 2).alias("state_fp"),
        zero_pad("county_fp", 3).alias("county_fp"),
        collapse_spaces("county_name").alias("county_name"),
        "class_fp",
    ).withColumn("fips", F.concat("state_fp", "county_fp"))
    w = Window.partitionBy("fips").orderBy(
        F.col("county_name").asc_nulls_last(), F.col("state").asc_nulls_last(),
        F.col("class_fp").asc_nulls_last())
    return (df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
              .select("fips", "state", "state_fp", "county_fp", "county_name", "class_fp"))


def county_keys(codes: DataFrame) -> DataFrame:
    """Distinct fips of the listed, non-territory counties (no name cleaning)."""
    return (filter_states(codes)
            .select(F.concat(zero_pad("state_fp", 2), zero_pad("county_fp", 3)).alias("fips"))
            .distinct())


def _history_rows(history: DataFrame) -> DataFrame:
    """Distinct county-total rows with the number of differing rows of their fips."""
    d = history.distinct()
    return d.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("fips")))


def control_conflicts(history: DataFrame) -> DataFrame:
    """Counties whose total rows differ: they get no controls at all."""
    return (_history_rows(history).where("_rows > 1").groupBy("fips")
            .agg(F.count(F.lit(1)).alias("rows")))


def quarantine_control_rows(history: DataFrame) -> DataFrame:
    """The differing rows of counties that get no controls, for someone to settle."""
    return select_range(_history_rows(history).where("_rows > 1"), ["fips"], f"h{CENSUS_YEARS[0]}", f"p{CENSUS_YEARS[-1]}")


def load_county_controls(history: DataFrame) -> DataFrame:
    """Long controls per county and census year; a missing count reads as 0."""
    counts = [f"{k}{y}" for y in CENSUS_YEARS for k in ("h", "p")]
    ok = fill_missing(_history_rows(history).where("_rows = 1"), 0, counts)
    pairs = ", ".join(
        f"struct({y} as year, h{y} as housing, p{y} as population)" for y in CENSUS_YEARS)
    return ok.select("fips", F.expr(f"inline(array({pairs}))"))


def county_history_check(history: DataFrame, counties: DataFrame) -> DataFrame:
    """One row per problem of the county totals: missing, conflict, unlisted, no_housing."""
    rows = _history_rows(history)
    cols = [f"{k}{y}" for y in CENSUS_YEARS for k in ("h", "p")]
    checks = ", ".join(f"struct({y} as year, '{c}' as column, {c} is null as bad)"
                       for c, y in ((c, int(c[1:])) for c in cols))
    missing = (rows.select("fips", F.expr(f"inline(array({checks}))")).where("bad")
               .select("fips", "year", F.lit("missing").alias("problem"), "column").distinct())
    conflict = (rows.where("_rows > 1").select("fips").distinct()
                .select("fips", F.lit(None).cast("int").alias("year"),
                        F.lit("conflict").alias("problem"), F.lit(None).cast("string").alias("column")))
    listed = counties.select("fips")
    unlisted = (rows.select("fips").distinct().join(listed, "fips", "left_anti")
                .select("fips", F.lit(None).cast("int").alias("year"),
                        F.lit("unlisted").alias("problem"), F.lit(None).cast("string").alias("column")))
    hp = ", ".join(f"struct({y} as year, h{y} as h, p{y} as p)" for y in CENSUS_YEARS)
    no_housing = (rows.where("_rows = 1").select("fips", F.expr(f"inline(array({hp}))"))
                  .where("(h is null or h = 0) and p > 0")
                  .select("fips", "year", F.lit("no_housing").alias("problem"),
                          F.lit(None).cast("string").alias("column")))
    return missing.unionByName(conflict).unionByName(unlisted).unionByName(no_housing)
