"""What keeps zones without an estimate, what can be recovered, and what revisions changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.reshape import union_extracts
from tidewater.plans.backcast import Backcast, county_pphu
from tidewater.plans.survey import SURVEY_VARIABLES, TOTAL, VINTAGE_OF_YEAR, survey_release
from tidewater.schemas import BASE_YEAR, CENSUS_YEARS


def explain_missing(backcast: Backcast, population: DataFrame) -> DataFrame:
    """The first thing that is missing for every zone and year without a population.

    Reasons follow the steps of the back-cast: the census count itself in the base year; before
    it the county's controls, the zone's survey rows, a full stock of the zone and of its county
    (``gap_zones`` counts the zones without one), any stock, and the household sizes of the
    county and the zone. If all are there, the county's seeds add up to nothing.
    """
    per_year = F.inline(F.array(*(F.struct(F.lit(y).alias("year"), F.col(f"c{y}").alias("stock")) for y in CENSUS_YEARS)))
    stock = backcast.stock.select("geoid", "fips", per_year)
    county = stock.groupBy("fips", "year").agg(
        F.count(F.when(F.col("stock").isNull(), F.lit(1))).alias("gaps"), F.sum("stock").alias("total"))
    sizes = county_pphu(backcast.controls)
    base = sizes.where(F.col("year") == BASE_YEAR).select("fips", F.col("pphu").alias("base_size"), F.lit(True).alias("controlled"))
    zones = backcast.census.select("geoid", F.col("pphu").alias("zone_size"))
    rows = (population.where(F.col("population").isNull()).select("geoid", "fips", "year")
            .join(stock.select("geoid", "year", "stock", F.lit(True).alias("surveyed")), ["geoid", "year"], "left")
            .join(county, ["fips", "year"], "left").join(sizes, ["fips", "year"], "left")
            .join(base, "fips", "left").join(zones, "geoid", "left"))
    reason = (F.when(F.col("year") == BASE_YEAR, "no_census").when(F.col("controlled").isNull(), "no_controls")
              .when(F.col("surveyed").isNull(), "no_survey").when(F.col("stock").isNull(), "zone_gap")
              .when(F.col("gaps") > 0, "county_gap").when(F.col("total") == 0, "no_stock")
              .when(F.col("pphu").isNull(), "no_county_size")
              .when(F.col("base_size").isNull() | (F.col("base_size") == 0), "no_base_size")
              .when(F.col("zone_size").isNull(), "no_zone_size").otherwise("zero_seed"))
    return rows.withColumn("reason", reason).select(
        "geoid", "fips", "year", "reason", F.when(F.col("reason").isin("zone_gap", "county_gap"), F.col("gaps")).alias("gap_zones"))


def survey_gaps(current: DataFrame, year: int = 2012) -> DataFrame:
    """Every missing estimate of a surveyed zone, with its value where the zone's total settles it.

    The total is the sum of all vintages, so a single missing value follows from the others,
    unless it would be negative. ``open_gaps`` counts the values that stay missing in the county
    among those that the back-cast needs.
    """
    wide = survey_release(current, year).groupBy("geoid", "fips").agg(
        *(F.max(F.when(F.col("variable") == v, F.col("estimate"))).alias(v) for v in SURVEY_VARIABLES))
    missing = sum(F.col(v).isNull().cast("int") for v in SURVEY_VARIABLES)
    parts = sum(F.coalesce(v, F.lit(0)) for v in SURVEY_VARIABLES if v != TOTAL)
    value = F.when(F.col(TOTAL).isNull(), parts).otherwise(F.col(TOTAL) - parts)
    found = (wide.withColumn("value", F.when((missing == 1) & (value >= 0), value))
             .select("geoid", "fips", "value", F.explode(F.array_compact(F.array(
                 *(F.when(F.col(v).isNull(), F.lit(v)) for v in SURVEY_VARIABLES)))).alias("variable")))
    needed = F.col("variable").isin(*VINTAGE_OF_YEAR.values())
    still_open = found.groupBy("fips").agg(F.count(F.when(needed & F.col("value").isNull(), F.lit(1))).alias("open_gaps"))
    return found.join(still_open, "fips").select("geoid", "fips", "variable", F.col("value").alias("estimate"), "open_gaps")


def complete_survey(current: DataFrame, gaps: DataFrame, year: int = 2012) -> DataFrame:
    """The survey table with the recovered values; reported ones and all margins stay as they are."""
    recovered = gaps.where(F.col("estimate").isNotNull()).select(
        "geoid", "variable", F.lit(year).alias("survey_year"), F.col("fips").alias("its_fips"), F.col("estimate").alias("recovered"))
    return (current.join(recovered, ["geoid", "variable", "survey_year"], "full")
            .withColumns({"fips": F.coalesce("fips", "its_fips"), "estimate": F.coalesce("estimate", "recovered")})
            .select(*current.columns))


def revision_impact(before: DataFrame, between: DataFrame, after: DataFrame) -> DataFrame:
    """How many people revised extracts moved to other zones, per county and year before the base
    year: in all, by the survey (``between`` holds its revisions alone), and by the census."""
    runs = {"before": before, "between": between, "after": after}
    rows = union_extracts([table.where(F.col("year") < BASE_YEAR).select(
        "geoid", "fips", "year", *(F.when(F.lit(n == name), F.col("population")).alias(n) for n in runs),
        F.lit(name != "between").alias("listed")) for name, table in runs.items()])
    zones = rows.groupBy("geoid", "fips", "year").agg(
        F.max("before").alias("before"), F.max("between").alias("between"), F.max("after").alias("after"), F.bool_or("listed").alias("listed"))
    known = F.col("before").isNotNull() & F.col("between").isNotNull() & F.col("after").isNotNull()
    moved = lambda a, b: F.floor(F.sum(F.when(known, F.abs(F.col(a) - F.col(b)))) / 2 + 0.5).cast("long")
    count = lambda condition: F.count(F.when(condition, F.lit(1)))
    return (zones.groupBy("fips", "year").agg(
        count(known).alias("zones"), count(F.col("before").isNull() & F.col("after").isNotNull()).alias("gained"),
        count(F.col("before").isNotNull() & F.col("after").isNull()).alias("lost"), moved("after", "before").alias("moved"),
        moved("between", "before").alias("by_survey"), moved("after", "between").alias("by_census"), F.bool_or("listed").alias("listed"))
        .where("listed").drop("listed"))
