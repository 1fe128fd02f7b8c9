"""Year-built survey extracts: ingest, quarantine, vintages and survey reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import is_zone_key, parent_key, safe_div
from tidewater.operators.latest import agreed, flag_latest, latest_winners
from tidewater.schemas import CENSUS_YEARS
from tidewater.sources.readers import scan_survey

TABLE = "B25034"
TOTAL = f"{TABLE}_001"
SURVEY_VARIABLES = [f"{TABLE}_{i:03d}" for i in range(1, 11)]

# Year-built bins: the census year that first counts a vintage, and its variable.
# 1940 counts units built 1939 or earlier (_010), 1950 the 1940s (_009), ... 2010 the 2000s (_003).
VINTAGE_OF_YEAR = {
    1940: "B25034_010", 1950: "B25034_009", 1960: "B25034_008", 1970: "B25034_007",
    1980: "B25034_006", 1990: "B25034_005", 2000: "B25034_004", 2010: "B25034_003",
}
# Last year of each bin, as used in the published wide form (a1939 ... a2019).
BUILT_OF_VARIABLE = {
    "B25034_010": 1939, "B25034_009": 1949, "B25034_008": 1959, "B25034_007": 1969,
    "B25034_006": 1979, "B25034_005": 1989, "B25034_004": 1999, "B25034_003": 2009,
    "B25034_002": 2019,
}

RAW_COLUMNS = ["geoid", "name", "variable", "estimate", "moe", "survey_year", "fetched_at"]
SURVEY_KEYS = ["geoid", "variable", "survey_year"]


def recode_vintage(col: str = "variable", default: int = 2019) -> Column:
    """Map a year-built variable to the last year of its bin; unknown codes get ``default``."""
    expr = None
    for var, built in BUILT_OF_VARIABLE.items():
        expr = (F.when(F.col(col) == var, built) if expr is None
                else expr.when(F.col(col) == var, built))
    return expr.otherwise(default)


def _checked(raw: DataFrame, counties: DataFrame) -> DataFrame:
    keys = counties.select(F.col("fips").alias("_cfips"), F.lit(True).alias("_known"))
    return (raw.withColumn("_ok_key", is_zone_key("geoid"))
               .join(keys, parent_key("geoid") == F.col("_cfips"), "left")
               .withColumn("_ok_var", F.coalesce(F.col("variable").isin(SURVEY_VARIABLES),
                                                 F.lit(False))))


def newest_survey(raw: DataFrame, counties: DataFrame) -> DataFrame:
    """The newest delivery of each (geoid, variable, survey_year); ``_conflict`` marks disagreeing
    rows. Sentinel (negative) estimates and margins become null."""
    valid = scan_survey(raw.where(is_zone_key("geoid")), counties, None, SURVEY_VARIABLES)
    win = latest_winners(valid, SURVEY_KEYS, ["estimate", "moe"], cluster=["geoid"])
    return win.select(
        "geoid", parent_key("geoid").alias("fips"), "variable", "survey_year",
        F.when(F.col("estimate") >= 0, F.col("estimate")).alias("estimate"),
        F.when(F.col("moe") >= 0, F.col("moe")).alias("moe"),
        "fetched_at", "_conflict")


def ingest_survey(raw: DataFrame, counties: DataFrame) -> DataFrame:
    """Current survey table: one row per (geoid, variable, survey_year), newest delivery;
    disagreeing winners are left out."""
    return agreed(newest_survey(raw, counties))


def quarantine_survey(raw: DataFrame, counties: DataFrame) -> DataFrame:
    """Every distinct landed survey row failing a check, with its first failing reason."""
    d = _checked(raw.select(*RAW_COLUMNS).distinct(), counties)
    good = F.col("_ok_key") & F.col("_known").isNotNull() & F.col("_ok_var")
    flagged = flag_latest(d.where(good), ["geoid", "variable", "survey_year"],
                          ["estimate", "moe"], cluster=["geoid"])
    flagged = flagged.withColumn(
        "reason", F.when(F.col("_conflict"), "conflict")
                   .when((F.col("estimate") < 0) | (F.col("moe") < 0), "sentinel"))
    rejected = d.where(~good).withColumn(
        "reason", F.when(~F.col("_ok_key"), "bad_geoid")
                   .when(F.col("_known").isNull(), "unknown_county")
                   .otherwise("unknown_variable"))
    return (rejected.select(*RAW_COLUMNS, "reason")
            .unionByName(flagged.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")))


def survey_release(current: DataFrame, year: int = 2012) -> DataFrame:
    return current.where(F.col("survey_year") == year)


def survey_zone_wide(current: DataFrame, year: int = 2012) -> DataFrame:
    """One row per surveyed zone: estimate ``e<year>`` and margin ``m<year>`` per census year."""
    rel = survey_release(current, year)
    aggs = []
    for y, var in VINTAGE_OF_YEAR.items():
        hit = F.col("variable") == var
        aggs += [F.max(F.when(hit, F.col("estimate"))).alias(f"e{y}"),
                 F.max(F.when(hit, F.col("moe"))).alias(f"m{y}")]
    return rel.groupBy("geoid").agg(*aggs).withColumn("fips", parent_key("geoid"))


def upper_bound(df: DataFrame, estimate: str = "estimate", moe: str = "moe",
                out: str = "upper") -> DataFrame:
    """Add ``upper`` = estimate + margin of error (null when either is null)."""
    return df.withColumn(out, F.col(estimate) + F.col(moe))


def survey_vintages(current: DataFrame, year: int = 2012) -> DataFrame:
    """One row per surveyed zone and census year with the stock of the vintage first
    counted that year, its margin, and ``upper`` = estimate + margin."""
    wide = survey_zone_wide(current, year)
    items = ", ".join(f"struct({y} as year, e{y} as estimate, m{y} as moe)" for y in CENSUS_YEARS)
    return upper_bound(wide.select("geoid", "fips", F.expr(f"inline(array({items}))")))


def survey_wide_table(current: DataFrame, year: int = 2012) -> DataFrame:
    """The survey in its published wide form: a column per vintage (a1939 ... a2019), total_a.

    Fails when one zone would fill a cell twice instead of choosing a value.
    """
    rel = survey_release(current, year)
    cols = {f"a{b}": v for v, b in sorted(BUILT_OF_VARIABLE.items(), key=lambda kv: kv[1])}
    cols["total_a"] = TOTAL
    from tidewater.operators.reshape import to_wide
    wide = to_wide(rel.select("geoid", "variable", "estimate"), ["geoid"], "variable",
                   "estimate", list(cols.values()))
    return wide.select("geoid", parent_key("geoid").alias("fips"),
                       *[F.col(v).alias(a) for a, v in cols.items()])


def survey_reliability(current: DataFrame, year: int = 2012) -> DataFrame:
    """Per zone: total, its margin, coefficient of variation and unusable vintages (0-9)."""
    rel = survey_release(current, year)
    vintage = F.col("variable").isin([v for v in BUILT_OF_VARIABLE])
    g = rel.groupBy("geoid").agg(
        F.max(F.when(F.col("variable") == TOTAL, F.col("estimate"))).alias("total"),
        F.max(F.when(F.col("variable") == TOTAL, F.col("moe"))).alias("total_moe"),
        F.count(F.when(vintage & F.col("estimate").isNotNull(), F.lit(1))).alias("_usable"),
    )
    return g.select(
        "geoid", parent_key("geoid").alias("fips"), "total", "total_moe",
        safe_div(F.col("total_moe") / F.lit(1.645), "total").alias("cv"),
        (F.lit(len(BUILT_OF_VARIABLE)) - F.col("_usable")).cast("int").alias("missing_vintages"))


def vintage_profile(current: DataFrame, year: int = 2012) -> DataFrame:
    """Share of each county's surveyed units by decade built (bins _002 to _010)."""
    rel = survey_release(current, year).where(F.col("variable").isin(list(BUILT_OF_VARIABLE)))
    units = (rel.withColumn("built", recode_vintage())
                .groupBy("fips", "built").agg(F.sum("estimate").alias("units")))
    county = units.groupBy("fips").agg(F.sum("units").alias("_all"))
    return (units.join(county, "fips")
                 .select("fips", F.col("built").cast("int").alias("built"),
                         "units", safe_div("units", "_all").alias("share")))


def survey_release_diff(current: DataFrame, old: int = 2011, new: int = 2012) -> DataFrame:
    """Estimate change between two releases for every (geoid, variable) in both."""
    a = current.where(F.col("survey_year") == old).select(
        "geoid", "fips", "variable", F.col("estimate").alias(f"estimate_{old}"))
    b = current.where(F.col("survey_year") == new).select(
        "geoid", "variable", F.col("estimate").alias(f"estimate_{new}"))
    j = a.join(b, ["geoid", "variable"])
    change = F.col(f"estimate_{new}") - F.col(f"estimate_{old}")
    return j.select("geoid", "fips", "variable", f"estimate_{old}", f"estimate_{new}",
                    change.alias("change"),
                    safe_div(change, f"estimate_{old}").alias("rel_change"))
