"""Reports on the back-cast: projection, validation, audits, growth and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import parent_key, safe_div
from tidewater.operators.ranking import exact_quantiles, top_k
from tidewater.operators.reshape import to_long
from tidewater.schemas import BASE_YEAR, CENSUS_YEARS


def zone_trends(population: DataFrame) -> DataFrame:
    """Least-squares line a + b*year per zone over its non-null points (null with < 2)."""
    pts = population.where(F.col("population").isNotNull())
    t = pts.groupBy("geoid").agg(
        F.countDistinct("year").alias("_k"),
        F.regr_intercept("population", "year").alias("a"),
        F.regr_slope("population", "year").alias("b"))
    return t.select("geoid", F.when(F.col("_k") >= 2, F.col("a")).alias("a"),
                    F.when(F.col("_k") >= 2, F.col("b")).alias("b"))


def project_population(population: DataFrame, projections: DataFrame) -> DataFrame:
    """Zone population per projection series and year, along each zone's own trend
    (floored at zero) and scaled so the county's zones sum to the projected total."""
    zones = population.select("geoid", "fips").distinct()
    tr = zones.join(zone_trends(population), "geoid", "left")
    proj = projections.dropDuplicates(["fips", "series", "year"]).select(
        "fips", "series", "year", F.col("population").alias("_q"))
    j = tr.join(proj, "fips")
    trend = F.greatest(F.lit(0.0), F.col("a") + F.col("b") * F.col("year"))
    j = j.withColumn("_t", F.when(F.col("b").isNotNull(), trend))
    sums = j.groupBy("fips", "series", "year").agg(F.sum("_t").alias("_s"))
    j = j.join(sums, ["fips", "series", "year"], "left")
    return j.select("geoid", "fips", "series", "year",
                    safe_div(F.col("_t") * F.col("_q"), F.col("_s")).alias("population"))


def validate_estimates(population: DataFrame, zone_counts: DataFrame,
                       value: str = "population") -> DataFrame:
    """Error of the back-cast against zones counted in earlier censuses, per county-year.

    ``value`` names the column compared in both tables (``population``, or ``housing``
    to check allocated housing)."""
    obs = (zone_counts.dropDuplicates(["geoid", "year"]).where(F.col(value).isNotNull())
           .select("geoid", "year", F.col(value).cast("double").alias("observed")))
    est = population.where(F.col(value).isNotNull()).select(
        "geoid", "fips", "year", F.col(value).alias("estimate"))
    pairs = est.join(obs, ["geoid", "year"])
    err = F.col("estimate") - F.col("observed")
    ape = F.when(F.col("observed") > 0, F.abs(err) / F.col("observed") * 100)
    pairs = pairs.select("fips", "year", err.alias("err"), ape.alias("ape"))
    g = pairs.groupBy("fips", "year").agg(
        F.count(F.lit(1)).alias("zones"), F.avg("err").alias("mean_error"),
        F.avg("ape").alias("mape"))
    med = exact_quantiles(pairs, ["fips", "year"], "ape", [0.5], ["median_ape"])
    return g.join(med.select("fips", "year", "median_ape"), ["fips", "year"], "left").select(
        "fips", "year", "zones", "mean_error", "mape", "median_ape")


def conservation_audit(population: DataFrame, housing: DataFrame, controls: DataFrame,
                       tol: float = 1e-6) -> DataFrame:
    """Per county and year: do back-cast housing and population add up to the controls?"""
    years = F.explode(F.array(*[F.lit(y) for y in CENSUS_YEARS])).alias("year")
    counties = population.select("fips").distinct().select("fips", years)
    ps = population.groupBy("fips", "year").agg(F.sum("population").alias("population_sum"))
    hs = housing.groupBy("fips", "year").agg(F.sum("housing").alias("housing_sum"))
    c = controls.select("fips", "year", F.col("housing").alias("counted_housing"),
                        F.col("population").alias("counted_population"))
    j = (counties.join(c, ["fips", "year"], "left").join(hs, ["fips", "year"], "left")
         .join(ps, ["fips", "year"], "left"))

    def ok(s: str, ctl: str):
        return F.abs(F.col(s) - F.col(ctl)) <= F.lit(tol) * F.greatest(F.lit(1.0), F.col(ctl).cast("double"))

    balanced = F.when(ok("housing_sum", "counted_housing") & ok("population_sum", "counted_population"),
                      True)
    known = (F.col("housing_sum").isNotNull() & F.col("population_sum").isNotNull()
             & F.col("counted_housing").isNotNull() & F.col("counted_population").isNotNull())
    return j.select("fips", "year", "counted_housing", "housing_sum", "counted_population",
                    "population_sum",
                    F.when(known, F.coalesce(balanced, F.lit(False))).alias("balanced"))


def county_coverage(counties: DataFrame, history: DataFrame, controls: DataFrame,
                    decennial_raw: DataFrame, survey_raw: DataFrame,
                    census_zones: DataFrame, vintages: DataFrame) -> DataFrame:
    """Which inputs exist for every county seen anywhere (raw rows included)."""
    fips = (counties.select("fips")
            .unionByName(history.select("fips"))
            .unionByName(decennial_raw.select(parent_key("geoid").alias("fips")))
            .unionByName(survey_raw.select(parent_key("geoid").alias("fips")))
            .where(F.col("fips").isNotNull()).distinct())
    listed = counties.select("fips", F.lit(True).alias("_l")).distinct()
    ctl = controls.select("fips", F.lit(True).alias("_c")).distinct()
    cz = census_zones.groupBy("fips").agg(F.countDistinct("geoid").alias("_cz"))
    sz = vintages.groupBy("fips").agg(F.countDistinct("geoid").alias("_sz"))
    j = (fips.join(listed, "fips", "left").join(ctl, "fips", "left")
         .join(cz, "fips", "left").join(sz, "fips", "left"))
    return j.select("fips", F.coalesce("_l", F.lit(False)).alias("listed"),
                    F.coalesce("_c", F.lit(False)).alias("has_controls"),
                    F.coalesce("_cz", F.lit(0)).cast("long").alias("census_zones"),
                    F.coalesce("_sz", F.lit(0)).cast("long").alias("survey_zones"))


def sensitivity(both: DataFrame) -> DataFrame:
    """Point versus upper back-cast per zone and year 1940-2000."""
    d = both.where(F.col("year") != BASE_YEAR)
    diff = F.col("population_upper") - F.col("population")
    return d.select("geoid", "fips", "year", F.col("population").alias("point"),
                    F.col("population_upper").alias("upper"), diff.alias("diff"),
                    safe_div(diff, "population").alias("rel_diff"))


def growth_rates(population: DataFrame) -> DataFrame:
    """Decade-on-decade growth per zone (windows over one zone: eight rows)."""
    w = Window.partitionBy("geoid").orderBy("year")
    d = population.select("geoid", "fips", "year", "population",
                          F.lag("year").over(w).alias("_py"),
                          F.lag("population").over(w).alias("_pp"))
    d = d.where(F.col("year") > CENSUS_YEARS[0])
    prev = F.when(F.col("_py") == F.col("year") - 10, F.col("_pp"))
    return d.select("geoid", "fips", "year", prev.alias("previous"),
                    F.col("population").alias("current"),
                    (safe_div("population", prev) - F.lit(1.0)).alias("growth"))


def fastest_growing(population: DataFrame, k: int = 10) -> DataFrame:
    """The k zones of each county with the largest 2010 / 1940 ratio (ties by geoid)."""
    first, last = CENSUS_YEARS[0], CENSUS_YEARS[-1]
    g = population.groupBy("geoid", "fips").agg(
        F.max(F.when(F.col("year") == first, F.col("population"))).alias("p1940"),
        F.max(F.when(F.col("year") == last, F.col("population"))).alias("p2010"))
    cand = g.where((F.col("p1940") > 0) & F.col("p2010").isNotNull()).withColumn(
        "ratio", F.col("p2010") / F.col("p1940"))
    ranked = top_k(cand, ["fips"], [F.col("ratio").desc(), F.col("geoid").asc()], k)
    return ranked.select("fips", F.col("rank").cast("int").alias("rank"), "geoid", "p1940",
                         "p2010", "ratio")


def population_rollup(population: DataFrame) -> DataFrame:
    """Totals per year at four levels: all, state, county, zone."""
    d = population.select("year", parent_key("fips", 2).alias("state_fp"), "fips", "geoid",
                          "population")
    aggs = [F.sum("population").alias("population"), F.count(F.lit(1)).alias("zones"),
            F.count(F.when(F.col("population").isNull(), F.lit(1))).alias("missing")]
    null_s = F.lit(None).cast("string")
    out = None
    for level, key in (("all", None), ("state", "state_fp"), ("county", "fips"), ("zone", "geoid")):
        g = d.groupBy("year", *([key] if key else [])).agg(*aggs)
        g = g.select(F.lit(level).alias("level"), "year",
                     *[(F.col(c) if c == key else null_s).alias(c) for c in ("state_fp", "fips", "geoid")],
                     "population", "zones", "missing")
        out = g if out is None else out.unionByName(g)
    return out


def zone_series(population: DataFrame, housing: DataFrame, projected: DataFrame) -> DataFrame:
    """Back-cast and projected populations of every zone in one table, told apart by ``kind``;
    housing and household size go with the census years."""
    built = housing.select("geoid", "year", "housing")
    history = (population.join(built, ["geoid", "year"], "left")
               .select("geoid", "fips", F.lit("history").alias("kind"), F.lit(None).cast("string").alias("series"), "year",
                       "population", "housing", safe_div("population", "housing").alias("pphu")))
    none = F.lit(None).cast("double")
    return history.unionByName(projected.select(
        "geoid", "fips", F.lit("projection").alias("kind"), "series", "year", "population",
        none.alias("housing"), none.alias("pphu")))


def compare_methods(population: DataFrame, housing: DataFrame, census: DataFrame, controls: DataFrame,
                    zone_counts: DataFrame) -> DataFrame:
    """Error of three methods against zones counted in earlier censuses, per year.

    * ``double_rake``: the back-cast.
    * ``housing_only``: allocated housing at the county's household size.
    * ``constant_share``: the zone's share of its county stays that of the base year.

    Only counted zones for which all three have an estimate are judged, so all see the same ones.
    ``misplaced`` is the sum of absolute errors over the people counted.
    """
    counted = (zone_counts.dropDuplicates(["geoid", "year"]).where(F.col("population").isNotNull())
               .select("geoid", "year", F.col("population").cast("double").alias("counted")))
    county = controls.select("fips", "year", F.col("population").alias("people"), safe_div("population", "housing").alias("size"))
    shares = census.join(census.groupBy("fips").agg(F.sum("population").alias("all")), "fips").select(
        "geoid", safe_div("population", "all").alias("share"))
    estimates = {"double_rake": F.col("population"), "housing_only": F.col("housing") * F.col("size"),
                 "constant_share": F.col("share") * F.col("people")}
    rows = (counted.join(population.select("geoid", "fips", "year", "population"), ["geoid", "year"])
            .join(housing.select("geoid", "year", "housing"), ["geoid", "year"])
            .join(shares, "geoid").join(county, ["fips", "year"])
            .select("year", "counted", *(estimate.alias(name) for name, estimate in estimates.items()))
            .dropna(subset=list(estimates)))
    error = F.abs(F.col("estimate") - F.col("counted"))
    return (to_long(rows, ["year", "counted"], list(estimates), "method", "estimate").groupBy("year", "method")
            .agg(F.count(F.lit(1)).alias("zones"), F.avg(error).alias("mean_abs_error"),
                 safe_div(F.sum(error), F.sum("counted")).alias("misplaced")))


def county_spread(sensitivity: DataFrame) -> DataFrame:
    """How far the upper back-cast moves the zones of each county, per year: the distribution of
    upper over point, and the share of people whom both place in the same zone."""
    from tidewater.operators.aggregate import summarize_columns
    keys = ["fips", "year"]
    both = F.col("point").isNotNull() & F.col("upper").isNotNull()
    pairs = sensitivity.select(*keys, F.when(both, F.col("point")).alias("point"), F.when(both, F.col("upper")).alias("upper"))
    ratios = summarize_columns(pairs.withColumn("ratio", safe_div("upper", "point")), keys, "ratio")
    totals = pairs.groupBy(*keys).agg(
        F.count("point").alias("zones"),
        safe_div(F.sum(F.when(F.col("point").isNotNull(), F.least("point", "upper"))), F.sum("point")).alias("same_zone_share"))
    return totals.join(ratios, keys, "left").select(
        *keys, "zones", *(F.col(name).alias(f"ratio_{name}") for name in ("min", "q1", "median", "q3", "max")), "same_zone_share")


def summarize_estimates(population: DataFrame) -> DataFrame:
    """n, min, quartiles, mean and max of non-null zone values per census year."""
    from tidewater.operators.aggregate import summarize_columns
    return summarize_columns(population, ["year"], "population")


def approx_county_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                            names: list[str]) -> DataFrame:
    """Approximate quantiles (rank error at most 1/10000 of n) per group, non-null only."""
    from tidewater.operators.aggregate import approx_quantiles
    return approx_quantiles(df, keys, value, probs, names)


def delivery_audit(survey_raw: DataFrame, decennial_raw: DataFrame) -> DataFrame:
    """Per source and county: rows, repeats, first and last landing, re-deliveries and
    revisions (values at the latest delivery differ from the earliest, null-safe)."""

    def one(raw: DataFrame, source: str, keys: list[str], values: list[str]) -> DataFrame:
        cols = keys + values + ["fetched_at"]
        per_county = raw.groupBy(parent_key("geoid").alias("fips")).agg(
            F.count(F.lit(1)).alias("rows"), F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"))
        distinct = raw.select(*[c for c in raw.columns]).distinct().groupBy(
            parent_key("geoid").alias("fips")).agg(F.count(F.lit(1)).alias("_d"))
        d = raw.select(*cols).distinct()
        vals = F.struct(*values)
        per_key = d.groupBy(*keys).agg(
            F.countDistinct("fetched_at").alias("_f"),
            F.min("fetched_at").alias("_t0"), F.max("fetched_at").alias("_t1"),
            F.collect_set(F.struct("fetched_at", vals.alias("v"))).alias("_rows"))
        first_vals = F.transform(F.filter("_rows", lambda r: r["fetched_at"] == F.col("_t0")), lambda r: r["v"])
        last_vals = F.transform(F.filter("_rows", lambda r: r["fetched_at"] == F.col("_t1")), lambda r: r["v"])
        revised = ~F.array_sort(first_vals).eqNullSafe(F.array_sort(last_vals))
        k = per_key.groupBy(parent_key("geoid").alias("fips")).agg(
            F.count(F.when(F.col("_f") >= 2, F.lit(1))).alias("redelivered"),
            F.count(F.when((F.col("_f") >= 2) & revised, F.lit(1))).alias("revised"))
        j = per_county.join(distinct, "fips").join(k, "fips", "left")
        return j.select(F.lit(source).alias("source"), "fips", "rows",
                        (F.col("rows") - F.col("_d")).alias("repeats"), "first_fetch", "last_fetch",
                        F.coalesce("redelivered", F.lit(0)).cast("long").alias("redelivered"),
                        F.coalesce("revised", F.lit(0)).cast("long").alias("revised"))

    return one(survey_raw, "survey", ["geoid", "variable", "survey_year"], ["estimate", "moe"]) \
        .unionByName(one(decennial_raw, "census", ["geoid", "variable"], ["value"]))
