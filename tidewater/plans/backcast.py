"""Back-cast of zone housing and population to 1940-2010 (modified Hammer method).

For zone i of county j and census year v:

* c_iv    cumulative surveyed stock (vintages first counted up to v), null after a null term
* T_jv    sum of c_iv over the county's survey zones, null if any is null
* H_iv    = h_jv / T_jv * c_iv                        (allocate_housing)
* PPHU_jv = p_jv / h_jv                               (county_pphu)
* r_i     = pphu_i / PPHU_j,2010                      (pphu_ratio)
* P^_iv   = H_iv * PPHU_jv * r_i                      (seed_population, first rake)
* P_iv    = P^_iv * p_jv / S_jv, S_jv = sum of non-null P^_iv   (rake_to_controls)

2010 is the counted census value. Undefined arithmetic gives null.

Plan shape: the eight census years are columns of one row per zone, so the survey and
the census are each aggregated once by ``geoid`` and joined on it; the county sums T and
S are ``groupBy("fips")`` aggregates (map-side combined, one row per county) joined back
to the zones, which adaptive execution broadcasts when small and splits when skewed. A
county holding a third of all zones is therefore never one task. Every quantity carries
a point and an ``upper`` (stock plus margin of error) variant side by side, so the
sensitivity run shares every pass. Long tables are produced only at the edge, with
``inline``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import lenient_sum, safe_div, strict_sum
from tidewater.operators.aggregate import attach_controls, attach_county_totals, merge_census
from tidewater.plans.survey import survey_zone_wide
from tidewater.schemas import BASE_YEAR, CENSUS_YEARS
from tidewater.session import cut_lineage

SEED_YEARS = [y for y in CENSUS_YEARS if y != BASE_YEAR]
VARIANTS = {"": "e", "_upper": "u"}   # output suffix -> per-year input column prefix


def _long(df: DataFrame, keys: list[str], fields: dict[str, str], years: list[int]) -> DataFrame:
    """Wide per-year columns to long rows: ``fields`` maps output name -> column template
    with ``{y}`` for the year."""
    items = ", ".join(
        "struct({y} as year, {cols})".format(
            y=y, cols=", ".join(f"{tpl.format(y=y)} as {name}" for name, tpl in fields.items()))
        for y in years)
    return df.select(*keys, F.expr(f"inline(array({items}))"))


# --- per zone: surveyed stock -----------------------------------------------------------

def stock_wide(survey_current: DataFrame, year: int = 2012) -> DataFrame:
    """One row per surveyed zone: e<y>, u<y> (estimate + margin) and cumulative c<y>, cu<y>."""
    w = survey_zone_wide(survey_current, year)
    cols = [F.col("geoid"), F.col("fips")]
    for y in CENSUS_YEARS:
        cols += [F.col(f"e{y}"), F.col(f"m{y}"), (F.col(f"e{y}") + F.col(f"m{y}")).alias(f"u{y}")]
    w = w.select(*cols)
    run_e: Column | None = None
    run_u: Column | None = None
    extra = []
    for y in CENSUS_YEARS:
        run_e = F.col(f"e{y}") if run_e is None else run_e + F.col(f"e{y}")
        run_u = F.col(f"u{y}") if run_u is None else run_u + F.col(f"u{y}")
        extra += [run_e.alias(f"c{y}"), run_u.alias(f"cu{y}")]
    return w.select("*", *extra)


def cumulative_stock(stock: DataFrame) -> DataFrame:
    """Long: geoid, fips, year, stock, stock_upper (a null term voids later years)."""
    return _long(stock, ["geoid", "fips"], {"stock": "c{y}", "stock_upper": "cu{y}"}, CENSUS_YEARS)


# --- per county: totals, controls, factors ---------------------------------------------

def county_totals_wide(stock: DataFrame) -> DataFrame:
    """One row per county with survey zones: strict sums tot<y>, totu<y> and the zone count."""
    aggs = [F.count(F.lit(1)).alias("zones")]
    for y in CENSUS_YEARS:
        aggs += [strict_sum(f"c{y}").alias(f"tot{y}"), strict_sum(f"cu{y}").alias(f"totu{y}")]
    return stock.groupBy("fips").agg(*aggs)


def county_stock_totals(totals: DataFrame) -> DataFrame:
    return _long(totals, ["fips"], {"total": "tot{y}", "total_upper": "totu{y}", "zones": "zones"},
                 CENSUS_YEARS)


def controls_wide(controls: DataFrame) -> DataFrame:
    """Long controls back to one row per county: ch<y>, cp<y> (counted housing, population)."""
    aggs = []
    for y in CENSUS_YEARS:
        hit = F.col("year") == y
        aggs += [F.max(F.when(hit, F.col("housing"))).alias(f"ch{y}"),
                 F.max(F.when(hit, F.col("population"))).alias(f"cp{y}")]
    return controls.groupBy("fips").agg(*aggs)


def county_frame(totals: DataFrame, ctl_wide: DataFrame) -> DataFrame:
    """Per county: factors f<y>, fu<y> = ch/tot, ch/totu and counted pphu k<y> = cp/ch."""
    j = attach_controls(totals, ctl_wide)
    cols = [F.col("fips"), F.col("zones")]
    for y in CENSUS_YEARS:
        cols += [F.col(f"tot{y}"), F.col(f"totu{y}"), F.col(f"ch{y}"), F.col(f"cp{y}"),
                 safe_div(f"ch{y}", f"tot{y}").alias(f"f{y}"),
                 safe_div(f"ch{y}", f"totu{y}").alias(f"fu{y}"),
                 safe_div(f"cp{y}", f"ch{y}").alias(f"k{y}")]
    return j.select(*cols)


def adjustment_factors(cf: DataFrame) -> DataFrame:
    return _long(cf, ["fips"], {"counted": "ch{y}", "factor": "f{y}", "factor_upper": "fu{y}"},
                 CENSUS_YEARS)


def county_pphu(controls: DataFrame) -> DataFrame:
    """Counted persons per housing unit per county and year; null when housing is 0."""
    return controls.select("fips", "year", safe_div("population", "housing").alias("pphu"))


def pphu_ratio(zones: DataFrame, controls: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Zone household size relative to the county's counted base-year persons per unit."""
    base = controls.where(F.col("year") == base_year).select(
        "fips", safe_div("population", "housing").alias("_cp"))
    j = zones.select("geoid", "fips", "pphu").join(base, "fips", "left")
    return j.select("geoid", "fips", safe_div("pphu", "_cp").alias("ratio"))


# --- per zone: housing, seeds, rake -------------------------------------------------------

def allocated(stock: DataFrame, cf: DataFrame) -> DataFrame:
    """Survey zones with housing ah<y> = f<y> * c<y> and ahu<y> (upper variant)."""
    f = cf.select("fips", *[F.col(f"{p}{y}") for y in CENSUS_YEARS for p in ("f", "fu")])
    j = attach_county_totals(stock, f)
    return j.select("geoid", "fips", *[
        c for y in CENSUS_YEARS for c in (
            (F.col(f"f{y}") * F.col(f"c{y}")).alias(f"ah{y}"),
            (F.col(f"fu{y}") * F.col(f"cu{y}")).alias(f"ahu{y}"))])


def allocate_housing(alloc: DataFrame) -> DataFrame:
    return _long(alloc, ["geoid", "fips"], {"housing": "ah{y}", "housing_upper": "ahu{y}"},
                 CENSUS_YEARS)


def seeded(alloc: DataFrame, census: DataFrame, cf: DataFrame, ctl_wide: DataFrame) -> DataFrame:
    """Every zone of the survey or the census with seeds sd<y>, sdu<y> for 1940-2000, the
    counted population cp<y> of its county, the ratio and the census population."""
    z = census.select("geoid", "fips", F.col("population").alias("census_population"), "pphu")
    j = merge_census(alloc, z)
    k = ctl_wide.select("fips", *[safe_div(f"cp{y}", f"ch{y}").alias(f"k{y}") for y in CENSUS_YEARS],
                        *[F.col(f"cp{y}") for y in CENSUS_YEARS])
    j = attach_county_totals(j, k)
    ratio = safe_div("pphu", f"k{BASE_YEAR}")
    cols = [F.col("geoid"), F.col("fips"), F.col("census_population"), ratio.alias("ratio")]
    for y in SEED_YEARS:
        cols += [(F.col(f"ah{y}") * F.col(f"k{y}") * ratio).alias(f"sd{y}"),
                 (F.col(f"ahu{y}") * F.col(f"k{y}") * ratio).alias(f"sdu{y}"),
                 F.col(f"cp{y}")]
    return j.select(*cols)


def seed_population(seeds: DataFrame) -> DataFrame:
    return _long(seeds, ["geoid", "fips"], {"seed": "sd{y}", "seed_upper": "sdu{y}"}, SEED_YEARS)


def raked(seeds: DataFrame) -> DataFrame:
    """Second rake in one pass: rk<y> = sd<y> * cp<y> / ssd<y>, ssd the county's non-null sum."""
    sums = seeds.groupBy("fips").agg(*[
        lenient_sum(f"{p}{y}", 0.0).alias(f"s{p}{y}")
        for y in SEED_YEARS for p in ("sd", "sdu")])
    j = attach_county_totals(seeds, sums)
    cols = [F.col("geoid"), F.col("fips"), F.col("census_population")]
    for y in SEED_YEARS:
        cols += [safe_div(F.col(f"sd{y}") * F.col(f"cp{y}"), f"ssd{y}").alias(f"rk{y}"),
                 safe_div(F.col(f"sdu{y}") * F.col(f"cp{y}"), f"ssdu{y}").alias(f"rku{y}")]
    return j.select(*cols)


def rake_to_controls(rk: DataFrame) -> DataFrame:
    return _long(rk, ["geoid", "fips"], {"raked": "rk{y}", "raked_upper": "rku{y}"}, SEED_YEARS)


class Backcast:
    """The back-cast of one set of inputs, with every intermediate table on demand.

    ``survey`` and ``decennial`` are the current (ingested) tables, ``census`` the census
    zones and ``controls`` the long county controls.
    """

    def __init__(self, survey: DataFrame, census: DataFrame, controls: DataFrame,
                 survey_year: int = 2012, materialize: bool = True):
        stock = stock_wide(survey, survey_year)
        ctl = controls_wide(controls)
        if materialize:
            # one row per zone: cutting lineage here keeps every later plan small and
            # lets a lost executor restart from these tables instead of the raw extracts
            stock, census = cut_lineage(stock), cut_lineage(census)
        self.census = census
        self.controls = controls
        self.stock = stock
        self.ctl_wide = ctl
        self.totals = county_totals_wide(self.stock)
        self.county = county_frame(self.totals, self.ctl_wide)
        self.alloc = allocated(self.stock, self.county)
        self.seeds = seeded(self.alloc, census, self.county, self.ctl_wide)
        self.raked = raked(self.seeds)

    def population(self) -> DataFrame:
        """Long: geoid, fips, year, population, population_upper (2010 = census count)."""
        base = "cast(census_population as double)"
        return _long(self.raked, ["geoid", "fips"],
                     {"population": "rk{y}", "population_upper": "rku{y}"}, SEED_YEARS) \
            .unionByName(self.raked.select(
                "geoid", "fips", F.lit(BASE_YEAR).alias("year"),
                F.expr(base).alias("population"), F.expr(base).alias("population_upper")))


def implied_pphu(population: DataFrame, housing: DataFrame) -> DataFrame:
    """Persons per housing unit each zone implies per year: population / allocated housing."""
    j = housing.select("geoid", "fips", "year", "housing").join(
        population.select("geoid", "year", "population"), ["geoid", "year"], "left")
    return j.select("geoid", "fips", "year", safe_div("population", "housing").alias("pphu"))
