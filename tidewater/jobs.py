"""Named jobs: each takes a Spark session and the folder of landed inputs and returns
its result as a DataFrame. Jobs that publish a table write it with
:mod:`tidewater.sources.writers` (overwrite, so a rerun replaces) when given ``out``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidewater.catalog import Tables
from tidewater.plans import backcast as bc
from tidewater.plans import analysis as an
from tidewater.plans import cells as cl
from tidewater.plans import census, counties, deliveries, housing_ages, landmass, release, repair, survey, uncertainty
from tidewater.plans import elevation as elv
from tidewater.plans import exposure as ex
from tidewater.plans.refresh import DEFAULT_CUTOFF
from tidewater.session import cut_lineage
from tidewater.sources.releases import publish_tables
from tidewater.sources.writers import replace_table


def _publish(df: DataFrame, out: str | None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``out`` (replacing it) and return the table as read back with the
    written schema (partition keys stay text)."""
    if out is None:
        return df
    replace_table(df, out, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(out).select(*df.columns)


# counties -----------------------------------------------------------------------------

def load_county_codes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean county list: padded codes, collapsed names, no territories or repeats."""
    return _publish(Tables(spark, root).counties(), out)


def load_county_controls(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counted county totals as long controls per census year; missing counts read as 0."""
    return _publish(Tables(spark, root).controls(), out)


def control_conflicts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counties left without controls because their total rows differ, with the number of rows."""
    return _publish(counties.control_conflicts(Tables(spark, root).county_history()), out)


def quarantine_control_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Conflicting rows of counted county totals, which leave their county without a back-cast."""
    return _publish(counties.quarantine_control_rows(Tables(spark, root).county_history()), out)


def county_history_check(spark: SparkSession, root: str) -> DataFrame:
    """Problems of the counted county totals: gaps, conflicting rows, unlisted counties, people without housing."""
    t = Tables(spark, root)
    return counties.county_history_check(t.county_history(), t.counties())


# extracts -----------------------------------------------------------------------------

def ingest_decennial_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current census table: newest delivery per zone and variable, disagreeing winners left out.
    With ``out``, the landed rows are merged into the table there: a pair changes only where a
    strictly later delivery landed, so ``root`` may hold new deliveries alone."""
    t = Tables(spark, root)
    if out is None:
        return t.decennial()
    deliveries.merge_into(census.newest_decennial(t.decennial_raw(), t.county_keys()), census.CENSUS_KEYS, ["value"], out)
    return spark.read.schema(t.decennial().schema).parquet(out)


def ingest_survey_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current survey table: newest delivery per zone, variable and release; sentinels as null.
    With ``out``, the landed rows are merged into the table there, as for the census."""
    t = Tables(spark, root)
    if out is None:
        return t.survey()
    deliveries.merge_into(survey.newest_survey(t.survey_raw(), t.county_keys()), survey.SURVEY_KEYS, ["estimate", "moe"], out)
    return spark.read.schema(t.survey().schema).parquet(out)


def merge_extract_deliveries(spark: SparkSession, root: str, survey_out: str, census_out: str) -> DataFrame:
    """Merge the extracts that landed in ``root`` into both stored tables, and list every stored
    key that they added, replaced, confirmed or withdrew."""
    return merge_deliveries_of(Tables(spark, root), survey_out, census_out)


def merge_deliveries_of(t: Tables, survey_out: str, census_out: str) -> DataFrame:
    return deliveries.merge_extracts(survey.newest_survey(t.survey_raw(), t.county_keys()),
                                     census.newest_decennial(t.decennial_raw(), t.county_keys()), survey_out, census_out)


def quarantine_decennial_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed census rows failing a check, with the first failing reason."""
    t = Tables(spark, root)
    return _publish(census.quarantine_decennial(t.decennial_raw(), t.counties()), out)


def quarantine_survey_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed survey rows failing a check, with the first failing reason."""
    t = Tables(spark, root)
    return _publish(survey.quarantine_survey(t.survey_raw(), t.counties()), out)


def census_zones(spark: SparkSession, root: str) -> DataFrame:
    """One 2010 census row per zone with housing, population, group quarters and household size."""
    return Tables(spark, root).census_zones()


def survey_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Surveyed stock per zone of the vintage first counted in each census year, with its margin."""
    return Tables(spark, root).vintages()


def survey_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """The survey in its published wide form, a column per year-built bin."""
    return survey.survey_wide_table(Tables(spark, root).survey())


def survey_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient of variation of each zone's surveyed total and its unusable vintages."""
    return survey.survey_reliability(Tables(spark, root).survey())


def vintage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of each county's surveyed units by decade built."""
    return survey.vintage_profile(Tables(spark, root).survey())


def survey_release_diff(spark: SparkSession, root: str) -> DataFrame:
    """Estimate changes between the 2011 and 2012 survey releases."""
    return survey.survey_release_diff(Tables(spark, root).survey())


def unmatched_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zones found in only one of the census and the survey."""
    t = Tables(spark, root)
    c = t.census_zones().select("geoid", "fips", F.lit(1).alias("_c"))
    s = survey.survey_zone_wide(t.survey()).select("geoid", F.lit(1).alias("_s"),
                                                   F.col("fips").alias("_sf"))
    j = c.join(s, "geoid", "full")
    return j.where(F.col("_c").isNull() | F.col("_s").isNull()).select(
        "geoid", F.coalesce("fips", "_sf").alias("fips"),
        F.when(F.col("_s").isNull(), "census_only").otherwise("survey_only").alias("side"))


def fit_housing_ages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each zone's housing by vintage, fitted to its 2010 count and its county's age profile."""
    t = Tables(spark, root)
    return _publish(housing_ages.fit_housing_ages(t.vintages(), t.census_zones()), out)


# back-cast steps ----------------------------------------------------------------------

def _backcast(t: Tables) -> bc.Backcast:
    return t._once("backcast", lambda: bc.Backcast(t.survey(), t.census_zones(), t.controls()))


def _both(t: Tables) -> DataFrame:
    return t._once("population", lambda: _backcast(t).population())


def _point(t: Tables) -> DataFrame:
    return _both(t).select("geoid", "fips", "year", "population")


def cumulative_stock(spark: SparkSession, root: str) -> DataFrame:
    """Surveyed stock standing at each census year per zone."""
    return bc.cumulative_stock(bc.stock_wide(Tables(spark, root).survey()))


def county_stock_totals(spark: SparkSession, root: str) -> DataFrame:
    """County totals of cumulative surveyed stock; void when any zone is missing a value."""
    return bc.county_stock_totals(bc.county_totals_wide(bc.stock_wide(Tables(spark, root).survey())))


def adjustment_factors(spark: SparkSession, root: str) -> DataFrame:
    """Counted over surveyed housing per county and census year."""
    t = Tables(spark, root)
    stock = bc.stock_wide(t.survey())
    cf = bc.county_frame(bc.county_totals_wide(stock), bc.controls_wide(t.controls()))
    return bc.adjustment_factors(cf)


def _housing(t: Tables) -> DataFrame:
    return bc.allocate_housing(_backcast(t).alloc)


def allocate_housing(spark: SparkSession, root: str) -> DataFrame:
    """Zone housing per census year: the counted county total shared by surveyed stock."""
    return _housing(Tables(spark, root))


def county_pphu(spark: SparkSession, root: str) -> DataFrame:
    """Counted persons per housing unit per county and census year."""
    return bc.county_pphu(Tables(spark, root).controls())


def pphu_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Zone 2010 household size relative to its county's counted persons per unit."""
    t = Tables(spark, root)
    return bc.pphu_ratio(t.census_zones(), t.controls())


def seed_population(spark: SparkSession, root: str) -> DataFrame:
    """First rake: allocated housing x county persons per unit x zone ratio."""
    return bc.seed_population(_backcast(Tables(spark, root)).seeds)


def rake_to_controls(spark: SparkSession, root: str) -> DataFrame:
    """Second rake: seeds scaled so each county's zones sum to its counted population."""
    return bc.rake_to_controls(_backcast(Tables(spark, root)).raked)


def backcast_both(spark: SparkSession, root: str) -> DataFrame:
    """Point and upper back-casts side by side (population, population_upper)."""
    return _both(Tables(spark, root))


def backcast_population(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _publish(_point(Tables(spark, root)), out, ["fips"])


def backcast_upper(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = backcast_both(spark, root).select(
        "geoid", "fips", "year", F.col("population_upper").alias("population"))
    return _publish(df, out, ["fips"])


def backcast_uncertainty(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Zone populations with a 90% range that reflects the survey's margins of error."""
    t = Tables(spark, root)
    return _publish(uncertainty.backcast_uncertainty(_backcast(t), _both(t)), out, ["fips"])


def implied_pphu(spark: SparkSession, root: str) -> DataFrame:
    """Persons per housing unit each zone implies per year after the back-cast."""
    t = Tables(spark, root)
    return bc.implied_pphu(_point(t), _housing(t))


# exposure -----------------------------------------------------------------------------


TILE = 256
FANOUT = 8


def _reach(t: Tables, tile: int = TILE, fanout: int = FANOUT) -> DataFrame:
    return elv.sea_reach(t.grid_cells(), tile, fanout)


def sea_link_level(spark: SparkSession, root: str, tile: int = TILE, fanout: int = FANOUT) -> DataFrame:
    """Lowest water level at which the sea reaches every land cell."""
    return _reach(Tables(spark, root), tile, fanout).select("cell_id", "geoid", "elevation_m", "reach_m")


def _dry(t: Tables, tile: int = TILE) -> DataFrame:
    return ex.dry_area(_reach(t, tile), t.scenarios())


def dry_area(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """Land and dry area per zone and scenario, counting only land the sea reaches."""
    return _dry(Tables(spark, root), tile)


def land_loss(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """Share of each zone's present dry land lost per scenario."""
    return ex.land_loss(_dry(Tables(spark, root), tile))


def cut_off_population(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """People whose land stays dry but is cut off from its mainland, per zone and scenario."""
    t = Tables(spark, root)
    reach = cut_lineage(_reach(t, tile))
    return landmass.cut_off_population(ex.dry_area(reach, t.scenarios()), landmass.cut_off_area(reach, t.scenarios(), tile),
                                       t.census_zones())


def _typology(t: Tables, tide_ft: int = ex.DEFAULT_TIDE_FT, tile: int = TILE) -> DataFrame:
    return ex.zone_typology(ex.land_loss(_dry(t, tile)), t.census_zones(), t.scenarios(), tide_ft)


def inundated_population(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """People on land below the future high-water mark per zone and scenario."""
    return _typology(Tables(spark, root), tile=tile).select("geoid", "slr_ft", "population", "inundated")


def direct_population(spark: SparkSession, root: str, tide_ft: int = ex.DEFAULT_TIDE_FT,
                      tile: int = TILE) -> DataFrame:
    """People on land reached at the scenario plus the highest tide."""
    return _typology(Tables(spark, root), tide_ft, tile).select("geoid", "slr_ft", "direct")


def indirect_population(spark: SparkSession, root: str, tide_ft: int = ex.DEFAULT_TIDE_FT,
                        tile: int = TILE) -> DataFrame:
    """Whole zone population once the zone loses land at the scenario plus the tide."""
    return _typology(Tables(spark, root), tide_ft, tile).select("geoid", "slr_ft", "indirect")


def zone_exposure_typology(spark: SparkSession, root: str, tide_ft: int = ex.DEFAULT_TIDE_FT,
                           out: str | None = None, tile: int = TILE) -> DataFrame:
    """The zone exposure table: inundated, direct and indirect people per scenario."""
    return _publish(_typology(Tables(spark, root), tide_ft, tile), out, ["fips"])


def exposure_bands(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """Exclusive bands of the cumulative exposure classes."""
    return ex.exposure_bands(_typology(Tables(spark, root), tile=tile))


def exposure_summary(spark: SparkSession, root: str, out: str | None = None,
                     tile: int = TILE) -> DataFrame:
    """Exposed population per county, scenario and class (cumulative and band)."""
    return _publish(ex.exposure_summary(_typology(Tables(spark, root), tile=tile)), out)


def stacked_exposure_totals(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """Totals per scenario year and class with stack bounds for the bar chart."""
    return ex.stacked_totals(exposure_summary(spark, root, tile=tile))


def binary_exposure(spark: SparkSession, root: str) -> DataFrame:
    """At-risk area and people per zone under the three single-threshold approaches."""
    t = Tables(spark, root)
    return ex.binary_exposure(ex.land_cells(t.grid_cells()), t.census_zones())


def classify_cells(spark: SparkSession, root: str) -> DataFrame:
    """Typology class of every land cell by its elevation for 0.5 m of rise."""
    return ex.classify_cells(Tables(spark, root).grid_cells())


def flood_probability(spark: SparkSession, root: str, slr_m: float = 0.0) -> DataFrame:
    """Flood probability of every land cell under each approach's curve."""
    t = Tables(spark, root)
    return ex.flood_probability(t.grid_cells(), t.flood_curve(), slr_m)


# back-cast reports --------------------------------------------------------------------



def backcast_wide(both: DataFrame) -> DataFrame:
    """Wide point and upper back-casts: one row per zone and variant, p1940fin ... p2010fin."""
    from tidewater.schemas import CENSUS_YEARS
    at = lambda col, y: F.max(F.when(F.col("year") == y, F.col(col)))
    wide = both.groupBy("geoid", "fips").agg(
        *[F.struct(F.lit(name).alias("variant"), *[at(col, y).alias(f"p{y}fin") for y in CENSUS_YEARS]).alias(name)
          for name, col in (("point", "population"), ("upper", "population_upper"))])
    return wide.select("geoid", "fips", F.inline(F.array("point", "upper")))


def backcast_wide_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Wide point and upper back-casts; with ``out``, one delimited file set per variant
    (``out/variant=point``, ``out/variant=upper``) with a header and NA for nulls."""
    wide = backcast_wide(backcast_both(spark, root))
    if out is None:
        return wide
    from tidewater.sources.writers import write_estimates
    for variant in ("point", "upper"):
        write_estimates(wide.where(F.col("variant") == variant).drop("variant"),
                        f"{out.rstrip('/')}/variant={variant}")
    from tidewater.schemas import CENSUS_YEARS
    schema = StructType([StructField("geoid", StringType()), StructField("fips", StringType())]
                        + [StructField(f"p{y}fin", DoubleType()) for y in CENSUS_YEARS])
    back = spark.read.schema(schema).option("header", True).option("nullValue", "NA") \
        .csv([f"{out.rstrip('/')}/variant={v}" for v in ("point", "upper")])
    back = back.withColumn("variant", F.regexp_extract(F.input_file_name(), r"variant=(\w+)", 1))
    return back.select("geoid", "fips", "variant", *[f"p{y}fin" for y in CENSUS_YEARS])


def project_population(spark: SparkSession, root: str) -> DataFrame:
    """Zone population to 2100 along its own trend, controlled to county projections."""
    t = Tables(spark, root)
    return an.project_population(_point(t), t.projections())


def zone_series(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every zone's population from 1940 to 2100, with housing and household size for the census
    years. Both parts come from one back-cast."""
    t = Tables(spark, root)
    point = cut_lineage(_point(t))
    return _publish(an.zone_series(point, _housing(t), an.project_population(point, t.projections())), out)


def explain_missing_estimates(spark: SparkSession, root: str) -> DataFrame:
    """What is missing for every zone and year without a back-cast population."""
    t = Tables(spark, root)
    return repair.explain_missing(_backcast(t), _point(t))


def recover_survey_gaps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Missing survey values, recovered where the zone's total settles them. With ``out``, the
    completed survey table is written there."""
    t = Tables(spark, root)
    gaps = repair.survey_gaps(t.survey())
    if out is not None:
        replace_table(repair.complete_survey(t.survey(), gaps), out)
    return gaps


def revision_impact(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """People whom extracts delivered since ``cutoff`` moved to other zones, per county and year."""
    t = Tables(spark, root)
    old = lambda df: df.where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp"))
    census_before = Tables(spark, root, {"decennial_raw": old(t.decennial_raw())})
    all_before = Tables(spark, root, {"decennial_raw": old(t.decennial_raw()), "survey_raw": old(t.survey_raw())})
    return repair.revision_impact(*(_point(tables) for tables in (all_before, census_before, t)))


def compare_backcast_methods(spark: SparkSession, root: str) -> DataFrame:
    """Error of the back-cast beside that of two simpler methods, on the same counted zones."""
    t = Tables(spark, root)
    return an.compare_methods(_point(t), _housing(t), t.census_zones(), t.controls(), t.zone_counts())


def county_backcast_summary(spark: SparkSession, root: str) -> DataFrame:
    """Spread of zone estimates between the point and upper back-casts, per county and year."""
    return an.county_spread(an.sensitivity(cut_lineage(backcast_both(spark, root))))


def validate_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-sample error of the back-cast against zones counted in earlier censuses."""
    t = Tables(spark, root)
    return an.validate_estimates(_point(t), t.zone_counts())


def validate_housing(spark: SparkSession, root: str) -> DataFrame:
    """Error of allocated zone housing against housing counted in earlier censuses."""
    t = Tables(spark, root)
    return an.validate_estimates(_housing(t), t.zone_counts(), "housing")


def conservation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether back-cast housing and population add up to the counted county totals."""
    t = Tables(spark, root)
    return an.conservation_audit(_point(t), _housing(t), t.controls())


def county_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which inputs exist for every county seen anywhere in the inputs."""
    t = Tables(spark, root)
    return an.county_coverage(t.counties(), t.county_history(), t.controls(), t.decennial_raw(),
                              t.survey_raw(), t.census_zones(), t.vintages())


def backcast_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Point against upper back-cast per zone and year 1940-2000."""
    return an.sensitivity(backcast_both(spark, root))


def zone_growth_rates(spark: SparkSession, root: str) -> DataFrame:
    """Decade-on-decade population growth per zone."""
    return an.growth_rates(backcast_population(spark, root))


def fastest_growing_zones(spark: SparkSession, root: str) -> DataFrame:
    """The ten zones of each county that grew most from 1940 to 2010."""
    return an.fastest_growing(backcast_population(spark, root))


def population_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Back-cast totals per year for all, state, county and zone levels."""
    return an.population_rollup(backcast_population(spark, root))


def summarize_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, quartiles, mean and maximum of zone estimates per census year."""
    return an.summarize_estimates(backcast_population(spark, root))


def approx_pphu_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of zone household size per county."""
    return an.approx_county_quantiles(Tables(spark, root).census_zones(), ["fips"], "pphu",
                                      [0.25, 0.5, 0.75], ["q1", "q2", "q3"])


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per source and county: landings, repeats, re-deliveries and revisions."""
    t = Tables(spark, root)
    return an.delivery_audit(t.survey_raw(), t.decennial_raw())


# exposure reports ---------------------------------------------------------------------



def approach_comparison(spark: SparkSession, root: str) -> DataFrame:
    """People at risk per county under thresholds and typology classes."""
    t = Tables(spark, root)
    cells = ex.land_cells(t.grid_cells())
    zones = t.census_zones()
    return ex.approach_comparison(cells, ex.binary_exposure(cells, zones), zones)


def expected_exposed_population(spark: SparkSession, root: str, slr_m: float = 0.0) -> DataFrame:
    """Expected people flooded per zone and approach, cells weighted by probability."""
    t = Tables(spark, root)
    return ex.expected_exposed(ex.land_cells(t.grid_cells()), t.flood_curve(), t.census_zones(), slr_m)


def zone_hypsometry(spark: SparkSession, root: str) -> DataFrame:
    """Land area per zone and 0.25 m elevation band."""
    return ex.zone_hypsometry(ex.land_cells(Tables(spark, root).grid_cells()))


def first_loss_level(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """Lowest scenario at which each zone starts losing land."""
    t = Tables(spark, root)
    return ex.first_loss_level(ex.land_loss(_dry(t, tile)), t.scenarios())


def dry_density(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """People per square kilometre of remaining dry land."""
    t = Tables(spark, root)
    return ex.dry_density(_dry(t, tile), t.census_zones())


def tide_sensitivity(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """County direct and indirect exposure for tides of 0 to 3 ft."""
    t = Tables(spark, root)
    return ex.tide_sensitivity(ex.land_loss(_dry(t, tile)), t.census_zones())


def county_exposure_rank(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """Ten counties with the largest share of people directly exposed, per scenario."""
    t = Tables(spark, root)
    return ex.county_exposure_rank(ex.exposure_summary(_typology(t, tile=tile)), t.census_zones())


def probability_typology(spark: SparkSession, root: str, approach: str = "envelope",
                         slr_m: float = 0.0) -> DataFrame:
    """People per zone in classes by the flood probability of their land."""
    t = Tables(spark, root)
    return ex.probability_typology(ex.land_cells(t.grid_cells()), t.flood_curve(),
                                   t.census_zones(), approach, slr_m)


def cell_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per zone repeats, voids, edge cells and elevation range of the cell input."""
    return cl.cell_quality_audit(Tables(spark, root).grid_cells())


def ingest_grid_cells(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cell table without conflicting cells or shared positions."""
    return _publish(cl.ingest_grid_cells(Tables(spark, root).grid_cells()), out)


def quarantine_grid_cells(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cells left out of the cell table, with the reason."""
    return _publish(cl.quarantine_grid_cells(Tables(spark, root).grid_cells()), out)


def approx_loss_quantiles(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """Approximate median and 90th percentile of zone land loss per county and scenario."""
    loss = ex.land_loss(_dry(Tables(spark, root), tile)).withColumn(
        "fips", F.substring("geoid", 1, 5))
    return an.approx_county_quantiles(loss, ["fips", "slr_ft"], "loss", [0.5, 0.9], ["p50", "p90"])


def historic_exposure(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """People living in each census year on land each scenario will take."""
    t = Tables(spark, root)
    return ex.historic_exposure(_point(t), cut_lineage(ex.land_loss(_dry(t, tile))))


def historic_exposure_upper(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """How far the survey's margins move past exposure: the upper back-cast beside the point one."""
    t = Tables(spark, root)
    return ex.historic_exposure_upper(_both(t), ex.land_loss(_dry(t, tile)))


def exposure_rollup(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """County exposure totalled per state and for the whole country."""
    return ex.exposure_rollup(exposure_summary(spark, root, tile=tile))


def exposure_year_table(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """The case-study table: one row per county and scenario year, a column per class."""
    return ex.exposure_year_table(exposure_summary(spark, root, tile=tile))


def projected_exposure(spark: SparkSession, root: str, series: str = "mid",
                       tide_ft: int = ex.DEFAULT_TIDE_FT, tile: int = TILE) -> DataFrame:
    """Exposure in each scenario's year with projected population."""
    t = Tables(spark, root)
    loss = cut_lineage(ex.land_loss(_dry(t, tile)))  # small, and read by several branches
    zones = loss.select("geoid").distinct()
    proj = an.project_population(_point(t), t.projections())
    pop_at = ex.projected_population_at(proj, t.census_zones(), zones, t.scenarios(), series)
    return ex.projected_exposure(loss, pop_at, tide_ft)


# runs on given inputs -----------------------------------------------------------------

def run_backcast(tables: Tables) -> DataFrame:
    """The back-cast (point and upper) of any set of inputs, raw frames included."""
    return _backcast(tables).population()


def run_typology(tables: Tables, reach: DataFrame, tide_ft: int = ex.DEFAULT_TIDE_FT) -> DataFrame:
    """Zone exposure typology from cell reach levels (cell_id, geoid, area_m2, reach_m)."""
    loss = ex.land_loss(ex.dry_area(reach, tables.scenarios()))
    return ex.zone_typology(loss, tables.census_zones(), tables.scenarios(), tide_ft)


def zone_exposure_typology_of(tables: Tables, tide_ft: int = ex.DEFAULT_TIDE_FT,
                              tile: int = TILE) -> DataFrame:
    """Zone exposure typology of any set of inputs."""
    return _typology(tables, tide_ft, tile)


def publish_release(spark: SparkSession, root: str, place: str, tile: int = TILE) -> DataFrame:
    """Publish estimates, upper estimates and exposure below ``place``, all or none, and return
    the manifest. Readers find the tables through ``sources.releases.current_release``."""
    t = Tables(spark, root)
    population = cut_lineage(_both(t))
    tables = {"estimates": population.select("geoid", "fips", "year", "population"),
              "upper": population.select("geoid", "fips", "year", F.col("population_upper").alias("population")),
              "exposure": _typology(t, tile=tile)}
    return publish_tables(tables, place, lambda stored: release.fault(stored, _housing(t), t.controls()), release.manifest)
