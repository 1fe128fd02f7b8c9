"""Flood exposure of zone populations under sea-level-rise scenarios.

The typology has three cumulative classes for scenario s (feet of rise) and a tide of
``tide_ft`` feet (the highest astronomical tide):

* inundated = P_i x L_i(s)          people on land below the future high-water mark
* direct    = P_i x L_i(s + tide)   people on land reached by recurrent tidal flooding
* indirect  = P_i when L_i(s + tide) > 0, else 0   people of zones touched by flooding

where L_i(s) = 1 - dry_i(s) / dry_i(0) is the share of the zone's land lost, counting only
land the sea reaches (see :mod:`tidewater.plans.elevation`). Exclusive bands are the
differences of the cumulative classes.

Cell-level work is ``groupBy`` aggregation with map-side combine (one zone holding a tenth
of all cells is combined before the shuffle); everything after the zone aggregates is
small (zones x scenarios). The scenario list and the flood curves are fixed tables of a
few rows each and are the only broadcast sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import parent_key, safe_div

FEET_TO_M = 0.3048
DEFAULT_TIDE_FT = 2

# Single-threshold approaches and their limits in metres for 0.5 m of rise (figure values).
THRESHOLDS_M = {"lecz": 10.0, "floodplain": 0.75, "mhhw": 0.5}
# Typology limits by elevation for 0.5 m of rise: inundated to 0.5 m, direct to 1.25 m,
# indirect to 10 m; upper limits inclusive.
CLASS_LIMITS_M = [("inundated", 0.5), ("direct", 1.25), ("indirect", 10.0)]
# Classes in their set order (rank 1 is drawn first in the case-study table).
CLASS_RANK = {"Indirect": 1, "Direct": 2, "Inundated": 3}


def land_cells(grid: DataFrame) -> DataFrame:
    """Distinct non-sea cells assigned to a zone."""
    return (grid.where((F.col("land_class") != "ocean") & F.col("geoid").isNotNull())
                .dropDuplicates(["cell_id"]))


def scenario_intervals(scenarios: DataFrame) -> DataFrame:
    """Each scenario's water level and the previous (lower) scenario's level: a cell
    whose reach lies in (prev_m, level_m] is first flooded at that scenario. The
    scenario list is a fixed table of a few rows."""
    w = Window.orderBy("level_m")
    lv = scenarios.select("slr_ft", (F.col("slr_ft") * F.lit(FEET_TO_M)).alias("level_m"))
    return lv.select("slr_ft", "level_m", F.lag("level_m").over(w).alias("prev_m"))


def dry_area(reach: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Land and dry area per zone and scenario; a cell is wet once reach_m <= level.

    Each cell is first tagged with the first scenario that floods it (a range join
    against the broadcast scenario intervals), the cells are aggregated per zone and
    first-flooded scenario, and only then expanded to scenarios.
    """
    cells = reach.where(F.col("geoid").isNotNull()).select("geoid", "area_m2", "reach_m")
    iv = F.broadcast(scenario_intervals(scenarios).select(
        F.col("slr_ft").alias("first_ft"), "level_m", "prev_m"))
    hit = ((F.col("reach_m") <= F.col("level_m"))
           & (F.col("prev_m").isNull() | (F.col("reach_m") > F.col("prev_m"))))
    tagged = cells.join(iv, hit, "left").select("geoid", "area_m2", "first_ft")
    per = tagged.groupBy("geoid", "first_ft").agg(F.sum("area_m2").alias("a"))
    wet = F.when(F.col("first_ft") <= F.col("slr_ft"), F.col("a"))
    g = (per.crossJoin(F.broadcast(scenarios.select("slr_ft")))
            .groupBy("geoid", "slr_ft").agg(F.sum("a").alias("land"), F.sum(wet).alias("wet")))
    return g.select("geoid", "slr_ft", F.col("land").cast("long").alias("land_area_m2"),
                    (F.col("land") - F.coalesce(F.col("wet"), F.lit(0.0))).cast("long")
                    .alias("dry_area_m2"))


def land_loss(dry: DataFrame) -> DataFrame:
    """Share of the zone's present (0 ft) dry land lost at each scenario."""
    w = Window.partitionBy("geoid")
    base = F.max(F.when(F.col("slr_ft") == 0, F.col("dry_area_m2"))).over(w)
    return dry.select("geoid", "slr_ft",
                      (F.lit(1.0) - safe_div("dry_area_m2", base)).alias("loss"))


def with_loss_at(loss: DataFrame, tides: dict[str, int]) -> DataFrame:
    """Add, per entry ``name -> tide_ft``, the zone's loss at slr_ft + tide_ft (null when
    that level is not a scenario). Uses a per-zone map, so no self-join is needed."""
    w = Window.partitionBy("geoid")
    m = F.map_from_entries(F.collect_list(F.struct("slr_ft", "loss")).over(w))
    df = loss.withColumn("_m", m)
    for name, t in tides.items():
        df = df.withColumn(name, F.try_element_at("_m", F.col("slr_ft") + F.lit(t)))
    return df.drop("_m")


def _indirect(pop: Column, loss_plus: Column) -> Column:
    return F.when(pop.isNull(), None).when(loss_plus > 0, pop).when(loss_plus == 0, F.lit(0.0))


def zone_typology(loss: DataFrame, zones: DataFrame, scenarios: DataFrame,
                  tide_ft: int = DEFAULT_TIDE_FT, population: str = "population") -> DataFrame:
    """Zone exposure table: geoid, fips, slr_ft, year, population, loss, inundated,
    direct, indirect. ``zones`` holds geoid and the population column to expose."""
    df = with_loss_at(loss, {"_lp": tide_ft})
    df = (df.join(zones.select("geoid", F.col(population).alias("population")), "geoid", "left")
            .join(F.broadcast(scenarios.select("slr_ft", "year")), "slr_ft", "left"))
    pop = F.col("population").cast("double")
    return df.select(
        "geoid", parent_key("geoid").alias("fips"), "slr_ft", "year", "population", "loss",
        (pop * F.col("loss")).alias("inundated"), (pop * F.col("_lp")).alias("direct"),
        _indirect(pop, F.col("_lp")).alias("indirect"))


def _band_columns() -> list[Column]:
    return [F.col("inundated").alias("inundated_band"),
            (F.col("direct") - F.col("inundated")).alias("direct_band"),
            (F.col("indirect") - F.col("direct")).alias("indirect_band")]


def exposure_bands(typology: DataFrame) -> DataFrame:
    """Exclusive bands: inundated, direct minus inundated, indirect minus direct."""
    return typology.select("geoid", "slr_ft", *_band_columns())


def exposure_summary(typology: DataFrame) -> DataFrame:
    """Population per county, scenario and class (cumulative and exclusive band)."""
    t = typology.select("*", *_band_columns())
    g = t.groupBy("fips", "slr_ft").agg(
        F.first("year").alias("year"),
        *[F.sum(c).alias(c) for c in ("inundated", "direct", "indirect",
                                      "inundated_band", "direct_band", "indirect_band")])
    items = ", ".join(
        f"struct('{name}' as class, {name.lower()} as population, "
        f"{name.lower()}_band as band_population)" for name in CLASS_RANK)
    long = g.select("fips", "slr_ft", "year", F.expr(f"inline(array({items}))"))
    from tidewater.operators.reshape import order_categories
    return order_categories(long, "class", list(CLASS_RANK), "class_rank").select(
        "fips", "slr_ft", "year", "class", "class_rank", "population", "band_population")


def stacked_totals(summary: DataFrame) -> DataFrame:
    """Totals per scenario year and class with stack bounds (Inundated at the bottom)."""
    t = (summary.where(F.col("year").isNotNull())
         .groupBy("year", "slr_ft", "class", "class_rank").agg(F.sum("population").alias("total")))
    w = (Window.partitionBy("year", "slr_ft").orderBy(F.col("class_rank").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    low = F.coalesce(F.sum("total").over(w), F.lit(0.0))
    return t.select("year", "slr_ft", "class", "class_rank", "total",
                    low.alias("stack_low"), (low + F.col("total")).alias("stack_high"))


def binary_exposure(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """At-risk area and population per zone under each single-threshold approach."""
    aggs = [F.sum("area_m2").cast("long").alias("land_area_m2")]
    for name, thr in THRESHOLDS_M.items():
        aggs.append(F.coalesce(F.sum(F.when(F.col("elevation_m") <= thr, F.col("area_m2"))),
                               F.lit(0)).cast("long").alias(name))
    g = cells.groupBy("geoid").agg(*aggs)
    items = ", ".join(f"struct('{n}' as approach, {n} as at_risk_area_m2)" for n in THRESHOLDS_M)
    long = g.select("geoid", "land_area_m2", F.expr(f"inline(array({items}))"))
    j = long.join(zones.select("geoid", "population"), "geoid", "left")
    return j.select("geoid", "approach", "land_area_m2", "at_risk_area_m2",
                    safe_div(F.col("population") * F.col("at_risk_area_m2"),
                             "land_area_m2").alias("at_risk_population"))


def exposure_class(elev: Column) -> Column:
    """Typology class of a cell by its elevation (limits for 0.5 m of rise)."""
    expr = None
    for name, lim in CLASS_LIMITS_M:
        expr = F.when(elev <= lim, name) if expr is None else expr.when(elev <= lim, name)
    return F.when(elev.isNull(), None).otherwise(expr.otherwise("unexposed"))


def classify_cells(grid: DataFrame) -> DataFrame:
    cells = grid.where(F.col("land_class") != "ocean").dropDuplicates(["cell_id"])
    return cells.select("cell_id", "geoid", "elevation_m",
                        exposure_class(F.col("elevation_m")).alias("exposure_class"))


def curve_segments(curve: DataFrame) -> DataFrame:
    """Each approach's curve as straight segments between adjacent knots: approach, k
    (1 = lowest knot), e0, p0 and the next knot's e1, p1 (null after the last knot).
    The curve is a fixed table of a few knots per approach."""
    w = Window.partitionBy("approach").orderBy("elevation_m")
    k = curve.dropDuplicates(["approach", "elevation_m"])
    return k.select("approach", F.row_number().over(w).alias("k"),
                    F.col("elevation_m").alias("e0"), F.col("probability").alias("p0"),
                    F.lead("elevation_m").over(w).alias("e1"),
                    F.lead("probability").over(w).alias("p1"))


def with_probability(cells: DataFrame, curve: DataFrame, slr_m: float = 0.0) -> DataFrame:
    """Cells with an elevation, expanded to one row per approach with ``probability``:
    the knot's value at a knot, the straight line between adjacent knots, and the end
    knots' values outside them. A range join against the broadcast segments."""
    seg = F.broadcast(curve_segments(curve))
    x = F.col("elevation_m") - F.lit(slr_m)
    hit = (((F.col("k") == 1) & (x < F.col("e0")))
           | ((x >= F.col("e0")) & (F.col("e1").isNull() | (x < F.col("e1")))))
    j = cells.where(F.col("elevation_m").isNotNull()).join(seg, hit)
    p = (F.when((x < F.col("e0")) | F.col("e1").isNull(), F.col("p0"))
         .otherwise(F.col("p0") + (x - F.col("e0")) * (F.col("p1") - F.col("p0"))
                    / (F.col("e1") - F.col("e0"))))
    return j.withColumn("probability", p).drop("k", "e0", "p0", "e1", "p1")


def flood_probability(grid: DataFrame, curve: DataFrame, slr_m: float = 0.0) -> DataFrame:
    """Flood probability (percent) of every land cell with an elevation, per approach."""
    cells = (grid.where((F.col("land_class") != "ocean") & F.col("elevation_m").isNotNull())
                 .dropDuplicates(["cell_id"]))
    return with_probability(cells.select("cell_id", "geoid", "elevation_m"), curve, slr_m) \
        .select("cell_id", "geoid", "approach", "probability")


def _zone_pop(zones: DataFrame) -> DataFrame:
    return zones.select("geoid", F.col("population").alias("_pop"))


def approach_comparison(cells: DataFrame, binary: DataFrame, zones: DataFrame) -> DataFrame:
    """People at risk per county under the three thresholds and the typology's classes."""
    thr = binary.groupBy(parent_key("geoid").alias("fips"), "approach").agg(
        F.sum("at_risk_population").alias("population"))
    cls = exposure_class(F.col("elevation_m"))
    per = cells.groupBy("geoid").agg(
        F.sum("area_m2").alias("_land"),
        *[F.coalesce(F.sum(F.when(cls == name, F.col("area_m2"))), F.lit(0)).alias(name)
          for name, _ in CLASS_LIMITS_M])
    per = per.join(_zone_pop(zones), "geoid", "left")
    items = ", ".join(f"struct('{n}' as approach, {n} as _a)" for n, _ in CLASS_LIMITS_M)
    long = per.select("geoid", "_land", "_pop", F.expr(f"inline(array({items}))"))
    typ = long.groupBy(parent_key("geoid").alias("fips"), "approach").agg(
        F.sum(safe_div(F.col("_pop") * F.col("_a"), "_land")).alias("population"))
    return thr.unionByName(typ)


def expected_exposed(cells: DataFrame, curve: DataFrame, zones: DataFrame,
                     slr_m: float = 0.0) -> DataFrame:
    """Expected people flooded per zone and approach: population x area-weighted
    probability (cells without an elevation add nothing)."""
    land = cells.groupBy("geoid").agg(F.sum("area_m2").alias("_land"))
    wet = with_probability(cells.select("geoid", "elevation_m", "area_m2"), curve, slr_m)
    sums = wet.groupBy("geoid", "approach").agg(
        F.sum(F.col("area_m2") * F.col("probability")).alias("_s"))
    approaches = curve.select("approach").distinct()
    grid = land.crossJoin(F.broadcast(approaches))
    j = grid.join(sums, ["geoid", "approach"], "left").join(_zone_pop(zones), "geoid", "left")
    share = safe_div(F.coalesce("_s", F.lit(0.0)), F.col("_land") * 100)
    return j.select("geoid", "approach", (F.col("_pop") * share).alias("expected"))


def zone_hypsometry(cells: DataFrame, band_m: float = 0.25) -> DataFrame:
    """Land area per zone and elevation band (band_low_m = floor(e / band) * band)."""
    band = F.floor(F.col("elevation_m") / band_m) * F.lit(band_m)
    return cells.groupBy("geoid", band.alias("band_low_m")).agg(
        F.count(F.lit(1)).alias("cells"), F.sum("area_m2").cast("long").alias("area_m2"))


def first_loss_level(loss: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Lowest scenario at which each zone loses land, the loss there and its year."""
    g = loss.groupBy("geoid").agg(
        F.min(F.when(F.col("loss") > 0, F.struct("slr_ft", "loss"))).alias("_f"))
    g = g.select("geoid", F.col("_f.slr_ft").alias("first_slr_ft"),
                 F.col("_f.loss").alias("loss_at_first"))
    s = scenarios.select(F.col("slr_ft").alias("first_slr_ft"), "year")
    return g.join(F.broadcast(s), "first_slr_ft", "left").select(
        "geoid", "first_slr_ft", "year", "loss_at_first")


def dry_density(dry: DataFrame, zones: DataFrame) -> DataFrame:
    """People per square kilometre of remaining dry land."""
    j = dry.join(_zone_pop(zones), "geoid", "left")
    return j.select("geoid", "slr_ft",
                    safe_div("_pop", F.col("dry_area_m2") / F.lit(1_000_000.0)).alias("density"))


def tide_sensitivity(loss: DataFrame, zones: DataFrame, tides: list[int] = (0, 1, 2, 3)) -> DataFrame:
    """County direct and indirect exposure for several assumed highest tides."""
    df = with_loss_at(loss, {f"_l{t}": t for t in tides}).join(_zone_pop(zones), "geoid", "left")
    pop = F.col("_pop").cast("double")
    items = ", ".join(f"struct({t} as tide_ft, _d{t} as direct, _i{t} as indirect)" for t in tides)
    cols = []
    for t in tides:
        cols += [(pop * F.col(f"_l{t}")).alias(f"_d{t}"), _indirect(pop, F.col(f"_l{t}")).alias(f"_i{t}")]
    wide = df.select("geoid", "slr_ft", *cols)
    long = wide.select(parent_key("geoid").alias("fips"), "slr_ft", F.expr(f"inline(array({items}))"))
    return long.groupBy("fips", "slr_ft", "tide_ft").agg(F.sum("direct").alias("direct"),
                                                         F.sum("indirect").alias("indirect"))


def county_exposure_rank(summary: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Top counties by share of people directly exposed, per scenario."""
    from tidewater.operators.ranking import top_k
    direct = summary.where(F.col("class") == "Direct").select("fips", "slr_ft",
                                                               F.col("population").alias("direct"))
    pop = zones.groupBy("fips").agg(F.sum("population").alias("population"))
    j = direct.join(pop, "fips", "left").withColumn("share", safe_div("direct", "population"))
    j = j.where(F.col("share").isNotNull())
    r = top_k(j, ["slr_ft"], [F.col("share").desc(), F.col("fips").asc()], k, salt="fips")
    return r.select("slr_ft", F.col("rank").cast("int").alias("rank"), "fips", "direct",
                    "population", "share")


PROBABILITY_CLASSES = ["inundated", "direct", "indirect", "unexposed"]


def probability_typology(cells: DataFrame, curve: DataFrame, zones: DataFrame,
                         approach: str = "envelope", slr_m: float = 0.0,
                         lecz_m: float = 10.0) -> DataFrame:
    """Area and people per zone in each class by flood probability of the land."""
    x = F.col("elevation_m") - F.lit(slr_m)
    known = with_probability(cells.select("geoid", "elevation_m", "area_m2"),
                             curve.where(F.col("approach") == approach), slr_m)
    void = cells.where(F.col("elevation_m").isNull()).select(
        "geoid", "elevation_m", "area_m2", F.lit(None).cast("double").alias("probability"))
    c = known.select("geoid", "elevation_m", "area_m2", "probability").unionByName(void) \
        .withColumnRenamed("probability", "_p")
    cls = (F.when(F.col("elevation_m").isNull(), "unexposed")
           .when(F.col("_p") >= 50, "inundated")
           .when((F.col("_p") > 0) & (F.col("_p") < 50), "direct")
           .when((F.col("_p") == 0) & (x <= lecz_m), "indirect")
           .otherwise("unexposed"))
    per = c.groupBy("geoid").agg(
        F.sum("area_m2").alias("_land"),
        *[F.coalesce(F.sum(F.when(cls == n, F.col("area_m2"))), F.lit(0)).alias(n)
          for n in PROBABILITY_CLASSES])
    per = per.join(_zone_pop(zones), "geoid", "left")
    items = ", ".join(f"struct('{n}' as class, {n} as area_m2)" for n in PROBABILITY_CLASSES)
    long = per.select("geoid", "_land", "_pop", F.expr(f"inline(array({items}))"))
    return long.select("geoid", "class", F.col("area_m2").cast("long").alias("area_m2"),
                       safe_div(F.col("_pop") * F.col("area_m2"), "_land").alias("population"))


def historic_exposure(population: DataFrame, loss: DataFrame) -> DataFrame:
    """People living in each census year on land each scenario will take, per county."""
    pop = population.select("geoid", "fips", "year", "population")
    zones = loss.select("geoid").distinct()
    j = pop.join(loss, "geoid")
    e = j.groupBy("fips", "year", "slr_ft").agg(
        F.sum(F.col("population") * F.col("loss")).alias("exposed"),
        F.count(F.col("population") * F.col("loss")).alias("zones"))
    p = pop.join(zones, "geoid", "left_semi").groupBy("fips", "year").agg(
        F.sum("population").alias("population"))
    return e.join(p, ["fips", "year"], "left").select("fips", "year", "slr_ft", "population",
                                                     "exposed", "zones")


def historic_exposure_upper(population: DataFrame, loss: DataFrame) -> DataFrame:
    """Past exposure per county from the point and the upper back-cast, and their ratio."""
    exposed = population.join(loss, "geoid").groupBy("fips", "year", "slr_ft").agg(
        F.sum(F.col("population") * F.col("loss")).alias("exposed"),
        F.sum(F.col("population_upper") * F.col("loss")).alias("exposed_upper"))
    return exposed.withColumn("ratio", F.when(F.col("exposed") != 0, F.col("exposed_upper") / F.col("exposed")))


def exposure_rollup(summary: DataFrame) -> DataFrame:
    """Exposure summary totalled per state and overall, beside the county rows."""
    null_s = F.lit(None).cast("string")
    county = summary.select(F.lit("county").alias("level"), null_s.alias("state_fp"), "fips",
                            "slr_ft", "year", "class", "class_rank", "population", "band_population")
    aggs = [F.sum("population").alias("population"), F.sum("band_population").alias("band_population")]
    state = summary.groupBy(parent_key("fips", 2).alias("state_fp"), "slr_ft", "year", "class",
                            "class_rank").agg(*aggs)
    state = state.select(F.lit("state").alias("level"), "state_fp", null_s.alias("fips"),
                         "slr_ft", "year", "class", "class_rank", "population", "band_population")
    total = summary.groupBy("slr_ft", "year", "class", "class_rank").agg(*aggs)
    total = total.select(F.lit("all").alias("level"), null_s.alias("state_fp"), null_s.alias("fips"),
                         "slr_ft", "year", "class", "class_rank", "population", "band_population")
    return county.unionByName(state).unionByName(total)


def exposure_year_table(summary: DataFrame) -> DataFrame:
    """Case-study table in printed form: one row per county and scenario year."""
    s = summary.where(F.col("year").isNotNull())
    return s.groupBy("fips", "year", "slr_ft").agg(
        *[F.max(F.when(F.col("class") == name, F.col("population"))).alias(name.lower())
          for name in ("Inundated", "Direct", "Indirect")])


def projected_population_at(projected: DataFrame, census: DataFrame, zones: DataFrame,
                            scenarios: DataFrame, series: str = "mid") -> DataFrame:
    """Zone population in each scenario's year: straight line between the decade points
    around it (2010 = census count, later decades = projection of ``series``)."""
    pts = (projected.where(F.col("series") == series).select("geoid", "year", "population")
           .unionByName(census.select("geoid", F.lit(2010).alias("year"),
                                      F.col("population").cast("double").alias("population"))))
    sc = scenarios.where(F.col("year").isNotNull()).select("slr_ft", F.col("year").alias("y"))
    zs = zones.crossJoin(F.broadcast(sc))
    d0 = (F.floor(F.col("y") / 10) * 10).cast("int")
    zs = zs.withColumn("_d0", d0).withColumn("_d1", F.when(F.col("y") == d0, d0).otherwise(d0 + 10))
    p0 = pts.select("geoid", F.col("year").alias("_d0"), F.col("population").alias("_p0"))
    p1 = pts.select("geoid", F.col("year").alias("_d1"), F.col("population").alias("_p1"))
    j = zs.join(p0, ["geoid", "_d0"], "left").join(p1, ["geoid", "_d1"], "left")
    frac = (F.col("y") - F.col("_d0")) / F.lit(10.0)
    val = F.when(F.col("y") == F.col("_d0"), F.col("_p0")).otherwise(
        F.col("_p0") + frac * (F.col("_p1") - F.col("_p0")))
    return j.select("geoid", "slr_ft", F.col("y").alias("year"), val.alias("population"))


def projected_exposure(loss: DataFrame, pop_at: DataFrame, tide_ft: int = DEFAULT_TIDE_FT) -> DataFrame:
    """Typology in each scenario's year with the zone's population of that year."""
    df = with_loss_at(loss, {"_lp": tide_ft}).join(pop_at, ["geoid", "slr_ft"])
    pop = F.col("population")
    return df.select("geoid", parent_key("geoid").alias("fips"), "slr_ft", "year",
                     "population", (pop * F.col("loss")).alias("inundated"),
                     (pop * F.col("_lp")).alias("direct"), _indirect(pop, F.col("_lp")).alias("indirect"))
