"""The exposure typology on one made-up zone: population 1,000, tide 2 ft, dry areas 100,
90, 80, 60, 50 and 40 at 0-5 ft."""

from __future__ import annotations

from tidewater.plans import exposure as ex
from tidewater.schemas import SLR_SCENARIOS


def test_typology_and_bands(spark):
    # cells of one zone with the level (m) at which the sea reaches them; None never
    cells = [(0.1, 10.0), (0.5, 10.0), (0.8, 20.0), (1.0, 10.0), (1.3, 10.0), (None, 40.0)]
    reach = spark.createDataFrame([("120510001001", a, r) for r, a in cells],
                                  "geoid string, area_m2 double, reach_m double")
    scen = spark.createDataFrame([(s, None) for s in range(6)], SLR_SCENARIOS)
    zones = spark.createDataFrame([("120510001001", 1000)], "geoid string, population long")
    dry = ex.dry_area(reach, scen)
    got_dry = {r.slr_ft: r.dry_area_m2 for r in dry.collect()}
    assert got_dry == {0: 100, 1: 90, 2: 80, 3: 60, 4: 50, 5: 40}
    typ = ex.zone_typology(ex.land_loss(dry), zones, scen, tide_ft=2)
    bands = ex.exposure_bands(typ)
    t = {r.slr_ft: r for r in typ.collect()}
    b = {r.slr_ft: r for r in bands.collect()}
    expect = {0: (0, 200, 1000), 1: (100, 400, 1000), 2: (200, 500, 1000), 3: (400, 600, 1000)}
    for s, (i, d, n) in expect.items():
        assert abs(t[s].inundated - i) < 1e-9 and abs(t[s].direct - d) < 1e-9 and t[s].indirect == n
    assert [round(x) for x in (b[1].inundated_band, b[1].direct_band, b[1].indirect_band)] == [100, 300, 600]
    assert t[4].direct is None and t[5].indirect is None


def test_zone_without_loss_and_without_dry_land(spark):
    reach = spark.createDataFrame([("z1", 5.0, None), ("z2", 5.0, -1.0)],
                                  "geoid string, area_m2 double, reach_m double")
    scen = spark.createDataFrame([(s, None) for s in range(4)], SLR_SCENARIOS)
    zones = spark.createDataFrame([("z1", 10), ("z2", 10)], "geoid string, population long")
    typ = {(r.geoid, r.slr_ft): r for r in
           ex.zone_typology(ex.land_loss(ex.dry_area(reach, scen)), zones, scen).collect()}
    assert typ[("z1", 0)].inundated == 0 and typ[("z1", 1)].direct == 0 and typ[("z1", 0)].indirect == 0
    assert typ[("z2", 0)].loss is None and typ[("z2", 0)].indirect is None


def test_flood_curve_interpolation(spark):
    curve = spark.createDataFrame(
        [("prop", float(e), float(p)) for e, p in [(0, 100), (0.25, 100), (0.5, 100), (0.75, 25), (1, 6.25),
                                     (1.25, 0), (1.5, 0), (2, 0), (10, 0)]],
        "approach string, elevation_m double, probability double")
    grid = spark.createDataFrame([(1, "z", 0, 0, 0.625, 900, "land"), (2, "z", 1, 0, -3.0, 900, "land"),
                                  (3, "z", 2, 0, 40.0, 900, "land")],
                                 "cell_id long, geoid string, grid_x int, grid_y int, "
                                 "elevation_m double, area_m2 int, land_class string")
    got = {r.cell_id: r.probability for r in ex.flood_probability(grid, curve).collect()}
    assert got == {1: 62.5, 2: 100.0, 3: 0.0}
