"""DuckDB statements that state what the cell-level exposure jobs return.

They run over views named after the landed tables and share no code with the Spark jobs;
the tests compare the two. The census zone population comes from the same cleaning
statements as the back-cast checks.
"""

from tidewater.plans.backcast_sql import _CLEAN

_LAND = """
land AS (SELECT DISTINCT * FROM grid_cells WHERE land_class <> 'ocean' AND geoid IS NOT NULL)
"""

BINARY_EXPOSURE_SQL = "WITH " + _CLEAN + "," + _LAND + """,
z AS (SELECT geoid, sum(area_m2) AS land_area,
             coalesce(sum(CASE WHEN elevation_m <= 10 THEN area_m2 END), 0) AS lecz,
             coalesce(sum(CASE WHEN elevation_m <= 0.75 THEN area_m2 END), 0) AS floodplain,
             coalesce(sum(CASE WHEN elevation_m <= 0.5 THEN area_m2 END), 0) AS mhhw
      FROM land GROUP BY geoid),
l AS (SELECT geoid, 'lecz' AS approach, land_area, lecz AS a FROM z
      UNION ALL SELECT geoid, 'floodplain', land_area, floodplain FROM z
      UNION ALL SELECT geoid, 'mhhw', land_area, mhhw FROM z)
SELECT l.geoid, l.approach, CAST(l.land_area AS BIGINT) AS land_area_m2,
       CAST(l.a AS BIGINT) AS at_risk_area_m2,
       CAST(c.population * l.a AS DOUBLE) / nullif(l.land_area, 0) AS at_risk_population
FROM l LEFT JOIN czones c ON c.geoid = l.geoid
"""

CLASSIFY_CELLS_SQL = """
SELECT cell_id, geoid, elevation_m,
       CASE WHEN elevation_m IS NULL THEN NULL
            WHEN elevation_m <= 0.5 THEN 'inundated'
            WHEN elevation_m <= 1.25 THEN 'direct'
            WHEN elevation_m <= 10 THEN 'indirect'
            ELSE 'unexposed' END AS exposure_class
FROM (SELECT DISTINCT * FROM grid_cells WHERE land_class <> 'ocean')
"""

FLOOD_PROBABILITY_SQL = """
WITH knots AS (SELECT DISTINCT approach, elevation_m AS e, probability AS p FROM flood_curve),
cells AS (SELECT DISTINCT * FROM grid_cells WHERE land_class <> 'ocean' AND elevation_m IS NOT NULL),
ca AS (SELECT c.cell_id, c.geoid, a.approach, c.elevation_m - 0.0 AS x
       FROM cells c CROSS JOIN (SELECT DISTINCT approach FROM knots) a),
lo AS (SELECT ca.cell_id, ca.approach, arg_max(k.p, k.e) AS lp, max(k.e) AS le
       FROM ca JOIN knots k ON k.approach = ca.approach AND k.e <= ca.x GROUP BY ALL),
hi AS (SELECT ca.cell_id, ca.approach, arg_min(k.p, k.e) AS hp, min(k.e) AS he
       FROM ca JOIN knots k ON k.approach = ca.approach AND k.e >= ca.x GROUP BY ALL)
SELECT ca.cell_id, ca.geoid, ca.approach,
       CASE WHEN lo.le IS NULL THEN hi.hp
            WHEN hi.he IS NULL THEN lo.lp
            WHEN hi.he = lo.le THEN lo.lp
            ELSE lo.lp + (ca.x - lo.le) * (hi.hp - lo.lp) / (hi.he - lo.le) END AS probability
FROM ca LEFT JOIN lo ON lo.cell_id = ca.cell_id AND lo.approach = ca.approach
        LEFT JOIN hi ON hi.cell_id = ca.cell_id AND hi.approach = ca.approach
"""

ZONE_HYPSOMETRY_SQL = "WITH " + _LAND + """
SELECT geoid, floor(elevation_m / 0.25) * 0.25 AS band_low_m, count(*) AS cells,
       CAST(sum(area_m2) AS BIGINT) AS area_m2
FROM land GROUP BY ALL
"""

CELL_QUALITY_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM grid_cells),
r AS (SELECT geoid, count(*) AS rows FROM grid_cells GROUP BY geoid)
SELECT d.geoid, any_value(r.rows) AS rows, count(*) AS cells, any_value(r.rows) - count(*) AS repeated,
       count(*) FILTER (WHERE elevation_m IS NULL) AS voids,
       count(*) FILTER (WHERE area_m2 < 900) AS edge_cells,
       min(elevation_m) AS min_elevation_m, max(elevation_m) AS max_elevation_m
FROM d JOIN r ON r.geoid IS NOT DISTINCT FROM d.geoid
GROUP BY d.geoid
"""

INGEST_GRID_CELLS_SQL = """
WITH d AS (SELECT DISTINCT cell_id, geoid, grid_x, grid_y, elevation_m, area_m2, land_class FROM grid_cells),
bad_id AS (SELECT cell_id FROM d GROUP BY cell_id HAVING count(*) > 1),
bad_pos AS (SELECT grid_x, grid_y FROM d GROUP BY ALL HAVING count(DISTINCT cell_id) > 1)
SELECT d.* FROM d
WHERE NOT EXISTS (SELECT 1 FROM bad_id b WHERE b.cell_id = d.cell_id)
  AND NOT EXISTS (SELECT 1 FROM bad_pos p WHERE p.grid_x = d.grid_x AND p.grid_y = d.grid_y)
"""

# flood probability of every land cell with an elevation, per approach (slr_m = 0)
_PROB = """
knots AS (SELECT DISTINCT approach, elevation_m AS e, probability AS p FROM flood_curve),
pc AS (SELECT l.cell_id, l.geoid, l.area_m2, a.approach, l.elevation_m - 0.0 AS x
       FROM land l CROSS JOIN (SELECT DISTINCT approach FROM knots) a WHERE l.elevation_m IS NOT NULL),
plo AS (SELECT pc.cell_id, pc.approach, arg_max(k.p, k.e) AS lp, max(k.e) AS le
        FROM pc JOIN knots k ON k.approach = pc.approach AND k.e <= pc.x GROUP BY ALL),
phi AS (SELECT pc.cell_id, pc.approach, arg_min(k.p, k.e) AS hp, min(k.e) AS he
        FROM pc JOIN knots k ON k.approach = pc.approach AND k.e >= pc.x GROUP BY ALL),
prob AS (SELECT pc.cell_id, pc.geoid, pc.area_m2, pc.approach, pc.x,
                CASE WHEN plo.le IS NULL THEN phi.hp WHEN phi.he IS NULL THEN plo.lp
                     WHEN phi.he = plo.le THEN plo.lp
                     ELSE plo.lp + (pc.x - plo.le) * (phi.hp - plo.lp) / (phi.he - plo.le) END AS probability
         FROM pc LEFT JOIN plo ON plo.cell_id = pc.cell_id AND plo.approach = pc.approach
                 LEFT JOIN phi ON phi.cell_id = pc.cell_id AND phi.approach = pc.approach)
"""

EXPECTED_EXPOSED_POPULATION_SQL = "WITH " + _CLEAN + "," + _LAND + "," + _PROB + """,
z AS (SELECT geoid, sum(area_m2) AS land_area FROM land GROUP BY geoid),
s AS (SELECT geoid, approach, sum(area_m2 * probability) AS s FROM prob GROUP BY ALL)
SELECT z.geoid, a.approach,
       c.population * (coalesce(s.s, 0) / nullif(z.land_area * 100, 0)) AS expected
FROM z CROSS JOIN (SELECT DISTINCT approach FROM flood_curve) a
LEFT JOIN s ON s.geoid = z.geoid AND s.approach = a.approach
LEFT JOIN czones c ON c.geoid = z.geoid
"""

PROBABILITY_TYPOLOGY_SQL = "WITH " + _CLEAN + "," + _LAND + "," + _PROB + """,
cls AS (SELECT l.geoid, l.area_m2,
               CASE WHEN l.elevation_m IS NULL THEN 'unexposed'
                    WHEN p.probability >= 50 THEN 'inundated'
                    WHEN p.probability > 0 AND p.probability < 50 THEN 'direct'
                    WHEN p.probability = 0 AND l.elevation_m - 0.0 <= 10 THEN 'indirect'
                    ELSE 'unexposed' END AS class
        FROM land l LEFT JOIN prob p ON p.cell_id = l.cell_id AND p.approach = 'envelope'),
z AS (SELECT geoid, sum(area_m2) AS land_area FROM land GROUP BY geoid),
k(class) AS (VALUES ('inundated'), ('direct'), ('indirect'), ('unexposed')),
a AS (SELECT geoid, class, sum(area_m2) AS area FROM cls GROUP BY ALL)
SELECT z.geoid, k.class, CAST(coalesce(a.area, 0) AS BIGINT) AS area_m2,
       CAST(c.population * coalesce(a.area, 0) AS DOUBLE) / nullif(z.land_area, 0) AS population
FROM z CROSS JOIN k LEFT JOIN a ON a.geoid = z.geoid AND a.class = k.class
LEFT JOIN czones c ON c.geoid = z.geoid
"""

APPROACH_COMPARISON_SQL = "WITH " + _CLEAN + "," + _LAND + """,
z AS (SELECT geoid, sum(area_m2) AS land_area,
             coalesce(sum(CASE WHEN elevation_m <= 10 THEN area_m2 END), 0) AS lecz,
             coalesce(sum(CASE WHEN elevation_m <= 0.75 THEN area_m2 END), 0) AS floodplain,
             coalesce(sum(CASE WHEN elevation_m <= 0.5 THEN area_m2 END), 0) AS mhhw,
             coalesce(sum(CASE WHEN elevation_m <= 0.5 THEN area_m2 END), 0) AS inundated,
             coalesce(sum(CASE WHEN elevation_m > 0.5 AND elevation_m <= 1.25 THEN area_m2 END), 0) AS direct,
             coalesce(sum(CASE WHEN elevation_m > 1.25 AND elevation_m <= 10 THEN area_m2 END), 0) AS indirect
      FROM land GROUP BY geoid),
zp AS (SELECT z.*, c.population FROM z LEFT JOIN czones c ON c.geoid = z.geoid),
l AS (SELECT geoid, 'lecz' AS approach, population, land_area, lecz AS a FROM zp
      UNION ALL SELECT geoid, 'floodplain', population, land_area, floodplain FROM zp
      UNION ALL SELECT geoid, 'mhhw', population, land_area, mhhw FROM zp
      UNION ALL SELECT geoid, 'inundated', population, land_area, inundated FROM zp
      UNION ALL SELECT geoid, 'direct', population, land_area, direct FROM zp
      UNION ALL SELECT geoid, 'indirect', population, land_area, indirect FROM zp)
SELECT substr(geoid, 1, 5) AS fips, approach,
       sum(CAST(population * a AS DOUBLE) / nullif(land_area, 0)) AS population
FROM l GROUP BY ALL
"""
