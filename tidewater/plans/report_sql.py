"""DuckDB statements for the quarantine, survey, audit and back-cast report jobs.

Written over views named after the landed tables, reusing the cleaning and back-cast
statements of :mod:`tidewater.plans.backcast_sql`; the tests compare them with the
Spark jobs.
"""

from tidewater.plans.backcast_sql import _BACKCAST, _CLEAN

QUARANTINE_DECENNIAL_SQL = "WITH " + _CLEAN + """,
d AS (SELECT DISTINCT geoid, name, variable, value, fetched_at FROM decennial_raw),
c AS (SELECT d.*, regexp_full_match(coalesce(d.geoid, ''), '[0-9]{12}') AS ok_key,
             substr(d.geoid, 1, 5) IN (SELECT fips FROM counties) AS known FROM d),
v AS (SELECT * FROM c WHERE ok_key AND known),
m AS (SELECT geoid, variable, max(fetched_at) AS mf FROM v GROUP BY ALL),
w AS (SELECT v.geoid, v.variable, min(value) AS lo, max(value) AS hi, count(value) AS nn, count(*) AS n
      FROM v JOIN m ON v.geoid = m.geoid AND v.variable = m.variable AND v.fetched_at = m.mf GROUP BY ALL),
conf AS (SELECT geoid, variable FROM w WHERE NOT (nn = 0 OR (nn = n AND lo = hi)))
SELECT geoid, name, variable, value, fetched_at,
       CASE WHEN NOT ok_key THEN 'bad_geoid' ELSE 'unknown_county' END AS reason
FROM c WHERE NOT ok_key OR NOT known
UNION ALL
SELECT v.geoid, v.name, v.variable, v.value, v.fetched_at,
       CASE WHEN x.geoid IS NOT NULL AND v.fetched_at = m.mf THEN 'conflict' ELSE 'negative' END
FROM v JOIN m ON v.geoid = m.geoid AND v.variable = m.variable
LEFT JOIN conf x ON x.geoid = v.geoid AND x.variable = v.variable
WHERE (x.geoid IS NOT NULL AND v.fetched_at = m.mf) OR v.value < 0
"""

QUARANTINE_SURVEY_SQL = "WITH " + _CLEAN + """,
d AS (SELECT DISTINCT geoid, name, variable, estimate, moe, survey_year, fetched_at FROM survey_raw),
c AS (SELECT d.*, regexp_full_match(coalesce(d.geoid, ''), '[0-9]{12}') AS ok_key,
             substr(d.geoid, 1, 5) IN (SELECT fips FROM counties) AS known,
             coalesce(variable IN ('B25034_001','B25034_002','B25034_003','B25034_004','B25034_005',
                      'B25034_006','B25034_007','B25034_008','B25034_009','B25034_010'), false) AS ok_var
      FROM d),
v AS (SELECT * FROM c WHERE ok_key AND known AND ok_var),
m AS (SELECT geoid, variable, survey_year, max(fetched_at) AS mf FROM v GROUP BY ALL),
w AS (SELECT v.geoid, v.variable, v.survey_year,
             min(estimate) AS elo, max(estimate) AS ehi, count(estimate) AS enn,
             min(moe) AS mlo, max(moe) AS mhi, count(moe) AS mnn, count(*) AS n
      FROM v JOIN m ON v.geoid = m.geoid AND v.variable = m.variable AND v.survey_year = m.survey_year
                   AND v.fetched_at = m.mf GROUP BY ALL),
conf AS (SELECT geoid, variable, survey_year FROM w
         WHERE NOT ((enn = 0 OR (enn = n AND elo = ehi)) AND (mnn = 0 OR (mnn = n AND mlo = mhi))))
SELECT geoid, name, variable, estimate, moe, survey_year, fetched_at,
       CASE WHEN NOT ok_key THEN 'bad_geoid' WHEN NOT known THEN 'unknown_county'
            ELSE 'unknown_variable' END AS reason
FROM c WHERE NOT (ok_key AND known AND ok_var)
UNION ALL
SELECT v.geoid, v.name, v.variable, v.estimate, v.moe, v.survey_year, v.fetched_at,
       CASE WHEN x.geoid IS NOT NULL AND v.fetched_at = m.mf THEN 'conflict' ELSE 'sentinel' END
FROM v JOIN m ON v.geoid = m.geoid AND v.variable = m.variable AND v.survey_year = m.survey_year
LEFT JOIN conf x ON x.geoid = v.geoid AND x.variable = v.variable AND x.survey_year = v.survey_year
WHERE (x.geoid IS NOT NULL AND v.fetched_at = m.mf) OR v.estimate < 0 OR v.moe < 0
"""

UNMATCHED_ZONES_SQL = "WITH " + _CLEAN + """
SELECT geoid, fips, 'census_only' AS side FROM czones WHERE geoid NOT IN (SELECT geoid FROM szones)
UNION ALL
SELECT geoid, fips, 'survey_only' FROM szones WHERE geoid NOT IN (SELECT geoid FROM czones)
"""

SURVEY_WIDE_TABLE_SQL = "WITH " + _CLEAN + """
SELECT geoid, fips,
  max(CASE WHEN variable = 'B25034_010' THEN estimate END) AS a1939,
  max(CASE WHEN variable = 'B25034_009' THEN estimate END) AS a1949,
  max(CASE WHEN variable = 'B25034_008' THEN estimate END) AS a1959,
  max(CASE WHEN variable = 'B25034_007' THEN estimate END) AS a1969,
  max(CASE WHEN variable = 'B25034_006' THEN estimate END) AS a1979,
  max(CASE WHEN variable = 'B25034_005' THEN estimate END) AS a1989,
  max(CASE WHEN variable = 'B25034_004' THEN estimate END) AS a1999,
  max(CASE WHEN variable = 'B25034_003' THEN estimate END) AS a2009,
  max(CASE WHEN variable = 'B25034_002' THEN estimate END) AS a2019,
  max(CASE WHEN variable = 'B25034_001' THEN estimate END) AS total_a
FROM scur WHERE survey_year = 2012 GROUP BY geoid, fips
"""

SURVEY_RELIABILITY_SQL = "WITH " + _CLEAN + """,
z AS (SELECT geoid, fips,
        max(CASE WHEN variable = 'B25034_001' THEN estimate END) AS total,
        max(CASE WHEN variable = 'B25034_001' THEN moe END) AS total_moe,
        count(*) FILTER (WHERE variable <> 'B25034_001' AND estimate IS NOT NULL) AS usable
      FROM scur WHERE survey_year = 2012 GROUP BY geoid, fips)
SELECT geoid, fips, total, total_moe, total_moe / 1.645 / nullif(total, 0) AS cv,
       CAST(9 - usable AS INTEGER) AS missing_vintages FROM z
"""

VINTAGE_PROFILE_SQL = "WITH " + _CLEAN + """,
b(variable, built) AS (VALUES ('B25034_010', 1939), ('B25034_009', 1949), ('B25034_008', 1959),
  ('B25034_007', 1969), ('B25034_006', 1979), ('B25034_005', 1989), ('B25034_004', 1999),
  ('B25034_003', 2009), ('B25034_002', 2019)),
u AS (SELECT s.fips, b.built, CAST(sum(s.estimate) AS BIGINT) AS units
      FROM scur s JOIN b ON b.variable = s.variable WHERE s.survey_year = 2012 GROUP BY ALL)
SELECT fips, built, units, units / nullif(sum(units) OVER (PARTITION BY fips), 0) AS share FROM u
"""

SURVEY_RELEASE_DIFF_SQL = "WITH " + _CLEAN + """
SELECT a.geoid, a.fips, a.variable, a.estimate AS estimate_2011, b.estimate AS estimate_2012,
       b.estimate - a.estimate AS change, (b.estimate - a.estimate) / nullif(a.estimate, 0) AS rel_change
FROM scur a JOIN scur b ON a.geoid = b.geoid AND a.variable = b.variable
WHERE a.survey_year = 2011 AND b.survey_year = 2012
"""

COUNTY_HISTORY_CHECK_SQL = "WITH " + _CLEAN + """,
h AS (SELECT * FROM hist),
conf AS (SELECT fips FROM hist GROUP BY fips HAVING count(*) > 1),
long AS (SELECT * FROM h UNPIVOT INCLUDE NULLS (v FOR col IN (
           h1940, h1950, h1960, h1970, h1980, h1990, h2000, h2010,
           p1940, p1950, p1960, p1970, p1980, p1990, p2000, p2010))),
hp AS (SELECT fips, CAST(substr(col, 2) AS INTEGER) AS year,
              max(CASE WHEN col LIKE 'h%' THEN v END) AS hv, max(CASE WHEN col LIKE 'p%' THEN v END) AS pv
       FROM long WHERE fips NOT IN (SELECT fips FROM conf) GROUP BY ALL)
SELECT DISTINCT fips, CAST(substr(col, 2) AS INTEGER) AS year, 'missing' AS problem, col AS "column"
FROM long WHERE v IS NULL
UNION ALL SELECT fips, NULL, 'conflict', NULL FROM conf
UNION ALL SELECT DISTINCT fips, NULL, 'unlisted', NULL FROM hist WHERE fips NOT IN (SELECT fips FROM counties)
UNION ALL SELECT fips, year, 'no_housing', NULL FROM hp WHERE coalesce(hv, 0) = 0 AND pv > 0
"""

COUNTY_COVERAGE_AUDIT_SQL = "WITH " + _CLEAN + """,
f AS (SELECT fips FROM counties UNION SELECT fips FROM county_history
      UNION SELECT substr(geoid, 1, 5) FROM decennial_raw UNION SELECT substr(geoid, 1, 5) FROM survey_raw)
SELECT f.fips, f.fips IN (SELECT fips FROM counties) AS listed,
       f.fips IN (SELECT fips FROM ctl) AS has_controls,
       (SELECT count(DISTINCT geoid) FROM czones c WHERE c.fips = f.fips) AS census_zones,
       (SELECT count(DISTINCT geoid) FROM szones s WHERE s.fips = f.fips) AS survey_zones
FROM f WHERE f.fips IS NOT NULL
"""

DELIVERY_AUDIT_SQL = """
WITH s AS (SELECT * FROM survey_raw), d AS (SELECT * FROM decennial_raw),
s_c AS (SELECT substr(geoid, 1, 5) AS fips, count(*) AS rows, min(fetched_at) AS f0, max(fetched_at) AS f1
        FROM s GROUP BY 1),
s_d AS (SELECT substr(geoid, 1, 5) AS fips, count(*) AS dn FROM (SELECT DISTINCT * FROM s) GROUP BY 1),
s_k AS (SELECT geoid, variable, survey_year, count(DISTINCT fetched_at) AS nf,
               min(fetched_at) AS t0, max(fetched_at) AS t1 FROM s GROUP BY ALL),
s_v0 AS (SELECT k.geoid, k.variable, k.survey_year,
                list_sort(list(DISTINCT [CAST(x.estimate AS VARCHAR), CAST(x.moe AS VARCHAR)])) AS v
         FROM s_k k JOIN s x ON x.geoid = k.geoid AND x.variable = k.variable
              AND x.survey_year = k.survey_year AND x.fetched_at = k.t0 GROUP BY ALL),
s_v1 AS (SELECT k.geoid, k.variable, k.survey_year,
                list_sort(list(DISTINCT [CAST(x.estimate AS VARCHAR), CAST(x.moe AS VARCHAR)])) AS v
         FROM s_k k JOIN s x ON x.geoid = k.geoid AND x.variable = k.variable
              AND x.survey_year = k.survey_year AND x.fetched_at = k.t1 GROUP BY ALL),
s_r AS (SELECT substr(k.geoid, 1, 5) AS fips, count(*) FILTER (WHERE nf >= 2) AS redelivered,
               count(*) FILTER (WHERE nf >= 2 AND a.v IS DISTINCT FROM b.v) AS revised
        FROM s_k k JOIN s_v0 a USING (geoid, variable, survey_year) JOIN s_v1 b USING (geoid, variable, survey_year)
        GROUP BY 1),
d_c AS (SELECT substr(geoid, 1, 5) AS fips, count(*) AS rows, min(fetched_at) AS f0, max(fetched_at) AS f1
        FROM d GROUP BY 1),
d_d AS (SELECT substr(geoid, 1, 5) AS fips, count(*) AS dn FROM (SELECT DISTINCT * FROM d) GROUP BY 1),
d_k AS (SELECT geoid, variable, count(DISTINCT fetched_at) AS nf, min(fetched_at) AS t0,
               max(fetched_at) AS t1 FROM d GROUP BY ALL),
d_v0 AS (SELECT k.geoid, k.variable, list_sort(list(DISTINCT [CAST(x.value AS VARCHAR)])) AS v
         FROM d_k k JOIN d x ON x.geoid = k.geoid AND x.variable = k.variable AND x.fetched_at = k.t0 GROUP BY ALL),
d_v1 AS (SELECT k.geoid, k.variable, list_sort(list(DISTINCT [CAST(x.value AS VARCHAR)])) AS v
         FROM d_k k JOIN d x ON x.geoid = k.geoid AND x.variable = k.variable AND x.fetched_at = k.t1 GROUP BY ALL),
d_r AS (SELECT substr(k.geoid, 1, 5) AS fips, count(*) FILTER (WHERE nf >= 2) AS redelivered,
               count(*) FILTER (WHERE nf >= 2 AND a.v IS DISTINCT FROM b.v) AS revised
        FROM d_k k JOIN d_v0 a USING (geoid, variable) JOIN d_v1 b USING (geoid, variable) GROUP BY 1)
SELECT 'survey' AS source, c.fips, c.rows, c.rows - x.dn AS repeats, c.f0 AS first_fetch,
       c.f1 AS last_fetch, coalesce(r.redelivered, 0) AS redelivered, coalesce(r.revised, 0) AS revised
FROM s_c c JOIN s_d x USING (fips) LEFT JOIN s_r r USING (fips)
UNION ALL
SELECT 'census', c.fips, c.rows, c.rows - x.dn, c.f0, c.f1, coalesce(r.redelivered, 0), coalesce(r.revised, 0)
FROM d_c c JOIN d_d x USING (fips) LEFT JOIN d_r r USING (fips)
"""

_POINT = _BACKCAST + """,
est AS (SELECT geoid, fips, year, population FROM final)
"""

IMPLIED_PPHU_SQL = "WITH " + _POINT + """
SELECT h.geoid, h.fips, h.year, e.population / nullif(h.housing, 0) AS pphu
FROM hous h LEFT JOIN est e ON e.geoid = h.geoid AND e.year = h.year
"""

BACKCAST_SENSITIVITY_SQL = "WITH " + _BACKCAST + """
SELECT geoid, fips, year, population AS point, population_upper AS upper,
       population_upper - population AS diff,
       (population_upper - population) / nullif(population, 0) AS rel_diff
FROM final WHERE year < 2010
"""

ZONE_GROWTH_RATES_SQL = "WITH " + _POINT + """
SELECT c.geoid, c.fips, c.year, p.population AS previous, c.population AS current,
       c.population / nullif(p.population, 0) - 1 AS growth
FROM est c JOIN est p ON p.geoid = c.geoid AND p.year = c.year - 10
"""

FASTEST_GROWING_ZONES_SQL = "WITH " + _POINT + """,
w AS (SELECT a.geoid, a.fips, a.population AS p1940, b.population AS p2010, b.population / a.population AS ratio
      FROM est a JOIN est b ON a.geoid = b.geoid AND a.year = 1940 AND b.year = 2010
      WHERE a.population > 0 AND b.population IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY fips ORDER BY ratio DESC, geoid) AS INTEGER) AS rank FROM w)
SELECT fips, rank, geoid, p1940, p2010, ratio FROM r WHERE rank <= 10
"""

POPULATION_ROLLUP_SQL = "WITH " + _POINT + """
SELECT 'all' AS level, year, NULL::VARCHAR AS state_fp, NULL::VARCHAR AS fips, NULL::VARCHAR AS geoid,
       sum(population) AS population, count(*) AS zones, count(*) FILTER (WHERE population IS NULL) AS missing
FROM est GROUP BY year
UNION ALL
SELECT 'state', year, substr(fips, 1, 2), NULL, NULL, sum(population), count(*),
       count(*) FILTER (WHERE population IS NULL) FROM est GROUP BY year, substr(fips, 1, 2)
UNION ALL
SELECT 'county', year, NULL, fips, NULL, sum(population), count(*),
       count(*) FILTER (WHERE population IS NULL) FROM est GROUP BY year, fips
UNION ALL
SELECT 'zone', year, NULL, NULL, geoid, sum(population), count(*),
       count(*) FILTER (WHERE population IS NULL) FROM est GROUP BY year, geoid
"""

SUMMARIZE_ESTIMATES_SQL = "WITH " + _POINT + """
SELECT year, count(population) AS n, min(population) AS min,
       quantile_cont(population, 0.25) AS q1, quantile_cont(population, 0.5) AS median,
       avg(population) AS mean, quantile_cont(population, 0.75) AS q3, max(population) AS max
FROM est GROUP BY year
"""

VALIDATE_ESTIMATES_SQL = "WITH " + _POINT + """,
obs AS (SELECT DISTINCT geoid, year, population FROM zone_counts WHERE population IS NOT NULL),
pairs AS (SELECT e.fips, e.year, e.population - o.population AS err,
                 CASE WHEN o.population > 0 THEN abs(e.population - o.population) / o.population * 100 END AS ape
          FROM est e JOIN obs o ON o.geoid = e.geoid AND o.year = e.year WHERE e.population IS NOT NULL)
SELECT fips, year, count(*) AS zones, avg(err) AS mean_error, avg(ape) AS mape,
       quantile_cont(ape, 0.5) AS median_ape
FROM pairs GROUP BY fips, year
"""

CONSERVATION_AUDIT_SQL = "WITH " + _POINT + """,
cy AS (SELECT DISTINCT e.fips, y.year FROM est e CROSS JOIN vyears y),
ps AS (SELECT fips, year, sum(population) AS population_sum FROM est GROUP BY ALL),
hs AS (SELECT fips, year, sum(housing) AS housing_sum FROM hous GROUP BY ALL)
SELECT cy.fips, cy.year, c.housing AS counted_housing, hs.housing_sum, c.population AS counted_population,
       ps.population_sum,
       CASE WHEN hs.housing_sum IS NULL OR ps.population_sum IS NULL OR c.housing IS NULL
                 OR c.population IS NULL THEN NULL
            ELSE abs(hs.housing_sum - c.housing) <= 1e-6 * greatest(1, c.housing)
                 AND abs(ps.population_sum - c.population) <= 1e-6 * greatest(1, c.population) END AS balanced
FROM cy LEFT JOIN ctl c ON c.fips = cy.fips AND c.year = cy.year
LEFT JOIN hs ON hs.fips = cy.fips AND hs.year = cy.year
LEFT JOIN ps ON ps.fips = cy.fips AND ps.year = cy.year
"""

PROJECT_POPULATION_SQL = "WITH " + _POINT + """,
tr AS (SELECT geoid, CASE WHEN count(DISTINCT year) >= 2 THEN regr_intercept(population, year) END AS a,
              CASE WHEN count(DISTINCT year) >= 2 THEN regr_slope(population, year) END AS b
       FROM est WHERE population IS NOT NULL GROUP BY geoid),
z AS (SELECT DISTINCT e.geoid, e.fips, t.a, t.b FROM est e LEFT JOIN tr t USING (geoid)),
j AS (SELECT z.geoid, z.fips, p.series, p.year, p.population AS q,
             CASE WHEN z.b IS NOT NULL THEN greatest(0, z.a + z.b * p.year) END AS t
      FROM z JOIN (SELECT DISTINCT * FROM county_projections) p ON p.fips = z.fips),
s AS (SELECT fips, series, year, sum(t) AS s FROM j GROUP BY ALL)
SELECT j.geoid, j.fips, j.series, j.year, j.t * j.q / nullif(s.s, 0) AS population
FROM j JOIN s USING (fips, series, year)
"""

VALIDATE_HOUSING_SQL = "WITH " + _POINT + """,
obs AS (SELECT DISTINCT geoid, year, housing FROM zone_counts WHERE housing IS NOT NULL),
pairs AS (SELECT h.fips, h.year, h.housing - o.housing AS err,
                 CASE WHEN o.housing > 0 THEN abs(h.housing - o.housing) / o.housing * 100 END AS ape
          FROM hous h JOIN obs o ON o.geoid = h.geoid AND o.year = h.year WHERE h.housing IS NOT NULL)
SELECT fips, year, count(*) AS zones, avg(err) AS mean_error, avg(ape) AS mape,
       quantile_cont(ape, 0.5) AS median_ape
FROM pairs GROUP BY fips, year
"""
