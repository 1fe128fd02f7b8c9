"""DuckDB statements that state what the cleaning and back-cast jobs return.

They run over views named after the landed tables (``county_codes``, ``county_history``,
``decennial_raw``, ``survey_raw`` ...) and are written with joins and plain aggregates
instead of the window logic of the Spark jobs, so the tests compare two independent
derivations. Divisions use ``nullif`` so that undefined values are NULL as in the jobs.
"""

# Shared CTEs: cleaned county list, controls, current census and survey tables.
_CLEAN = r"""
cc AS (
  SELECT state,
         CASE WHEN length(state_fp) < 2 THEN lpad(state_fp, 2, '0') ELSE state_fp END AS state_fp,
         CASE WHEN length(county_fp) < 3 THEN lpad(county_fp, 3, '0') ELSE county_fp END AS county_fp,
         regexp_replace(county_name, '\s{2,}', ' ', 'g') AS county_name, class_fp
  FROM county_codes WHERE try_cast(state_fp AS INTEGER) <= 56),
counties AS (SELECT DISTINCT state_fp || county_fp AS fips FROM cc),
hist AS (SELECT DISTINCT * FROM county_history),
hist_ok AS (SELECT * FROM hist WHERE fips IN (SELECT fips FROM hist GROUP BY fips HAVING count(*) = 1)),
controls AS (
  UNPIVOT (SELECT fips,
             coalesce(h1940,0) AS h_1940, coalesce(h1950,0) AS h_1950, coalesce(h1960,0) AS h_1960,
             coalesce(h1970,0) AS h_1970, coalesce(h1980,0) AS h_1980, coalesce(h1990,0) AS h_1990,
             coalesce(h2000,0) AS h_2000, coalesce(h2010,0) AS h_2010,
             coalesce(p1940,0) AS p_1940, coalesce(p1950,0) AS p_1950, coalesce(p1960,0) AS p_1960,
             coalesce(p1970,0) AS p_1970, coalesce(p1980,0) AS p_1980, coalesce(p1990,0) AS p_1990,
             coalesce(p2000,0) AS p_2000, coalesce(p2010,0) AS p_2010
           FROM hist_ok)
  ON (h_1940, p_1940) AS '1940', (h_1950, p_1950) AS '1950', (h_1960, p_1960) AS '1960',
     (h_1970, p_1970) AS '1970', (h_1980, p_1980) AS '1980', (h_1990, p_1990) AS '1990',
     (h_2000, p_2000) AS '2000', (h_2010, p_2010) AS '2010'
  INTO NAME yr VALUE housing, population),
ctl AS (SELECT fips, CAST(yr AS INTEGER) AS year, housing, population FROM controls),
dec AS (SELECT * FROM decennial_raw
        WHERE regexp_full_match(geoid, '[0-9]{12}') AND substr(geoid, 1, 5) IN (SELECT fips FROM counties)),
dmax AS (SELECT geoid, variable, max(fetched_at) AS mf FROM dec GROUP BY ALL),
dwin AS (SELECT d.geoid, d.variable, d.fetched_at, min(value) AS lo, max(value) AS hi,
                count(value) AS nn, count(*) AS n
         FROM dec d JOIN dmax m ON d.geoid = m.geoid AND d.variable = m.variable AND d.fetched_at = m.mf
         GROUP BY ALL),
dcur AS (SELECT geoid, substr(geoid, 1, 5) AS fips, variable, lo AS value, fetched_at FROM dwin
         WHERE nn = 0 OR (nn = n AND lo = hi)),
sv AS (SELECT * FROM survey_raw
       WHERE regexp_full_match(geoid, '[0-9]{12}') AND substr(geoid, 1, 5) IN (SELECT fips FROM counties)
         AND variable IN ('B25034_001','B25034_002','B25034_003','B25034_004','B25034_005',
                          'B25034_006','B25034_007','B25034_008','B25034_009','B25034_010')),
smax AS (SELECT geoid, variable, survey_year, max(fetched_at) AS mf FROM sv GROUP BY ALL),
swin AS (SELECT s.geoid, s.variable, s.survey_year, s.fetched_at,
                min(estimate) AS elo, max(estimate) AS ehi, count(estimate) AS enn,
                min(moe) AS mlo, max(moe) AS mhi, count(moe) AS mnn, count(*) AS n
         FROM sv s JOIN smax m ON s.geoid = m.geoid AND s.variable = m.variable
              AND s.survey_year = m.survey_year AND s.fetched_at = m.mf
         GROUP BY ALL),
scur AS (SELECT geoid, substr(geoid, 1, 5) AS fips, variable, survey_year,
                CASE WHEN elo >= 0 THEN elo END AS estimate, CASE WHEN mlo >= 0 THEN mlo END AS moe,
                fetched_at
         FROM swin
         WHERE (enn = 0 OR (enn = n AND elo = ehi)) AND (mnn = 0 OR (mnn = n AND mlo = mhi))),
cz AS (SELECT geoid, substr(geoid, 1, 5) AS fips,
              max(CASE WHEN variable = 'H00010001' THEN value END) AS housing,
              max(CASE WHEN variable = 'P0010001' THEN value END) AS population,
              max(CASE WHEN variable = 'P0430001' THEN value END) AS group_quarters
       FROM dcur WHERE variable IN ('H00010001', 'P0010001', 'P0430001') GROUP BY geoid),
czones AS (SELECT *, (population - group_quarters) / nullif(housing, 0) AS pphu FROM cz),
vyears(year, var) AS (VALUES (1940, 'B25034_010'), (1950, 'B25034_009'), (1960, 'B25034_008'),
   (1970, 'B25034_007'), (1980, 'B25034_006'), (1990, 'B25034_005'), (2000, 'B25034_004'),
   (2010, 'B25034_003')),
szones AS (SELECT DISTINCT geoid, fips FROM scur WHERE survey_year = 2012),
vint AS (SELECT z.geoid, z.fips, y.year, s.estimate, s.moe, s.estimate + s.moe AS upper
         FROM szones z CROSS JOIN vyears y
         LEFT JOIN scur s ON s.geoid = z.geoid AND s.variable = y.var AND s.survey_year = 2012)
"""

CENSUS_ZONES_SQL = "WITH " + _CLEAN + """
SELECT geoid, fips, housing, population, group_quarters, pphu FROM czones
"""

SURVEY_VINTAGES_SQL = "WITH " + _CLEAN + """
SELECT geoid, fips, year, estimate, moe, upper FROM vint
"""

INGEST_DECENNIAL_SQL = "WITH " + _CLEAN + """
SELECT geoid, fips, variable, value, fetched_at FROM dcur
"""

INGEST_SURVEY_SQL = "WITH " + _CLEAN + """
SELECT geoid, fips, variable, survey_year, estimate, moe, fetched_at FROM scur
"""

LOAD_COUNTY_CONTROLS_SQL = "WITH " + _CLEAN + """
SELECT fips, year, housing, population FROM ctl
"""

LOAD_COUNTY_CODES_SQL = "WITH " + _CLEAN + """,
ranked AS (SELECT state_fp || county_fp AS fips, state, state_fp, county_fp, county_name, class_fp,
                  row_number() OVER (PARTITION BY state_fp || county_fp
                                     ORDER BY county_name ASC NULLS LAST, state ASC NULLS LAST,
                                              class_fp ASC NULLS LAST) AS rk
           FROM (SELECT DISTINCT * FROM cc))
SELECT fips, state, state_fp, county_fp, county_name, class_fp FROM ranked WHERE rk = 1
"""

# The back-cast chain, one CTE per step, cumulative stock by a self-join over years.
_BACKCAST = _CLEAN + r""",
stock AS (SELECT a.geoid, a.fips, a.year,
                 CASE WHEN count(b.estimate) = count(*) THEN sum(b.estimate) END AS stock,
                 CASE WHEN count(b.upper) = count(*) THEN sum(b.upper) END AS stock_upper
          FROM vint a JOIN vint b ON a.geoid = b.geoid AND b.year <= a.year GROUP BY ALL),
totals AS (SELECT fips, year,
                  CAST(CASE WHEN count(stock) = count(*) THEN sum(stock) END AS BIGINT) AS total,
                  CAST(CASE WHEN count(stock_upper) = count(*) THEN sum(stock_upper) END AS BIGINT) AS total_upper,
                  count(*) AS zones
           FROM stock GROUP BY ALL),
factors AS (SELECT t.fips, t.year, c.housing AS counted,
                   c.housing / nullif(t.total, 0) AS factor,
                   c.housing / nullif(t.total_upper, 0) AS factor_upper
            FROM totals t LEFT JOIN ctl c ON c.fips = t.fips AND c.year = t.year),
hous AS (SELECT s.geoid, s.fips, s.year, f.factor * s.stock AS housing,
                f.factor_upper * s.stock_upper AS housing_upper
         FROM stock s LEFT JOIN factors f ON f.fips = s.fips AND f.year = s.year),
cpphu AS (SELECT fips, year, population / nullif(housing, 0) AS pphu FROM ctl),
ratio AS (SELECT z.geoid, z.fips, z.pphu / nullif(c.pphu, 0) AS ratio
          FROM czones z LEFT JOIN cpphu c ON c.fips = z.fips AND c.year = 2010),
allzones AS (SELECT geoid, fips FROM szones UNION SELECT geoid, fips FROM czones),
seed AS (SELECT z.geoid, z.fips, y.year,
                h.housing * c.pphu * r.ratio AS seed,
                h.housing_upper * c.pphu * r.ratio AS seed_upper
         FROM allzones z CROSS JOIN (SELECT year FROM vyears WHERE year < 2010) y
         LEFT JOIN hous h ON h.geoid = z.geoid AND h.year = y.year
         LEFT JOIN ratio r ON r.geoid = z.geoid
         LEFT JOIN cpphu c ON c.fips = z.fips AND c.year = y.year),
ssum AS (SELECT fips, year, coalesce(sum(seed), 0) AS s, coalesce(sum(seed_upper), 0) AS s_upper
         FROM seed GROUP BY ALL),
raked AS (SELECT d.geoid, d.fips, d.year,
                 d.seed * c.population / nullif(s.s, 0) AS raked,
                 d.seed_upper * c.population / nullif(s.s_upper, 0) AS raked_upper
          FROM seed d JOIN ssum s ON s.fips = d.fips AND s.year = d.year
          LEFT JOIN ctl c ON c.fips = d.fips AND c.year = d.year),
final AS (SELECT geoid, fips, year, raked AS population, raked_upper AS population_upper FROM raked
          UNION ALL
          SELECT z.geoid, z.fips, 2010, CAST(c.population AS DOUBLE), CAST(c.population AS DOUBLE)
          FROM allzones z LEFT JOIN czones c ON c.geoid = z.geoid)
"""

CUMULATIVE_STOCK_SQL = "WITH " + _BACKCAST + """
SELECT geoid, fips, year, stock, stock_upper FROM stock
"""

COUNTY_STOCK_TOTALS_SQL = "WITH " + _BACKCAST + """
SELECT fips, year, total, total_upper, zones FROM totals
"""

ADJUSTMENT_FACTORS_SQL = "WITH " + _BACKCAST + """
SELECT fips, year, counted, factor, factor_upper FROM factors
"""

ALLOCATE_HOUSING_SQL = "WITH " + _BACKCAST + """
SELECT geoid, fips, year, housing, housing_upper FROM hous
"""

COUNTY_PPHU_SQL = "WITH " + _BACKCAST + """
SELECT fips, year, pphu FROM cpphu
"""

PPHU_RATIO_SQL = "WITH " + _BACKCAST + """
SELECT geoid, fips, ratio FROM ratio
"""

SEED_POPULATION_SQL = "WITH " + _BACKCAST + """
SELECT geoid, fips, year, seed, seed_upper FROM seed
"""

RAKE_TO_CONTROLS_SQL = "WITH " + _BACKCAST + """
SELECT geoid, fips, year, raked, raked_upper FROM raked
"""

BACKCAST_POPULATION_SQL = "WITH " + _BACKCAST + """
SELECT geoid, fips, year, population FROM final
"""

BACKCAST_UPPER_SQL = "WITH " + _BACKCAST + """
SELECT geoid, fips, year, population_upper AS population FROM final
"""
