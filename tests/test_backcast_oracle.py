"""The cleaning and back-cast jobs agree with independent DuckDB statements."""

from __future__ import annotations

import pytest

from tidewater import jobs
from tidewater.plans import backcast_sql as R
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("load_county_codes", R.LOAD_COUNTY_CODES_SQL, ["fips"]),
    ("load_county_controls", R.LOAD_COUNTY_CONTROLS_SQL, ["fips", "year"]),
    ("ingest_decennial_extracts", R.INGEST_DECENNIAL_SQL, ["geoid", "variable"]),
    ("ingest_survey_extracts", R.INGEST_SURVEY_SQL, ["geoid", "variable", "survey_year"]),
    ("census_zones", R.CENSUS_ZONES_SQL, ["geoid"]),
    ("survey_vintages", R.SURVEY_VINTAGES_SQL, ["geoid", "year"]),
    ("cumulative_stock", R.CUMULATIVE_STOCK_SQL, ["geoid", "year"]),
    ("county_stock_totals", R.COUNTY_STOCK_TOTALS_SQL, ["fips", "year"]),
    ("adjustment_factors", R.ADJUSTMENT_FACTORS_SQL, ["fips", "year"]),
    ("allocate_housing", R.ALLOCATE_HOUSING_SQL, ["geoid", "year"]),
    ("county_pphu", R.COUNTY_PPHU_SQL, ["fips", "year"]),
    ("pphu_ratio", R.PPHU_RATIO_SQL, ["geoid"]),
    ("seed_population", R.SEED_POPULATION_SQL, ["geoid", "year"]),
    ("rake_to_controls", R.RAKE_TO_CONTROLS_SQL, ["geoid", "year"]),
    ("backcast_population", R.BACKCAST_POPULATION_SQL, ["geoid", "year"]),
    ("backcast_upper", R.BACKCAST_UPPER_SQL, ["geoid", "year"]),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, sql, keys):
    root = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, root), duck(sql, root), keys)
