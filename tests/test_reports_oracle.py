"""Quarantine, survey, audit and back-cast report jobs agree with DuckDB statements."""

from __future__ import annotations

import pytest

from tidewater import jobs
from tidewater.plans import report_sql as R
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("quarantine_decennial_rows", R.QUARANTINE_DECENNIAL_SQL,
     ["geoid", "variable", "fetched_at", "value", "name"]),
    ("quarantine_survey_rows", R.QUARANTINE_SURVEY_SQL,
     ["geoid", "variable", "survey_year", "fetched_at", "estimate", "moe", "name"]),
    ("unmatched_zones", R.UNMATCHED_ZONES_SQL, ["geoid"]),
    ("survey_wide_table", R.SURVEY_WIDE_TABLE_SQL, ["geoid"]),
    ("survey_reliability", R.SURVEY_RELIABILITY_SQL, ["geoid"]),
    ("vintage_profile", R.VINTAGE_PROFILE_SQL, ["fips", "built"]),
    ("survey_release_diff", R.SURVEY_RELEASE_DIFF_SQL, ["geoid", "variable"]),
    ("county_history_check", R.COUNTY_HISTORY_CHECK_SQL, ["fips", "problem", "year", "column"]),
    ("county_coverage_audit", R.COUNTY_COVERAGE_AUDIT_SQL, ["fips"]),
    ("delivery_audit", R.DELIVERY_AUDIT_SQL, ["source", "fips"]),
    ("implied_pphu", R.IMPLIED_PPHU_SQL, ["geoid", "year"]),
    ("backcast_sensitivity", R.BACKCAST_SENSITIVITY_SQL, ["geoid", "year"]),
    ("zone_growth_rates", R.ZONE_GROWTH_RATES_SQL, ["geoid", "year"]),
    ("fastest_growing_zones", R.FASTEST_GROWING_ZONES_SQL, ["fips", "rank"]),
    ("population_rollup", R.POPULATION_ROLLUP_SQL, ["level", "year", "state_fp", "fips", "geoid"]),
    ("summarize_estimates", R.SUMMARIZE_ESTIMATES_SQL, ["year"]),
    ("validate_estimates", R.VALIDATE_ESTIMATES_SQL, ["fips", "year"]),
    ("validate_housing", R.VALIDATE_HOUSING_SQL, ["fips", "year"]),
    ("conservation_audit", R.CONSERVATION_AUDIT_SQL, ["fips", "year"]),
    ("project_population", R.PROJECT_POPULATION_SQL, ["geoid", "series", "year"]),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, sql, keys):
    root = data_dir(folder)
    rel = 1e-6 if name == "project_population" else 1e-9
    assert_same(getattr(jobs, name)(spark, root), duck(sql, root), keys, rel=rel)
