"""Cell-level exposure jobs agree with independent DuckDB statements."""

from __future__ import annotations

import pytest

from tidewater import jobs
from tidewater.plans import exposure_sql as R
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("binary_exposure", R.BINARY_EXPOSURE_SQL, ["geoid", "approach"]),
    ("classify_cells", R.CLASSIFY_CELLS_SQL, ["cell_id"]),
    ("flood_probability", R.FLOOD_PROBABILITY_SQL, ["cell_id", "approach"]),
    ("zone_hypsometry", R.ZONE_HYPSOMETRY_SQL, ["geoid", "band_low_m"]),
    ("cell_quality_audit", R.CELL_QUALITY_AUDIT_SQL, ["geoid"]),
    ("ingest_grid_cells", R.INGEST_GRID_CELLS_SQL, ["cell_id"]),
    ("expected_exposed_population", R.EXPECTED_EXPOSED_POPULATION_SQL, ["geoid", "approach"]),
    ("probability_typology", R.PROBABILITY_TYPOLOGY_SQL, ["geoid", "class"]),
    ("approach_comparison", R.APPROACH_COMPARISON_SQL, ["fips", "approach"]),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, sql, keys):
    root = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, root), duck(sql, root), keys)
