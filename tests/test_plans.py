"""Plan checks: the back-cast and cell aggregates stay JVM-side, windows are partitioned,
and no unbounded group is gathered."""

from __future__ import annotations

import re

from tidewater import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_backcast_has_no_python_and_partitioned_windows(spark):
    plan = _plan(jobs.backcast_population(spark, data_dir("sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES)
    assert not re.search(r"Window \[[^\n]*\], \[\]", plan)


def test_ingest_reads_only_needed_columns(spark):
    plan = _plan(jobs.census_zones(spark, data_dir("sf0.001")))
    assert "name:string" not in plan
    assert "In(variable" in plan


def test_cell_aggregates_stay_in_the_jvm(spark):
    for name in ("binary_exposure", "zone_hypsometry", "cell_quality_audit", "classify_cells"):
        plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert not any(n in plan for n in PYTHON_NODES), name
        assert "CartesianProduct" not in plan
