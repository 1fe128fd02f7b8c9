"""Run the published jobs in order and write their tables into a warehouse folder.

    python -m tidewater.pipeline --input <landed tables> --warehouse <folder> \\
        [--checkpoint-dir <shared folder>] [--only estimates,exposure]

Rerunning after a stop replaces every table, but for the census and survey tables: landed
extracts are merged into them, so a later run may read new deliveries alone. The
estimates and exposure tables are partitioned by county (``fips``), which lets
:mod:`tidewater.plans.refresh` replace single counties later.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater import jobs
from tidewater.session import recommended_conf

Job = Callable[..., DataFrame]

# table name -> job writing it (in dependency order of the inputs they read)
PUBLISHED: dict[str, Job] = {
    "counties": jobs.load_county_codes,
    "controls": jobs.load_county_controls,
    "control_conflicts": jobs.control_conflicts,
    "census": jobs.ingest_decennial_extracts,
    "census_quarantine": jobs.quarantine_decennial_rows,
    "survey": jobs.ingest_survey_extracts,
    "survey_quarantine": jobs.quarantine_survey_rows,
    "cells": jobs.ingest_grid_cells,
    "cells_quarantine": jobs.quarantine_grid_cells,
    "estimates": jobs.backcast_population,
    "estimates_upper": jobs.backcast_upper,
    "exposure": jobs.zone_exposure_typology,
    "county_exposure": jobs.exposure_summary,
}


def run(spark: SparkSession, root: str, warehouse: str, only: list[str] | None = None) -> list[str]:
    """Write the selected published tables (all by default); returns the names written."""
    done = []
    base = warehouse.rstrip("/")
    for name, job in PUBLISHED.items():
        if only and name not in only:
            continue
        job(spark, root, out=f"{base}/{name}")
        done.append(name)
    if not only or "export" in only:
        jobs.backcast_wide_export(spark, root, out=f"{base}/export")
        done.append("export")
    return done


def session(checkpoint_dir: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName("tidewater")
    for k, v in recommended_conf().items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--input", required=True, help="folder of landed tables (<name>.parquet)")
    ap.add_argument("--warehouse", required=True, help="folder the published tables go to")
    ap.add_argument("--checkpoint-dir", help="shared checkpoint folder, used when the session has none")
    ap.add_argument("--only", help="comma-separated table names")
    a = ap.parse_args(argv)
    spark = session(a.checkpoint_dir)
    only = a.only.split(",") if a.only else None
    for name in run(spark, a.input, a.warehouse, only):
        print(f"wrote {name}")


if __name__ == "__main__":
    main()
