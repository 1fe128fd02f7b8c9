"""Explicit schemas of every input and published table.

Inputs are read with these schemas instead of inferring them, so a landed file with a
drifted type fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CENSUS_YEARS = [1940, 1950, 1960, 1970, 1980, 1990, 2000, 2010]
BASE_YEAR = 2010


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The county list as landed: a headerless text file, every column read as text.
COUNTY_CODES = _s(
    ("state", StringType()),
    ("state_fp", StringType()),
    ("county_fp", StringType()),
    ("county_name", StringType()),
    ("class_fp", StringType()),
)

# Counted county totals, one row per county, a housing and a population column per census.
COUNTY_HISTORY = _s(
    ("fips", StringType()),
    *[(f"h{y}", LongType()) for y in CENSUS_YEARS],
    *[(f"p{y}", LongType()) for y in CENSUS_YEARS],
)

DECENNIAL_RAW = _s(
    ("geoid", StringType()),
    ("name", StringType()),
    ("variable", StringType()),
    ("value", LongType()),
    ("fetched_at", TimestampType()),
)

SURVEY_RAW = _s(
    ("geoid", StringType()),
    ("name", StringType()),
    ("variable", StringType()),
    ("estimate", LongType()),
    ("moe", LongType()),
    ("survey_year", IntegerType()),
    ("fetched_at", TimestampType()),
)

COUNTY_PROJECTIONS = _s(
    ("fips", StringType()),
    ("series", StringType()),
    ("year", IntegerType()),
    ("population", LongType()),
)

ZONE_COUNTS = _s(
    ("geoid", StringType()),
    ("year", IntegerType()),
    ("population", LongType()),
    ("housing", LongType()),
)

GRID_CELLS = _s(
    ("cell_id", LongType()),
    ("geoid", StringType()),
    ("grid_x", IntegerType()),
    ("grid_y", IntegerType()),
    ("elevation_m", DoubleType()),
    ("area_m2", IntegerType()),
    ("land_class", StringType()),
)

FLOOD_CURVE = _s(
    ("approach", StringType()),
    ("elevation_m", DoubleType()),
    ("probability", DoubleType()),
)

SLR_SCENARIOS = _s(("slr_ft", IntegerType()), ("year", IntegerType()))

# Published tables.
ESTIMATES = _s(
    ("geoid", StringType()),
    ("fips", StringType()),
    ("year", IntegerType()),
    ("population", DoubleType()),
)
