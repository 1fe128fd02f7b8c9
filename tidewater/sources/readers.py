"""Readers with explicit schemas.

Every reader takes the path of the landed data and a format. Parquet is the default; the
county list and the county totals can also arrive as delimited text, which is read with
the same schema (the county list without a header, every column as text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater import schemas


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               header: bool = False) -> DataFrame:
    """Read ``path`` with an explicit ``schema``; columns are selected and cast by name."""
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    else:
        reader = spark.read.schema(schema).option("header", header)
        if fmt == "tsv":
            reader = reader.option("sep", "\t")
            fmt = "csv"
        df = reader.format(fmt).load(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_county_codes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The county list with every column as text (headerless when delimited)."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return df.select([F.col(f.name).cast("string").alias(f.name)
                          for f in schemas.COUNTY_CODES.fields])
    return read_table(spark, path, schemas.COUNTY_CODES, fmt, header=False)


def read_controls(spark: SparkSession, path: str, fmt: str = "parquet",
                  header: bool = True) -> DataFrame:
    """Counted county totals, wide, one row per county as landed."""
    return read_table(spark, path, schemas.COUNTY_HISTORY, fmt, header=header)


def read_decennial_extracts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.DECENNIAL_RAW)


def read_survey_extracts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.SURVEY_RAW)


def read_county_projections(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.COUNTY_PROJECTIONS)


def read_zone_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.ZONE_COUNTS)


def read_grid_cells(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.GRID_CELLS)


def read_flood_curve(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.FLOOD_CURVE)


def read_scenarios(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.SLR_SCENARIOS)


def _county_semi(df: DataFrame, counties: DataFrame | None) -> DataFrame:
    if counties is None:
        return df
    keys = counties.select(F.col("fips").alias("_fips")).distinct()
    return df.join(keys, F.substring("geoid", 1, 5) == F.col("_fips"), "left_semi")


def scan_decennial(df: DataFrame, counties: DataFrame | None = None,
                   variables: list[str] | None = None) -> DataFrame:
    """Rows of the census extracts ``df`` of the listed counties and variables.

    The variable filter is pushed into the parquet scan; the county list is applied as a
    semi join, which adaptive execution broadcasts when the list is small.
    """
    if variables:
        df = df.where(F.col("variable").isin(variables))
    return _county_semi(df, counties)


def scan_survey(df: DataFrame, counties: DataFrame | None = None,
                year: int | None = 2012, variables: list[str] | None = None) -> DataFrame:
    """Rows of the survey extracts ``df`` of the listed counties, optionally one release and a
    variable list."""
    cond: Column | None = None
    if year is not None:
        cond = F.col("survey_year") == year
    if variables:
        v = F.col("variable").isin(variables)
        cond = v if cond is None else cond & v
    if cond is not None:
        df = df.where(cond)
    return _county_semi(df, counties)
