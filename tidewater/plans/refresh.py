"""Incremental refresh of published tables after new deliveries land.

Both published tables are partitioned by county (``fips``), and the back-cast and the
exposure of a zone depend only on its own county's inputs, so a refresh recomputes the
affected counties alone and replaces just their partitions (dynamic partition
overwrite). Other counties' files are never touched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tidewater.catalog import Tables
from tidewater.functions import parent_key
from tidewater.plans import backcast as bc
from tidewater.plans import exposure as ex
from tidewater.schemas import ESTIMATES
from tidewater.session import cut_lineage

DEFAULT_CUTOFF = dt.datetime(2013, 2, 15, tzinfo=dt.timezone.utc)


def write_partitions(df: DataFrame, path: str) -> None:
    """Replace the fips partitions present in ``df``; leave the others as they are.

    Counties are brought together first, or each task would write a file for every county it
    holds a zone of. Those too large for one task are split."""
    (df.hint("rebalance", "fips").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("fips").parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a fips-partitioned table with an explicit schema (keys stay text)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def delivered_since(df: DataFrame, since: dt.datetime) -> DataFrame:
    return df.where(F.col("fetched_at") >= F.lit(since).cast("timestamp"))


def affected_counties(t: Tables, since: dt.datetime) -> DataFrame:
    """Counties with any survey or census row delivered at or after ``since``."""
    s = delivered_since(t.survey_raw(), since).select(parent_key("geoid").alias("fips"))
    d = delivered_since(t.decennial_raw(), since).select(parent_key("geoid").alias("fips"))
    return s.unionByName(d).distinct()


def _only(df: DataFrame, counties: DataFrame) -> DataFrame:
    keys = counties.select(F.col("fips").alias("_afips"))
    return df.join(keys, parent_key("geoid") == F.col("_afips"), "left_semi")


def backcast_counties(t: Tables, counties: DataFrame) -> DataFrame:
    """Point back-cast of the listed counties only (their inputs are county-local)."""
    frames = dict(t.frames)
    frames["survey_raw"] = _only(t.survey_raw(), counties)
    frames["decennial_raw"] = _only(t.decennial_raw(), counties)
    sub = Tables(t.spark, t.root, frames)
    b = bc.Backcast(sub.survey(), sub.census_zones(), sub.controls())
    return b.population().select("geoid", "fips", "year", "population")


def refresh_backcast(t: Tables, path: str, since: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Recompute the counties with deliveries since ``since`` and replace their partitions
    of the estimates table at ``path``; returns the refreshed table."""
    counties = cut_lineage(affected_counties(t, since))
    fresh = cut_lineage(backcast_counties(t, counties))
    write_partitions(fresh, path)
    stored = read_partitioned(t.spark, path, ESTIMATES)
    # at most one row per county: those whose zones all vanished keep no estimates
    gone = (stored.select("fips").distinct().join(counties, "fips", "left_semi")
            .join(fresh.select("fips").distinct(), "fips", "left_anti").collect())
    for row in gone:
        fresh.drop("fips").limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/fips={row['fips']}")
    return read_partitioned(t.spark, path, ESTIMATES)


EXPOSURE = StructType([
    StructField("geoid", StringType()), StructField("fips", StringType()),
    StructField("slr_ft", IntegerType()), StructField("year", IntegerType()),
    StructField("population", LongType()), StructField("loss", DoubleType()),
    StructField("inundated", DoubleType()), StructField("direct", DoubleType()),
    StructField("indirect", DoubleType())])
EXPOSURE_COLUMNS = EXPOSURE.fieldNames()


def refresh_exposure(t: Tables, path: str, since: dt.datetime = DEFAULT_CUTOFF,
                     tide_ft: int = ex.DEFAULT_TIDE_FT) -> DataFrame:
    """Recompute exposure of zones with census deliveries since ``since`` from the stored
    land loss (cells did not change) and the current census, and replace the partitions
    of their counties in the exposure table at ``path``; returns the refreshed table."""
    spark = t.spark
    stored = read_partitioned(spark, path, EXPOSURE)
    zones = delivered_since(t.decennial_raw(), since).select("geoid").distinct()
    counties = zones.select(parent_key("geoid").alias("fips")).distinct()
    part = stored.join(counties, "fips", "left_semi")
    hit = part.join(zones, "geoid", "left_semi")
    loss = hit.select("geoid", "slr_ft", "loss")
    fresh = ex.zone_typology(loss, t.census_zones(), t.scenarios(), tide_ft).select(*EXPOSURE_COLUMNS)
    keep = part.join(zones, "geoid", "left_anti")
    # the merge reads the table it replaces, so stage it first; folders starting with an
    # underscore are not part of the table for Spark's readers
    staging = f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    keep.unionByName(fresh).write.mode("overwrite").parquet(staging)
    write_partitions(read_partitioned(spark, staging, EXPOSURE), path)
    _remove(spark, staging)
    return read_partitioned(spark, path, EXPOSURE)


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder this job wrote itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
