"""2010 census extracts: ingest, quarantine and the per-zone census table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import is_zone_key, parent_key, safe_div
from tidewater.operators.latest import agreed, flag_latest, latest_winners
from tidewater.sources.readers import scan_decennial

HOUSING = "H00010001"         # housing units
POPULATION = "P0010001"       # persons
GROUP_QUARTERS = "P0430001"   # persons in group quarters
CENSUS_VARIABLES = [HOUSING, POPULATION, GROUP_QUARTERS]

RAW_COLUMNS = ["geoid", "name", "variable", "value", "fetched_at"]
CENSUS_KEYS = ["geoid", "variable"]


def newest_decennial(raw: DataFrame, counties: DataFrame) -> DataFrame:
    """The newest delivery of each (geoid, variable); ``_conflict`` marks disagreeing rows.

    Rows of malformed zone keys or unlisted counties are dropped.
    """
    valid = scan_decennial(raw.where(is_zone_key("geoid")), counties)
    win = latest_winners(valid, CENSUS_KEYS, ["value"], cluster=["geoid"])
    return win.select("geoid", parent_key("geoid").alias("fips"), "variable", "value", "fetched_at", "_conflict")


def ingest_decennial(raw: DataFrame, counties: DataFrame) -> DataFrame:
    """Current census table: one row per (geoid, variable) with the newest delivery.

    Disagreeing winners are left out (see :func:`quarantine_decennial`).
    """
    return agreed(newest_decennial(raw, counties))


def quarantine_decennial(raw: DataFrame, counties: DataFrame) -> DataFrame:
    """Every distinct landed census row failing a check, with its first failing reason."""
    d = raw.select(*RAW_COLUMNS).distinct()
    keys = counties.select(F.col("fips").alias("_cfips"), F.lit(True).alias("_known"))
    d = (d.withColumn("_ok_key", is_zone_key("geoid"))
          .join(keys, parent_key("geoid") == F.col("_cfips"), "left"))
    checked = d.where(F.col("_ok_key") & F.col("_known").isNotNull())
    flagged = flag_latest(checked, ["geoid", "variable"], ["value"], cluster=["geoid"])
    flagged = flagged.withColumn(
        "reason", F.when(F.col("_conflict"), "conflict").when(F.col("value") < 0, "negative"))
    rejected = d.where(~F.col("_ok_key") | F.col("_known").isNull()).withColumn(
        "reason", F.when(~F.col("_ok_key"), "bad_geoid").otherwise("unknown_county"))
    return (rejected.select(*RAW_COLUMNS, "reason")
            .unionByName(flagged.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")))


def census_zones(current: DataFrame) -> DataFrame:
    """One 2010 row per zone: housing, population, group quarters and household size.

    ``pphu`` is (population - group quarters) / housing, null when undefined.
    """
    df = current.where(F.col("variable").isin(CENSUS_VARIABLES))
    z = df.groupBy("geoid").agg(
        F.max(F.when(F.col("variable") == HOUSING, F.col("value"))).alias("housing"),
        F.max(F.when(F.col("variable") == POPULATION, F.col("value"))).alias("population"),
        F.max(F.when(F.col("variable") == GROUP_QUARTERS, F.col("value"))).alias("group_quarters"),
    )
    return household_size(z.select("geoid", parent_key("geoid").alias("fips"), "housing",
                                   "population", "group_quarters"))


def household_size(df: DataFrame) -> DataFrame:
    """Add ``pphu`` = (population - group_quarters) / housing to a zone table."""
    return df.withColumn(
        "pphu", safe_div(F.col("population") - F.col("group_quarters"), "housing"))
