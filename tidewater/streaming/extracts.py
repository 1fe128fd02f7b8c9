"""Streaming ingest of census and survey extracts, newest delivery per key.

Files land in a folder in any order and any batch split. The stream validates each row
against the county list (a stream-static join), sends invalid rows to a quarantine log,
and logs per key of each batch the newest delivery time together with the range of values
delivered at that time:

    max(struct(fetched_at, value))            newest time, highest value at that time
    max(struct(fetched_at, -value))           lowest value at that time (negated)
    max(struct(fetched_at, value is null))    a null was delivered at that time

These are maxima, and so they can be taken again over the rows of all batches when the table
is read: an older row never replaces a newer one, a repeat changes nothing, and a late row
with a newer time wins whenever it lands. Winners disagree when the highest and lowest differ
or nulls mix with values; such keys are published as conflicts and left out of the current
table. The query checkpoint holds the progress, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from tidewater import schemas
from tidewater.functions import is_zone_key, parent_key
from tidewater.plans.survey import SURVEY_VARIABLES
from tidewater.streaming import changelog


def _newest(values: list[str]) -> list[Column]:
    aggs = []
    for v in values:
        c = F.col(v)
        aggs += [F.max(F.struct(F.col("fetched_at").alias("t"), c.alias("x"))).alias(f"_hi_{v}"),
                 F.max(F.struct(F.col("fetched_at").alias("t"), (-c).alias("x"))).alias(f"_lo_{v}"),
                 F.max(F.struct(F.col("fetched_at").alias("t"), c.isNull().alias("x"))).alias(f"_null_{v}"),
                 F.max(F.struct(F.col("fetched_at").alias("t"), c.isNotNull().alias("x"))).alias(f"_val_{v}")]
    return aggs


def _winners(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest rows as keys, values, fetched_at, conflict. ``rows`` are landed ones, or
    winners of several batches; a conflict among a batch's winners stays one."""
    earlier = F.col("conflict") if "conflict" in rows.columns else F.lit(False)
    agg = rows.groupBy(*keys).agg(*_newest(values), F.max(F.struct(F.col("fetched_at").alias("t"), earlier.alias("x"))).alias("_conflict"))
    ok = ~F.col("_conflict.x")
    for v in values:
        hi, lo = F.col(f"_hi_{v}.x"), -F.col(f"_lo_{v}.x")
        mixed = F.col(f"_null_{v}.x") & F.col(f"_val_{v}.x")
        agree = ~mixed & (hi.isNull() | (hi == lo))
        ok = ok & agree
    first = values[0]
    return agg.select(*keys, *[F.col(f"_hi_{v}.x").alias(v) for v in values],
                      F.col(f"_hi_{first}.t").alias("fetched_at"), (~ok).alias("conflict"))


CENSUS_STATE = StructType([
    StructField("geoid", StringType()), StructField("variable", StringType()),
    StructField("value", LongType()), StructField("fetched_at", TimestampType()),
    StructField("conflict", BooleanType())])

SURVEY_STATE = StructType([
    StructField("geoid", StringType()), StructField("variable", StringType()),
    StructField("survey_year", IntegerType()), StructField("estimate", LongType()),
    StructField("moe", LongType()), StructField("fetched_at", TimestampType()),
    StructField("conflict", BooleanType())])


def _start(spark: SparkSession, landing: str, schema: StructType, counties: DataFrame,
           keys: list[str], values: list[str], valid_extra: Column | None, table: str,
           quarantine: str, checkpoint: str, files_per_batch: int | None,
           available_now: bool) -> list[StreamingQuery]:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(landing)
    known = counties.select(F.col("fips").alias("_cfips"), F.lit(True).alias("_known"))
    checked = rows.join(known, parent_key("geoid") == F.col("_cfips"), "left")
    good = is_zone_key("geoid") & F.col("_known").isNotNull()
    if valid_extra is not None:
        good = good & valid_extra
    checked = checked.withColumn("_good", good)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(_winners(batch, keys, values), table, batch_id)

    q = (checked.where("_good").select(*keys, *values, "fetched_at").writeStream.foreachBatch(sink)
         .option("checkpointLocation", f"{checkpoint.rstrip('/')}/state"))
    bad = checked.where(~F.col("_good")).select(*[f.name for f in schema.fields])
    qb = (bad.writeStream.outputMode("append").format("parquet")
          .option("path", quarantine)
          .option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine"))
    if available_now:
        q, qb = q.trigger(availableNow=True), qb.trigger(availableNow=True)
    return [q.start(), qb.start()]


def start_census_stream(spark: SparkSession, landing: str, counties: DataFrame, table: str,
                        quarantine: str, checkpoint: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Stream census extracts from ``landing`` into the change log at ``table``; returns
    the state query and the quarantine query."""
    return _start(spark, landing, schemas.DECENNIAL_RAW, counties, ["geoid", "variable"],
                  ["value"], None, table, quarantine, checkpoint, files_per_batch, available_now)


def start_survey_stream(spark: SparkSession, landing: str, counties: DataFrame, table: str,
                        quarantine: str, checkpoint: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Stream survey extracts from ``landing`` into the change log at ``table``; returns
    the state query and the quarantine query."""
    valid = F.coalesce(F.col("variable").isin(SURVEY_VARIABLES), F.lit(False))
    return _start(spark, landing, schemas.SURVEY_RAW, counties,
                  ["geoid", "variable", "survey_year"], ["estimate", "moe"], valid, table,
                  quarantine, checkpoint, files_per_batch, available_now)


def census_table(spark: SparkSession, table: str) -> DataFrame:
    """Current census table from the change log: agreeing newest deliveries only."""
    cur = changelog.current(spark, table, CENSUS_STATE, lambda changes: _winners(changes, ["geoid", "variable"], ["value"]))
    return cur.where(~F.col("conflict")).select(
        "geoid", parent_key("geoid").alias("fips"), "variable", "value", "fetched_at")


def survey_table(spark: SparkSession, table: str) -> DataFrame:
    """Current survey table from the change log; sentinel values read as null."""
    cur = changelog.current(spark, table, SURVEY_STATE, lambda changes: _winners(
        changes, ["geoid", "variable", "survey_year"], ["estimate", "moe"]))
    return cur.where(~F.col("conflict")).select(
        "geoid", parent_key("geoid").alias("fips"), "variable", "survey_year",
        F.when(F.col("estimate") >= 0, F.col("estimate")).alias("estimate"),
        F.when(F.col("moe") >= 0, F.col("moe")).alias("moe"), "fetched_at")
