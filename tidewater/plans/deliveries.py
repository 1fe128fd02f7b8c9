"""Merge new deliveries of extracts into the stored census and survey tables.

A stored key changes only where a strictly later delivery won. A key whose newest rows disagree
is withdrawn from the table. It is remembered in a second table beside the first, with the time
of the disagreement, so that an older delivery that lands later can't bring it back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.latest import merge_winners
from tidewater.operators.reshape import union_extracts
from tidewater.plans.census import CENSUS_KEYS
from tidewater.plans.survey import SURVEY_KEYS
from tidewater.session import cut_lineage, shared_folder
from tidewater.sources.writers import replace_merged


def withdrawn_path(table: str) -> str:
    """Where the keys withdrawn from the table at ``table`` are kept."""
    return f"{table.rstrip('/')}.withdrawn"


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that an earlier run left at ``path``, or an empty one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_into(winners: DataFrame, keys: list[str], values: list[str], out: str) -> DataFrame:
    """Merge ``winners`` into the table at ``out`` and return the merged rows, as described at
    :func:`tidewater.operators.latest.merge_winners`. Merging the same rows again, also after a
    stop, leaves the same tables."""
    spark = winners.sparkSession
    shared_folder(spark)  # the merged rows must outlast the tables that they replace
    table = winners.drop("_conflict")
    merged = cut_lineage(merge_winners(winners, keys, values, _stored(spark, out, table.schema),
                                       _stored(spark, withdrawn_path(out), table.schema)))
    replace_merged(merged.where("_conflict").select(*table.columns), withdrawn_path(out))
    replace_merged(merged.where("not _conflict").select(*table.columns), out)
    return merged


def _actions(source: str, merged: DataFrame, value: str, moe: Column, old_moe: Column, survey_year: Column) -> DataFrame:
    """What the merge did to each delivered key that was stored before it or is stored now."""
    new_value, old_value = F.when(~F.col("_conflict"), F.col(value)), F.col(f"_old.{value}")
    new_moe = F.when(~F.col("_conflict"), moe)
    same = old_value.eqNullSafe(new_value) & old_moe.eqNullSafe(new_moe)
    action = (F.when(F.col("_old").isNull(), "inserted").when(F.col("_conflict"), "withdrawn")
              .when(same, "confirmed").otherwise("changed"))
    return (merged.where(F.col("_delivered") & (F.col("_old").isNotNull() | ~F.col("_conflict")))
            .select(F.lit(source).alias("source"), "geoid", "variable", survey_year.cast("int").alias("survey_year"),
                    action.alias("action"), old_value.alias("old_value"), new_value.alias("new_value"),
                    old_moe.alias("old_moe"), new_moe.alias("new_moe")))


def merge_extracts(survey_winners: DataFrame, census_winners: DataFrame, survey_out: str, census_out: str) -> DataFrame:
    """Merge a batch into both stored tables and list what happened to its keys."""
    survey = merge_into(survey_winners, SURVEY_KEYS, ["estimate", "moe"], survey_out)
    census = merge_into(census_winners, CENSUS_KEYS, ["value"], census_out)
    none = F.lit(None).cast("long")
    return union_extracts([_actions("survey", survey, "estimate", F.col("moe"), F.col("_old.moe"), F.col("survey_year")),
                           _actions("census", census, "value", none, none, none)])
