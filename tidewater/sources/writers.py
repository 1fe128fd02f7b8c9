"""Writers of the published tables.

Tables are written with ``mode("overwrite")`` so that a rerun after a stop replaces the
output instead of appending to a half-written one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing the whole table that is there, also where the session
    overwrites partitions only."""
    writer = df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_merged(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` by ``df``, which may read that same table.

    The result is first written beside the table, and removed from there at the end. A run that
    stops while the table is being replaced leaves the whole result in that folder.
    """
    spark = df.sparkSession
    beside = f"{path.rstrip('/')}.merged-{uuid.uuid4().hex}"
    df.write.parquet(beside)
    replace_table(spark.read.schema(df.schema).parquet(beside), path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(beside)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def write_estimates(df: DataFrame, path: str, null_value: str = "NA") -> None:
    """Write a wide estimates table as delimited text with a header, nulls as ``NA``."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("nullValue", null_value)
       .option("emptyValue", "")
       .csv(path))
