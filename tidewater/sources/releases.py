"""Releases: several tables that are published together or not at all.

Each release is a folder of its own below one place. Its tables are written and checked first; an
empty marker file, created last and in one step, makes it the current one. Readers take the newest
marked release, so they see all old tables or all new ones. A run that stops or fails a check leaves
an unmarked folder that nobody reads. Earlier releases stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "PUBLISHED"


class ReleaseRejected(ValueError):
    """A table failed a check; the previous release is still the current one."""


def _file(spark: SparkSession, path: str):
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), file


def current_release(spark: SparkSession, place: str) -> str | None:
    """Folder of the newest published release below ``place``, or None."""
    files, pattern = _file(spark, f"{place.rstrip('/')}/release-*/{MARKER}")
    return max((found.getPath().getParent().toString() for found in files.globStatus(pattern) or []), default=None)


def publish_tables(tables: dict[str, DataFrame], place: str, check: Callable[[dict[str, DataFrame]], str | None],
                   manifest: Callable[[dict[str, DataFrame]], DataFrame]) -> DataFrame:
    """Write ``tables`` as one release below ``place`` and return its manifest.

    ``check`` gets the tables as written and returns what is wrong with them, if anything;
    ``manifest`` describes them and is kept with the release.
    """
    spark = next(iter(tables.values())).sparkSession
    last = current_release(spark, place)
    number = int(last.rsplit("/", 1)[1].split("-")[1]) + 1 if last else 1
    folder = f"{place.rstrip('/')}/release-{number:08d}-{uuid.uuid4().hex}"

    def written(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    stored = {name: written(name, df) for name, df in tables.items()}
    if fault := check(stored):
        raise ReleaseRejected(fault)
    summary = written("manifest", manifest(stored))
    files, marker = _file(spark, f"{folder}/{MARKER}")
    files.create(marker, False).close()
    return summary
