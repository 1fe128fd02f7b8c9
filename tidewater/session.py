"""Session helpers: time zone, adaptive execution and the checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, or None.

    The cluster names this folder; the library never invents one. When it is set, it
    is also registered as the context's checkpoint folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        return None
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared checkpoint folder.

    Used between the levels of iterative jobs and after per-zone tables, so that a lost
    executor recomputes from the last checkpoint instead of replaying the whole chain.
    Without a checkpoint folder the plan is returned unchanged: results are the same,
    only the lineage stays long.
    """
    if checkpoint_dir(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder. Only a session on this machine alone gets a new temporary
    one where none is set; on a cluster that would scatter a table over the executors' disks."""
    path = checkpoint_dir(spark)
    if path is None:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        spark.conf.set(CHECKPOINT_CONF, tempfile.mkdtemp(prefix="run-"))
        path = checkpoint_dir(spark)
    return path


def recommended_conf() -> dict[str, str]:
    """Settings the jobs assume.

    UTC timestamps; adaptive execution, which coalesces small shuffle partitions, splits
    skewed join partitions and broadcasts per-county tables once their measured size
    allows; and input splits and shuffle partitions of about 256 MB, so a task's share of a
    large scan or shuffle fits comfortably in executor memory.
    Size ``spark.sql.shuffle.partitions`` to the cluster (total shuffle bytes / 256 MB);
    adaptive execution coalesces from there.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
