"""Results between steps, kept where every executor finds them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import shared_folder


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Executors keep the shuffle files of a step until Spark's driver has collected the objects
    that stand for it. It rarely needs to, having little to do, so it is asked to here: otherwise
    the files of all steps of a long job would pile up on the executors' disks.
    """
    shared_folder(df.sparkSession)
    result = df.checkpoint()
    df.sparkSession.sparkContext._jvm.System.gc()
    return result
