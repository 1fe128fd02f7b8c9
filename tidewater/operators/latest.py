"""Latest-delivery resolution for re-delivered extracts.

Extracts land per county and may be re-delivered later with revised values. For each key
the rows with the greatest delivery time win; exact repeats count once; winners that
disagree make the key a conflict, which the ingest leaves out and quarantines.

All windows partition by ``cluster`` (a prefix of the key, the zone), so the window, the
per-key aggregate and any later per-zone aggregate share one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _agree(values: list[str]) -> Column:
    """Among the winning rows of a key, every value column holds one value (nulls too)."""
    conds = []
    for v in values:
        nn, n = F.col(f"_nn_{v}"), F.col("_n")
        conds.append((nn == 0) | ((nn == n) & (F.col(f"_lo_{v}") == F.col(f"_hi_{v}"))))
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def flag_latest(df: DataFrame, keys: list[str], values: list[str], ts: str = "fetched_at",
                cluster: list[str] | None = None) -> DataFrame:
    """Add ``_latest`` (row is among its key's newest rows) and ``_conflict`` (those rows
    disagree on any of ``values``) to every row of ``df``."""
    if cluster:
        df = df.repartition(*cluster)
    w = Window.partitionBy(*keys)
    df = df.withColumn("_latest", F.col(ts) == F.max(ts).over(w))
    aggs = [F.count(F.when(F.col("_latest"), F.lit(1))).over(w).alias("_n")]
    for v in values:
        lv = F.when(F.col("_latest"), F.col(v))
        aggs += [F.min(lv).over(w).alias(f"_lo_{v}"), F.max(lv).over(w).alias(f"_hi_{v}"),
                 F.count(lv).over(w).alias(f"_nn_{v}")]
    df = df.select("*", *aggs)
    df = df.withColumn("_conflict", F.col("_latest") & ~_agree(values))
    return df.drop("_n", *[f"_{p}_{v}" for v in values for p in ("lo", "hi", "nn")])


def latest_winners(df: DataFrame, keys: list[str], values: list[str], ts: str = "fetched_at",
                   cluster: list[str] | None = None) -> DataFrame:
    """One row per key holding the newest delivery; ``_conflict`` marks disagreeing winners.

    Returned columns: ``keys``, ``values``, ``ts`` and ``_conflict``. Rows are summed up per key
    and delivery, then the newest delivery is taken: two hash aggregates after one exchange.
    """
    if cluster:
        df = df.repartition(*cluster)
    parts = ["_n", *[f"_{p}_{v}" for v in values for p in ("lo", "hi", "nn")]]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for v in values:
        aggs += [F.min(v).alias(f"_lo_{v}"), F.max(v).alias(f"_hi_{v}"), F.count(v).alias(f"_nn_{v}")]
    newest = (df.groupBy(*keys, ts).agg(*aggs)
              .groupBy(*keys).agg(F.max(ts).alias("_ts"), *[F.max_by(p, ts).alias(p) for p in parts]))
    return newest.select(*keys, *[F.col(f"_lo_{v}").alias(v) for v in values], F.col("_ts").alias(ts),
                         (~_agree(values)).alias("_conflict"))


def agreed(winners: DataFrame) -> DataFrame:
    """The winners that agree."""
    return winners.where(~F.col("_conflict")).drop("_conflict")


def merge_winners(winners: DataFrame, keys: list[str], values: list[str], stored: DataFrame,
                  withdrawn: DataFrame, ts: str = "fetched_at") -> DataFrame:
    """New ``winners`` merged into the ``stored`` table and the keys ``withdrawn`` from it.

    A key changes only where a strictly later delivery won. One row per key: the columns of
    ``winners``, where ``_conflict`` marks keys that are withdrawn now; ``_old``, the values that
    were stored; and ``_delivered``, whether the key is among the winners. All rows meet in one
    aggregate.
    """
    both = winners.withColumn("_known", F.lit(False))
    for known, conflict in ((stored, False), (withdrawn, True)):
        both = both.unionByName(known.withColumns({"_conflict": F.lit(conflict), "_known": F.lit(True)}))
    rest = [c for c in winners.columns if c not in keys]
    was_stored = F.col("_known") & ~F.col("_conflict")
    return (both.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.struct(ts, "_known")).alias("_row"),
                 F.max(F.when(was_stored, F.struct(*values))).alias("_old"), F.bool_or(~F.col("_known")).alias("_delivered"))
            .select(*keys, "_row.*", "_old", "_delivered").select(*winners.columns, "_old", "_delivered"))
