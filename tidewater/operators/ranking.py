"""Top-k per group and exact quantiles that never put a whole group in one task.

A county or a census year can hold a third of all zones, so neither a window over the
group nor an exact ``percentile`` aggregate (which buffers every value of the group) is
safe at scale. Both helpers here reduce each group to a bounded candidate set first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int, rank: str = "rank",
          salt: str = "geoid", buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (a total order), with rank column ``rank``.

    Phase 1 keeps the top k of each (group, hash bucket of ``salt``); phase 2 ranks the at
    most k x ``buckets`` survivors per group. The result equals a plain ranking window.
    """
    b = F.pmod(F.xxhash64(F.col(salt)), F.lit(buckets))
    w1 = Window.partitionBy(*keys, "_b").orderBy(*order)
    first = (df.withColumn("_b", b).withColumn("_r1", F.row_number().over(w1))
               .where(F.col("_r1") <= k).drop("_b", "_r1"))
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return first.withColumn(rank, F.row_number().over(w2)).where(F.col(rank) <= k)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    names: list[str], accuracy: int = 100000) -> DataFrame:
    """Exact linear-interpolation quantiles (h = (n-1)q + 1) per group.

    1. A mergeable sketch (``percentile_approx``) brackets each needed order statistic
       within n/accuracy ranks.
    2. Values are counted per distinct value, so repeated values cost one row.
    3. Each bracket reaches on to the next distinct value on either side, as the ranks
       needed may lie one beside the sketch's. Only the values inside are gathered, with the
       count below them, and the order statistics are read off exactly. Groups of every size
       take this path; a statistic outside its bracket is an error.
    Returns keys, ``n`` and one column per name; all null (n = 0) for empty groups.
    """
    from tidewater.session import cut_lineage
    v = F.col(value).cast("double")
    # the projected column is read four times below; materialise it once
    base = cut_lineage(df.select(*keys, v.alias("_v")))
    counts = base.groupBy(*keys).agg(F.count("_v").alias("n"))
    vals = base.where(F.col("_v").isNotNull())
    # ranks needed: floor(h) and floor(h)+1 for each prob; bracket probabilities around them
    eps = 2.0 / accuracy
    lo_p = [max(0.0, q - eps) for q in probs]
    hi_p = [min(1.0, q + eps) for q in probs]
    sk = vals.groupBy(*keys).agg(
        F.percentile_approx("_v", lo_p + hi_p, accuracy).alias("_sk"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    m = len(probs)
    brackets = sk.select(*keys, *[
        F.struct(F.lit(i).alias("i"),
                 F.when(F.lit(lo_p[i]) <= 0, F.col("_min")).otherwise(F.col("_sk")[i]).alias("lo"),
                 F.when(F.lit(hi_p[i]) >= 1, F.col("_max")).otherwise(F.col("_sk")[m + i]).alias("hi"))
        .alias(f"_b{i}") for i in range(m)])
    brackets = brackets.select(*keys, F.explode(F.array(*[f"_b{i}" for i in range(m)])).alias("b"))
    brackets = brackets.select(*keys, "b.i", "b.lo", "b.hi")
    dv = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    j = dv.join(brackets, keys)
    below = j.groupBy(*keys, "i").agg(
        F.sum(F.when(F.col("_v") < F.col("lo"), F.col("_c")).otherwise(0)).alias("_under"),
        F.max(F.when(F.col("_v") < F.col("lo"), F.struct("_v", "_c"))).alias("_prev"),
        F.min(F.when(F.col("_v") > F.col("hi"), F.col("_v"))).alias("_next"))
    below = below.select(*keys, "i", F.col("_prev._v").alias("_from"), F.col("_next").alias("_to"),
                         (F.col("_under") - F.coalesce("_prev._c", F.lit(0))).alias("below"))
    cand = (j.join(below, keys + ["i"])
            .where((F.col("_v") >= F.coalesce("_from", "lo")) & (F.col("_v") <= F.coalesce("_to", "hi"))))
    # running count over the bounded candidate set of one group and bracket
    w = (Window.partitionBy(*keys, "i").orderBy("_v")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cand = cand.withColumn("_run", F.sum("_c").over(w)).join(counts, keys)
    q = F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1)
    h = (F.col("n") - 1) * q + 1
    fl = F.floor(h)
    upto = F.col("below") + F.col("_run")
    per = cand.groupBy(*keys, "i").agg(
        F.min(F.when(upto >= fl, F.col("_v"))).alias("_x0"),
        F.min(F.when(upto >= F.least(fl + 1, F.col("n")), F.col("_v"))).alias("_x1"),
        F.first(h - fl).alias("_frac"))
    missing = F.raise_error(F.lit("an order statistic lies outside its bracket")).cast("double")
    per = per.withColumns({"_x0": F.coalesce("_x0", missing), "_x1": F.coalesce("_x1", missing)})
    value_at = F.col("_x0") + F.col("_frac") * (F.col("_x1") - F.col("_x0"))
    wide = per.groupBy(*keys).agg(*[F.max(F.when(F.col("i") == i, value_at)).alias(nm)
                                   for i, nm in enumerate(names)])
    return counts.join(wide, keys, "left").select(*keys, "n", *names)
