"""Shards that all carry the corpus's mixture of sources: proportional stratified interleaving.

Rows are shuffled by a seeded hash within their source. A row's fractional rank is its rank
there over the size of its source, so every stretch of the order by fractional rank holds
each source in its overall share. Cutting that order into equal runs gives the shards.

No source is ever ranked in one task. Ranks are counted per slice of the hash range, and
slices are put in place by running sums over small tables of counts. The order by fractional
rank is built the same way.

Defined results for odd input: a null text counts one byte; a null source is a source of its
own; rows equal in every used column are interchangeable and get places of their own; an
empty table gives no rows. Other columns ride along in a struct if asked for, so their names
can't clash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slices of the hash range and of the fractional ranks. Each is ranked by itself, so a
#: slice holds 1/4096 of a source or of the corpus.
SLICES = 4096


def _placed(rows: DataFrame, group: list[str], order: list[str], place: str) -> DataFrame:
    """``rows`` with their 0-based place in the order by ``slice`` and ``order``, and the
    number of rows, within each ``group``."""
    counts = rows.groupBy(*group, "slice").agg(F.count(F.lit(1)).alias("held"))
    whole = Window.partitionBy(*group)
    before = counts.select(
        *group, "slice",
        (F.sum("held").over(whole.orderBy("slice")) - F.col("held")).alias("before"),
        F.sum("held").over(whole).alias(f"{place}_of"))
    own = Window.partitionBy(*group, "slice").orderBy(*order)
    return (rows.withColumn("own", F.row_number().over(own) - 1)
            .join(before, [*group, "slice"])
            .withColumn(place, F.col("before") + F.col("own")).drop("before", "own", "slice"))


def interleave(docs: DataFrame, n_shards: int, *, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source", carry: bool = False) -> DataFrame:
    """Assign every row to a shard: ``doc_id, source, size, text_crc32, shard, slot``.

    Shards differ by at most one row; slots count from 0 within a shard. ``size`` is the
    text's length in UTF-8 bytes plus one. With ``carry``, the struct ``row`` holds the
    whole input row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        # marked, so that null and empty differ and joins need no null-safe comparison
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("stratum"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        *([F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")] if carry else []))
    rows = rows.withColumn("shuffle", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"))
    tie = ["shuffle", "doc_id", "text_crc32", "size"]
    rows = _placed(rows.withColumn("slice", F.pmod(F.shiftright("shuffle", 32), F.lit(SLICES))), ["stratum"],
                   tie, "rank")
    rows = rows.withColumn("fraction", (F.col("rank") + 0.5) / F.col("rank_of"))
    rows = _placed(rows.withColumns({"slice": F.floor(F.col("fraction") * SLICES), "all": F.lit(0)}), ["all"],
                   ["fraction", "stratum", *tie], "position")
    shard = F.floor(F.col("position") * n_shards / F.col("position_of"))
    first = F.ceil(shard * F.col("position_of") / n_shards)
    return rows.select("doc_id", "source", "size", "text_crc32", shard.cast("int").alias("shard"),
                       (F.col("position") - first).cast("long").alias("slot"), *(["row"] if carry else []))


def write_shards(docs: DataFrame, n_shards: int, path: str, **options) -> None:
    """Write the documents as Parquet, one folder ``shard=K`` per shard, in slot order
    within each file."""
    placed = interleave(docs, n_shards, carry=True, **options)
    (placed.select("row", "slot", "shard").repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
