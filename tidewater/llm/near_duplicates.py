"""Near-duplicate documents by MinHash with tensored tables.

A document is the set of its distinct five-word shingles. Two small collections of
``COLLECTION`` keys each are computed, a key being two minimum hashes. Every key of the first
collection pairs with every key of the second, which makes ``COLLECTION`` squared hash tables
out of ``4 * COLLECTION`` minimum hashes. Two documents with similarity s meet in a table
unless one collection has no common key: with probability 1 - 2 (1 - s^2)^COLLECTION, which is
above 0.9997 from 0.85 upwards, and above 0.998 from 0.8.

Documents that share a table entry are candidates. They are not paired up with each other:

1. Documents with equal sets are one node from the start.
2. Every member of an entry is compared, on full sets, with the entry's centre, the member
   that meets most others over all tables.
3. What can be linked besides is found by what sets a member apart from its centre. If x isn't
   linked to centre c, and x and y are linked, then x and y share more than
   (|y - c| + |c - y| + t (|c| - |y|)) / 2 of these differences, with t = (1 - s) / (1 + s).
   So it is enough to list y under some of its differences, and the rarest are taken. The
   further x is from c, the more they must share, so x too is looked up under its rarest
   differences only. Differences that a single component has are left out. Only members of
   different components that meet there are compared.

Groups come out whole that way, and the work within a group of copies stays near its size.
Sets are named by 64-bit hashes, so that the large tables of entries and differences are narrow.

Words are runs of non-blank characters, with A-Z lowered. A shorter text counts as one
shingle. Defined results for odd input: a null or empty text has no shingles and is linked
with nothing; a null id takes part, but an id that isn't null names the group; repeated rows
are exact copies of each other; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.graph import connected_components
from tidewater.llm.storage import saved
from tidewater.llm.words import NON_BLANK, mix, slices, words_of

SHINGLE = 5
COLLECTION = 7
SLICE_BYTES = 1 << 20
#: Similarity from which documents are linked, in percent.
PERCENT = 85

_ROLL = np.uint64(0x9E3779B97F4A7C15)
#: Odd factors and offsets of the minimum hashes: two for each key of both collections.
_HASHES = mix(np.arange(1, 8 * COLLECTION + 1, dtype=np.uint64) * _ROLL).reshape(2, 2 * COLLECTION * 2)
_FACTORS, _OFFSETS = _HASHES[0] | np.uint64(1), _HASHES[1]


def shingle_sets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, end to end, and where each text's begin."""
    words = words_of(texts, NON_BLANK)
    counts = words.counts
    # each text is followed by zeros, so that a short one can be hashed like a whole shingle
    padded = np.zeros(len(words.hashes) + SHINGLE * len(texts), dtype=np.uint64)
    text_of = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(text_of)) + SHINGLE * text_of
    padded[at] = words.hashes
    rolled = np.zeros(max(0, len(padded) - SHINGLE + 1), dtype=np.uint64)
    for k in range(SHINGLE):
        rolled = rolled * _ROLL + padded[k:k + len(rolled)]
    sizes = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    ends = np.cumsum(sizes)
    nth = np.arange(int(sizes.sum())) - np.repeat(ends - sizes, sizes)
    hashes = mix(rolled[at[np.repeat(words.bounds[:-1], sizes) + nth]])
    new = np.ones(len(hashes), dtype=bool)
    for begin, end in zip(ends - sizes, ends):
        hashes[begin:end].sort()
    new[1:] = hashes[1:] != hashes[:-1]
    new[(ends - sizes)[sizes > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[np.concatenate([[0], ends])]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, held in slices(batch.column(2), SLICE_BYTES):
            hashes, bounds = shingle_sets(held)
            counts = np.diff(bounds)
            full = counts > 0
            begins = bounds[:-1][full]
            least = np.zeros((len(_FACTORS), len(held)), dtype=np.uint64)
            identity = np.zeros(len(held), dtype=np.uint64)
            if len(begins):
                for k, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
                    least[k, full] = np.minimum.reduceat(hashes * factor + offset, begins)
                identity[full] = mix(np.add.reduceat(hashes, begins) ^ mix(np.add.reduceat(mix(hashes + _ROLL), begins)))
            keys = mix(mix(least[::2]) + least[1::2]).view(np.int64).T
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(part).ravel()), COLLECTION)
                     .cast(pa.list_(pa.int64())) for part in (keys[:, :COLLECTION], keys[:, COLLECTION:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(held)), batch.column(1).slice(first, len(held)),
                 pa.array(counts, pa.int64()), pa.array(identity.view(np.int64)), *lists],
                names=["doc_id", "row_key", "n_shingles", "set_id", "first", "second"])


def _compare(percent: int):
    """For pairs of texts: whether they are linked, the first one's size, what sets it apart from
    the second, and under how many of these differences at most it must be listed, and looked up."""
    slack = (100 - percent) / (100 + percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, held in slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(first, len(held))
                hashes, bounds = shingle_sets(held)
                keys = part.column("centre_text").dictionary_encode()
                c_hashes, c_bounds = shingle_sets([v.as_buffer().to_pybytes() for v in keys.dictionary])
                linked, sizes, apart, listed, sought = [], [], [], [], []
                for i, (c, others) in enumerate(zip(keys.indices.to_numpy(), part.column("others").to_pylist())):
                    own = hashes[bounds[i]:bounds[i + 1]]
                    centre = c_hashes[c_bounds[c]:c_bounds[c + 1]]
                    common = np.intersect1d(own, centre, assume_unique=True)
                    differences = len(own) + len(centre) - 2 * len(common)
                    linked.append(100 * len(common) >= percent * (differences + len(common)))
                    sizes.append(len(own))
                    shared = math.floor((differences + slack * (len(centre) - len(own))) / 2 - 1e-9) + 1
                    listed.append(differences - max(shared, 1) + 1)
                    shared = math.ceil((differences - slack * (len(centre) + len(own))) / 2 - 1e-9)
                    sought.append(0 if linked[-1] else differences - max(shared, 1) + 1)
                    apart.append(np.concatenate([np.setdiff1d(own, common, True), ~np.setdiff1d(centre, common, True)])
                                 .view(np.int64) if others else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("member"), part.column("centre"), pa.array(linked, pa.bool_()), pa.array(sizes, pa.int32()),
                     pa.array(apart, pa.list_(pa.int64())), pa.array(listed, pa.int32()), pa.array(sought, pa.int32())],
                    names=["member", "centre", "linked", "size", "apart", "listed", "sought"])
    return compare


def _compared(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``pairs`` of ``member, centre, others`` compared on their full shingle sets."""
    of = lambda node, text: texts.select(F.col("set_id").alias(node), F.col("text").alias(text))
    return (pairs.join(of("member", "text"), "member").join(of("centre", "centre_text"), "centre")
            .select("member", "centre", "others", "text", "centre_text")
            .mapInArrow(_compare(percent), "member bigint, centre bigint, linked boolean, size int, apart array<bigint>, "
                                           "listed int, sought int"))


def _met_beside_centres(compared: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of members in different components that may be linked, by their differences from
    a common centre."""
    slack = (100 - percent) / (100 + percent)
    held = saved(
        compared.where("apart is not null").join(roots.withColumnRenamed("node", "member"), "member", "left")
        .select(F.xxhash64("centre", "member").alias("pair"), "member", F.coalesce("root", "member").alias("root"),
                (F.size("apart") - slack * F.col("size")).alias("weight"), (F.size("apart") - F.col("listed")).alias("unlisted"),
                F.when(F.col("sought") > 0, F.size("apart") - F.col("sought")).alias("unsought"),
                F.transform("apart", lambda difference: F.xxhash64("centre", difference)).alias("differences")))
    spread = held.select("pair", "root", "unsought", F.explode("differences").alias("difference"))
    asked = (spread.groupBy("difference").agg(F.count("unsought").alias("seekers"), F.min("root").alias("low"), F.max("root").alias("high"))
             .where("seekers > 0 and low < high").select("difference", "seekers"))
    # Everyone's differences are in the same order, the rarest first. What two have in common
    # begins with the first common one, so no more than the rest of either can be in common.
    own = Window.partitionBy("pair")
    placed = (spread.select("pair", "difference").join(asked, "difference")
              .select("pair", "difference", (F.count(F.lit(1)).over(own) - F.row_number().over(own.orderBy("seekers", "difference")))
                      .alias("after"))
              .join(held.drop("differences"), "pair"))
    sought = placed.where("after >= unsought").select("difference", "member", "root", "weight", "after")
    listed = placed.where("after >= unlisted").select(
        "difference", *(F.col(c).alias(f"other_{c}") for c in ("member", "root", "weight", "after")))
    enough = 2 * (F.least("after", "other_after") + 1) >= F.col("weight") + F.col("other_weight") - 1e-6
    return (sought.join(listed, "difference").where((F.col("root") != F.col("other_root")) & enough)
            .select(F.greatest("member", "other_member").alias("member"), F.least("member", "other_member").alias("centre"))
            .distinct().withColumn("others", F.lit(False)))


def _grouped(rows: DataFrame, percent: int) -> DataFrame:
    """``doc_id, row_key, n_shingles, group_key, component_id`` for ``rows`` (``doc_id, row_key,
    text``). Groups have keys of their own, as ids may be null or repeat; without shingles the
    key is null."""
    kind = rows.schema["doc_id"].dataType.simpleString()
    prints = saved(rows.mapInArrow(_fingerprints, f"doc_id {kind}, row_key bigint, n_shingles bigint, set_id bigint, "
                                            "first array<bigint>, second array<bigint>"))
    sets = prints.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"))

    entries = (prints.where("n_shingles > 0").select("set_id", "first", "second").distinct()
               .select("set_id", F.explode(F.expr(
                   "flatten(transform(first, (u, i) -> transform(second, (v, j) -> xxhash64(i, j, u, v))))")).alias("entry")))
    shared = entries.groupBy("entry").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    entries = saved(entries.join(shared, "entry"))
    met = entries.groupBy("set_id").agg(F.sum("members").alias("met"))
    centres = (entries.join(met, "set_id").groupBy("entry")
               .agg(F.max(F.struct("met", "set_id"))["set_id"].alias("centre")))
    pairs = (entries.join(centres, "entry").where("set_id <> centre")
             .select(F.col("set_id").alias("member"), "centre").distinct())
    groups = pairs.groupBy("centre").agg((F.count(F.lit(1)) > 1).alias("others"))
    pairs = saved(pairs.join(groups, "centre"))

    wanted = pairs.select(F.col("member").alias("set_id")).union(pairs.select("centre")).distinct()
    texts = saved(rows.join(sets.join(wanted, "set_id").select("set_id", "row_key"), "row_key").select("set_id", "text"))
    compared = saved(_compared(pairs, texts, percent))
    stars = compared.where("linked").select("member", "centre")
    more = _compared(_met_beside_centres(compared, connected_components(stars, "member", "centre"), percent), texts, percent)
    links = stars.union(more.where("linked").select("member", "centre"))

    roots = connected_components(links, "member", "centre")
    named = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    smallest = named.where("root is not null").groupBy("root").agg(F.min("first_id").alias("least_id"))
    named = named.join(smallest, "root", "left").select(
        "set_id", F.coalesce("root", "set_id").alias("group_key"), F.coalesce("least_id", "first_id").alias("component_id"))
    return (prints.select("doc_id", "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
            .join(named, "set_id", "left")
            .select("doc_id", "row_key", "n_shingles", "group_key", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """One row ``doc_id, n_shingles, component_id, kept`` per document.

    ``component_id`` is the smallest id that links lead to, its own included. ``kept`` marks
    the document that bears it.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row_key"),
                       F.col(text_col).alias("text"))
    return (_grouped(rows, percent).select("doc_id", "n_shingles", "component_id")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group, also where ids are null or repeat, and all
    documents without shingles. Of rows that repeat in every column, one stays."""
    row_key = F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))
    rows = docs.select(F.col(id_col).alias("doc_id"), row_key.alias("row_key"), F.col(text_col).alias("text"))
    kept = (_grouped(rows, percent).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy(F.col("group_key").isNull(), F.coalesce("group_key", "row_key"))
            .agg(F.min("row_key").alias("kept_key")).select("kept_key"))
    return docs.join(kept, row_key == F.col("kept_key"), "left_semi").distinct()
