"""Benchmark passages in a training corpus, found with suffix arrays.

Every task turns its documents, a few megabytes at a time, into a suffix array over words.
Each suffix of each benchmark item is looked up there by binary search. A match needs
``window`` consecutive words, or a whole item that is shorter. Matches that continue each
other are joined, so what comes out are the longest verbatim matches with their places.

Words are runs of digits, letters and characters beyond ASCII, with A-Z lowered. The corpus
is read once and never shuffled. Benchmark items reach the tasks in blocks of bounded size,
one pass over the stream of documents for each block.

Defined results for odd input: a null or empty text has no words and no matches; repeated
rows are judged one by one; benchmark rows without an id or without words are left out; an
item id that occurs on several rows stands for all their texts; an empty benchmark matches
nothing; a document column that is called like an output column does no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.names import unused
from tidewater.llm.words import ALPHANUMERIC, slices, words_of

#: Words of a benchmark item that must occur in a row.
WINDOW = 10
#: Bytes of benchmark text that are sent to the tasks at once.
BLOCK_BYTES = 16 << 20
#: Bytes of documents that share a suffix array.
SHARD_BYTES = 2 << 20

MATCH = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("doc_word", T.LongType()),
    T.StructField("item_word", T.LongType()),
    T.StructField("n_words", T.LongType()),
])


@dataclass
class Probes:
    """The suffixes of benchmark items at which a window begins.

    ``tokens`` holds the words of all items as positive ranks in ``vocabulary``. Probe ``k``
    begins at ``starts[k]``, needs ``needed[k]`` words and is word ``offsets[k]`` of item
    ``owners[k]``.
    """

    names: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray
    starts: np.ndarray
    needed: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    longest: int


def probes_of(items: list[tuple[str, str]], window: int) -> Probes:
    words = words_of([text.encode() for _, text in items], ALPHANUMERIC)
    vocabulary, ranks = np.unique(words.hashes, return_inverse=True)
    needed = np.minimum(words.counts, window)
    n_probes = np.where(needed > 0, words.counts - needed + 1, 0)
    owners = np.repeat(np.arange(len(items)), n_probes)
    offsets = np.arange(len(owners)) - np.repeat(np.cumsum(n_probes) - n_probes, n_probes)
    return Probes(np.array([name for name, _ in items], dtype=object), vocabulary,
                  ranks.astype(np.int64) + 1, words.bounds[:-1][owners] + offsets,
                  needed[owners], offsets, owners, int(words.counts.max(initial=0)))


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``tokens`` in the order of what follows them, by prefix doubling.

    Zero ends every suffix. Suffixes that agree in ``depth`` words may come in any order.
    """
    rank, reach = tokens, 1
    while reach < depth:
        after = np.zeros_like(rank)
        after[:-reach] = rank[reach:]
        _, rank = np.unique(np.where(tokens > 0, rank * (int(rank.max()) + 1) + after, 0), return_inverse=True)
        reach *= 2
    return np.argsort(rank, kind="stable")


def bisect(column: Callable, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """First places in the ranges ``low`` to ``high`` whose word isn't below ``wanted``
    (``after``: is above it), for all ranges at once."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        word = column(middle)
        below = open_ & ((word <= wanted) if after else (word < wanted))
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def search(texts: list[bytes | None], probes: Probes) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Words per text, and the longest matches: text, item, first word in both, length."""
    words = words_of(texts, ALPHANUMERIC)
    none = {k: np.zeros(0, dtype=np.int64) for k in ("text", "item", "doc_word", "item_word", "n_words")}
    if not len(probes.starts) or not len(words.hashes):
        return words.counts, none
    # Only runs of words that the benchmark knows can match. Each run ends with a zero, and
    # so does each text.
    place = np.minimum(np.searchsorted(probes.vocabulary, words.hashes), len(probes.vocabulary) - 1)
    text_of = np.repeat(np.arange(len(texts)), words.counts)
    spaced = np.zeros(len(words.hashes) + len(texts) + 1, dtype=np.int64)
    at = np.arange(len(words.hashes)) + text_of + 1
    spaced[at] = np.where(probes.vocabulary[place] == words.hashes, place + 1, 0)
    edges = np.flatnonzero((spaced[1:] > 0) != (spaced[:-1] > 0)) + 1
    begins, ends = edges[::2], edges[1::2]
    long_enough = ends - begins >= probes.needed.min()
    begins, sizes = begins[long_enough], (ends - begins)[long_enough] + 1
    origin = np.arange(sizes.sum()) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
    if not len(origin):
        return words.counts, none
    tokens = spaced[origin]
    order = suffix_array(tokens, probes.longest)

    alive = np.arange(len(probes.starts))
    low, high = np.zeros(len(alive), dtype=np.int64), np.full(len(alive), len(order))
    for depth in range(int(probes.needed.max())):
        going = alive[probes.needed[alive] > depth]
        wanted = probes.tokens[probes.starts[going] + depth]
        column = lambda i: tokens[np.minimum(order[np.minimum(i, len(order) - 1)] + depth, len(tokens) - 1)]
        first = bisect(column, low[going], high[going], wanted, after=False)
        high[going] = bisect(column, first, high[going], wanted, after=True)
        low[going] = first
        alive = alive[low[alive] < high[alive]]
    if not len(alive):
        return words.counts, none

    found = high[alive] - low[alive]
    probe = np.repeat(alive, found)
    hit = order[np.arange(len(probe)) + np.repeat(low[alive] - (np.cumsum(found) - found), found)]
    word = np.searchsorted(at, origin[hit])
    text, item = text_of[word], probes.owners[probe]
    doc_word, item_word = word - words.bounds[text], probes.offsets[probe]
    # Windows on one diagonal that begin one word apart belong to the same match.
    by = np.lexsort((doc_word, doc_word - item_word, item, text))
    text, item, doc_word, item_word, probe = text[by], item[by], doc_word[by], item_word[by], probe[by]
    new = np.ones(len(by), dtype=bool)
    new[1:] = ((np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(doc_word) != 1) | (np.diff(item_word) != 1))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(by)) - 1
    return words.counts, {"text": text[first], "item": item[first], "doc_word": doc_word[first],
                          "item_word": item_word[first],
                          "n_words": last - first + probes.needed[probe[first]]}


def _matches(texts: pa.Array, probes: Probes) -> tuple[pa.Array, pa.Array]:
    counts, parts, sizes = [], [], []
    for _, held in slices(texts, SHARD_BYTES):
        n_words, found = search(held, probes)
        counts.append(n_words)
        sizes.append(np.bincount(found["text"], minlength=len(held)))
        parts.append(found)
    joined = {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, dtype=np.int64)
              for k in ("item", "doc_word", "item_word", "n_words")}
    values = pa.StructArray.from_arrays(
        [pa.array(probes.names[joined["item"]], pa.string()),
         *(pa.array(joined[k], pa.int64()) for k in ("doc_word", "item_word", "n_words"))],
        names=MATCH.names)
    offsets = np.concatenate([[0], *sizes]).cumsum()
    return (pa.array(np.concatenate(counts) if counts else [], pa.int64()),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values))


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items, at most about ``BLOCK_BYTES`` at a time."""
    items = (benchmark.select(F.col(id_col).cast("string").alias("name"), F.col(text_col).alias("text"))
             .where("name is not null and text is not null").distinct())
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = 1 + size // BLOCK_BYTES
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(n_blocks)) == block).collect()
        yield sorted((r["name"], r["text"]) for r in rows)


def with_matches(docs: DataFrame, benchmark: DataFrame, words_as: str, matches_as: str, *, text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with two more columns: the number of words, and an array of longest matches."""
    out = docs.withColumns({words_as: F.lit(0).cast("long"), matches_as: F.array().cast(T.ArrayType(MATCH))})
    schema = T.StructType([*docs.schema.fields, T.StructField(words_as, T.LongType()),
                           T.StructField(matches_as, T.ArrayType(MATCH))])
    earlier = unused(out, "earlier")
    for items in _blocks(benchmark, item_id_col, item_text_col):
        sent = docs.sparkSession.sparkContext.broadcast(probes_of(items, window))

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, found = _matches(batch.column(text_col), sent.value)
                columns = dict(zip(batch.schema.names, batch.columns)) | {words_as: n_words, matches_as: found}
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

        out = (out.withColumnRenamed(matches_as, earlier)
               .mapInArrow(scan, T.StructType([*schema.fields[:-1], T.StructField(earlier, T.ArrayType(MATCH)),
                                               schema.fields[-1]]))
               .withColumn(matches_as, F.concat(earlier, matches_as)).drop(earlier))
    return out


def words_hit(matches: F.Column) -> F.Column:
    """Number of document words inside at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_word"].alias("start"), (m["doc_word"] + m["n_words"]).alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("hit"),
        F.greatest(a["end"], s["end"]).alias("end")))["hit"]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """For each document: ``doc_id, n_words, n_hit, matches`` (item, first words, length)."""
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return (with_matches(slim, benchmark, "n_words", "matches", window=window)
            .select("doc_id", "n_words", words_hit(F.col("matches")).alias("n_hit"), "matches"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text",
                        window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage."""
    words, matches = unused(docs, "n_words"), unused(docs, "matches")
    return (with_matches(docs, benchmark, words, matches, text_col=text_col, window=window)
            .where(F.size(matches) == 0).drop(words, matches))
