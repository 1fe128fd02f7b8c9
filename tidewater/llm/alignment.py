"""Tokens of two vocabularies matched over the same bytes, with corpus-wide counts of the links.

Both tokenizers encode the same text. Where tokens of both end at the same byte, the text is cut
into groups; every pair of tokens that share bytes is a link. A link counts once for each
document that holds it.

Most groups hold one token of either side with the same bytes. A map from each id of the first
vocabulary to the id of the same bytes in the second recognises them, so such links need one
number per id: tasks count them in vectors as long as the vocabulary. Only the other links are
shuffled as pairs. When the counts are read back, pairs that many documents hold come from a
broadcast table of at most ``FREQUENT`` rows; the others join by key, and none of their keys is
held by more than one in ``FREQUENT`` of all rows.

A word is encoded together with the blank before it. Neither tokenizer joins what comes before
such a blank with what follows, so a word's groups are the same in every text, and are
remembered.

Defined results for odd input: null and empty texts have no tokens, and neither have texts that
one of the tokenizers can't give back byte for byte (such as those with the character U+2581);
repeated rows are documents of their own; null ids stay null; an empty table gives no rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.names import unused
from tidewater.llm.storage import saved
from tidewater.llm.words import slices

#: Bytes of text that are aligned at a time, and words whose groups a task remembers.
SLICE_BYTES = 1 << 20
MEMORY = 1 << 17
#: Pairs whose counts are broadcast at most.
FREQUENT = 1 << 20
#: A link is one number: the first id times this, plus the second.
SIDE = 1 << 32

BLANK = "▁"
#: A blank after anything but white space.
_BREAK = re.compile(r" (?<=\S )")
_NOTHING = (0, 0, 0, b"", "")


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin
    characters for themselves, and those from U+0100 on for the other bytes in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Aligner:
    """Groups and links of words under a byte-level and a SentencePiece vocabulary."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(byte_tokenizer)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=piece_model)
        symbols = byte_symbols()
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for token, i in self.first.get_vocab(with_added_tokens=False).items():
            self.first_bytes[i] = bytes(map(symbols.__getitem__, token)) if all(c in symbols for c in token) else token.encode()
        size = self.second.get_piece_size()
        pieces = [self.second.id_to_piece(i) for i in range(size)]
        single = [self.second.is_byte(i) for i in range(size)]
        self.second_bytes = [bytes([int(p[1:-1], 16)]) if alone else p.replace(BLANK, " ").encode() for p, alone in zip(pieces, single)]
        if any(BLANK in p.lstrip(BLANK) for p in pieces):
            raise ValueError("the model has pieces that reach from one word into the next")
        # a piece written in full goes before the byte that it may equal
        ids = {data: i for alone in (True, False) for i, data in enumerate(self.second_bytes) if single[i] == alone}
        #: For each id of the first vocabulary the id of the same bytes in the second, or -1.
        self.same = np.array([ids.get(data, -1) for data in self.first_bytes], dtype=np.int64)
        self.memory: dict[str, tuple | None] = {}

    def groups(self, word: str, a: list[int], b: list[int]) -> tuple | None:
        """Tokens on either side, groups, links as bytes, and the groups in writing; nothing if
        the tokens don't give back the word."""
        data = word.encode()
        parts_a, parts_b = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
        if b"".join(parts_a) != data or b"".join(parts_b) != data:
            return None
        links, written, at_a, at_b, from_a, from_b = [], [], 0, 0, 0, 0
        end_a, end_b = len(parts_a[0]), len(parts_b[0])
        while True:
            links.append(a[at_a] * SIDE + b[at_b])
            if end_a == end_b:
                at_a, at_b = at_a + 1, at_b + 1
                written.append(f"{','.join(map(str, a[from_a:at_a]))}|{','.join(map(str, b[from_b:at_b]))}")
                if at_a == len(a):
                    break
                from_a, from_b = at_a, at_b
                end_a, end_b = end_a + len(parts_a[at_a]), end_b + len(parts_b[at_b])
            elif end_a < end_b:
                at_a += 1
                end_a += len(parts_a[at_a])
            else:
                at_b += 1
                end_b += len(parts_b[at_b])
        return len(a), len(b), len(written), np.array(links, dtype=np.int64).tobytes(), ";".join(written)

    def align(self, texts: list[str]) -> list[tuple]:
        """``groups`` of whole texts, each with a blank put before it."""
        split = []
        for text in texts:
            begin, *others = _BREAK.split(f" {text}") if text else [""]
            split.append([begin, *(f" {word}" for word in others)] if text else [])
        if len(self.memory) > MEMORY:
            self.memory.clear()
        new = list(set().union(*split) - self.memory.keys())
        coded = self.first.encode_batch_fast(new, add_special_tokens=False)
        pieces = self.second.encode([word[1:] for word in new], out_type=int, num_threads=1)
        # the model puts a blank before any text but an empty one
        alone = [self.second.piece_to_id(BLANK)]
        self.memory.update((word, self.groups(word, a.ids, b or alone)) for word, a, b in zip(new, coded, pieces))
        out = []
        for words in split:
            found = [self.memory[word] for word in words]
            if not found or None in found:
                out.append(_NOTHING)
                continue
            n_a, n_b, n_groups, links, written = zip(*found)
            out.append((sum(n_a), sum(n_b), sum(n_groups), b"".join(links), ";".join(written)))
        return out


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_tokenizer, piece_model)


def vocabulary_size(byte_tokenizer: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(byte_tokenizer).get_vocab_size()


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = pa.array(np.cumsum([0, *map(len, parts)]), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *parts]), kind))


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document with its groups and links.

    ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links``; ``groups`` in writing, such as
    ``a1,a2|b1;a3|b2,b3``; ``same`` and ``same_times``: the first ids that are linked with the
    same bytes, and how often; ``pairs`` and ``pair_times``: all other links, as one number each.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast((Path(byte_tokenizer).read_text(), Path(piece_model).read_bytes()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for first, held in slices(batch.column(1), SLICE_BYTES):
                n_a, n_b, n_groups, links, written = zip(*aligner.align([(text or b"").decode() for text in held]))
                same, same_times, pairs, pair_times = [], [], [], []
                for data in links:
                    found, times = np.unique(np.frombuffer(data, dtype=np.int64), return_counts=True)
                    a, b = found // SIDE, found % SIDE
                    equal = aligner.same[a] == b
                    same.append(a[equal])
                    same_times.append(times[equal])
                    pairs.append(found[~equal])
                    pair_times.append(times[~equal])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(held)), *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)),
                     pa.array([len(data) // 8 for data in links], pa.int64()), pa.array(written, pa.string()),
                     _lists(same, pa.int32()), _lists(same_times, pa.int32()),
                     _lists(pairs, pa.int64()), _lists(pair_times, pa.int32())],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "same", "same_times", "pairs", "pair_times"])

    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(align, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                  "same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>")


def count_same(aligned: DataFrame, size: int) -> np.ndarray:
    """How many documents link each first id with the same bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, dtype=np.int64)
        for batch in batches:
            totals += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(totals[held])], names=["a", "docs"])

    totals = np.zeros(size, dtype=np.int64)
    for row in aligned.select("same").mapInArrow(count, "a int, docs long").groupBy("a").agg(F.sum("docs")).collect():
        totals[row[0]] = row[1]
    return totals


def with_link_counts(aligned: DataFrame, vocabulary_size: int, *, frequent: int = FREQUENT) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its links.

    A link's count is the number of documents that hold it. ``count_sum`` adds them up over the
    links of a document; ``n_best`` tells for how many of them no other link of the first id has
    a greater one.
    """
    row = unused(aligned, "row")
    rows = saved(aligned.withColumn(row, F.monotonically_increasing_id()))
    same = count_same(rows, vocabulary_size)
    counts = saved(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs")))
    highest = same.copy()  # for each first id
    for a, docs in counts.groupBy(F.shiftright("pair", 32)).agg(F.max("docs")).collect():
        highest[a] = max(highest[a], docs)
    held = counts.agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0]
    # Counts add up to ``held``, so fewer than ``frequent`` pairs can exceed this one.
    limit = held // frequent
    common = counts.where(F.col("docs") > limit).select("pair", "docs").toArrow().sort_by("pair")
    context = aligned.sparkSession.sparkContext
    known = context.broadcast((same, highest, common["pair"].to_numpy(), common["docs"].to_numpy()))
    kept = [f for f in rows.schema.fields if f.name not in ("same", "same_times", "pairs", "pair_times")]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, highest, pairs, docs = known.value
        for batch in batches:
            column = lambda name: (batch.column(name).flatten().to_numpy(), np.diff(batch.column(name).offsets.to_numpy()))
            n = batch.num_rows
            a, sizes = column("same")
            times, owner = column("same_times")[0], np.repeat(np.arange(n), sizes)
            total = np.zeros(n, dtype=np.int64)
            best = np.zeros(n, dtype=np.int64)
            np.add.at(total, owner, same[a] * times)
            np.add.at(best, owner, (same[a] == highest[a]) * times)
            pair, sizes = column("pairs")
            times, owner = column("pair_times")[0], np.repeat(np.arange(n), sizes)
            at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            found = pairs[at] == pair if len(pairs) else np.zeros(len(pair), dtype=bool)
            count = np.where(found, docs[at], 0) if len(pairs) else np.zeros(len(pair), dtype=np.int64)
            np.add.at(total, owner, count * times)
            np.add.at(best, owner, (found & (count == highest[pair >> 32])) * times)
            rare = np.bincount(owner[~found], minlength=n)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(best), pa.array(total),
                 _lists(np.split(pair[~found], np.cumsum(rare)[:-1]), pa.int64()),
                 _lists(np.split(times[~found], np.cumsum(rare)[:-1]), pa.int32())],
                names=[*(f.name for f in kept), "n_best", "count_sum", "pairs", "pair_times"])

    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType()),
                           T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("pair_times", T.ArrayType(T.IntegerType()))])
    summed = rows.mapInArrow(add_up, schema)
    if not limit:  # every pair was among the common ones
        return summed.drop(row, "pairs", "pair_times")
    tops = aligned.sparkSession.createDataFrame([(int(a), int(highest[a])) for a in np.flatnonzero(highest)], "a int, highest long")
    rare = (summed.select(row, F.explode(F.arrays_zip("pairs", "pair_times")).alias("link"))
            .select(row, F.col("link.pairs").alias("pair"), F.col("link.pair_times").alias("times"))
            .join(counts.where(F.col("docs") <= limit), "pair")
            .join(F.broadcast(tops), F.shiftright("pair", 32) == F.col("a"))
            .groupBy(row).agg(F.sum(F.when(F.col("docs") == F.col("highest"), F.col("times")).otherwise(0)).alias("more_best"),
                              F.sum(F.col("docs") * F.col("times")).alias("more_sum")))
    return (summed.drop("pairs", "pair_times").join(rare, row, "left")
            .withColumns({"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
                          "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))})
            .drop(row, "more_best", "more_sum"))
