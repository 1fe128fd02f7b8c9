"""Documents packed into sequences of a fixed number of tokens, by minimum bin slack.

Each sequence takes the longest piece left, and with it the pieces that fill the sequence best:
a subset-sum search over the available lengths, whose reachable sums are the bits of one number.
The pieces found are removed before the next sequence is filled. The search needs to know only
how many pieces there are of each length, and repeats its choice until one of the lengths runs
out. So the plan is as large as the number of lengths, not of documents, and one process can
draw it up for any corpus.

Rows find their places without being gathered: every task counts its pieces of each length, the
counts of earlier tasks are added, and a piece's rank among those of its length is looked up in
the plan.

Defined results for odd input: a null or empty text is one piece that holds the end id alone;
equal texts are packed like any others; a null id stays null; an empty table gives no rows. Rows
whose length is null, below 1 or above the capacity get no place (``pack`` leaves their
``sequence_id`` and ``offset`` null).
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.names import unused
from tidewater.llm.storage import saved
from tidewater.llm.words import slices

#: Bytes of text that are encoded at a time, and words whose ids a task remembers.
SLICE_BYTES = 1 << 20
MEMORY = 1 << 18
#: A token id takes four bytes, least significant first.
ID_BYTES = 4
#: UTF-8 words of the letters A to Z and U+00C0 to U+00FF, and the marks that may end them.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+")
MARKS = frozenset((b".", b",", b";", b":", b"!", b"?"))
#: Byte-level models read a byte as the character of that number, apart from those that don't show.
BYTE_SYMBOLS = {0x9F: 0x141, 0xA0: 0x142, 0xAD: 0x143}
#: Ranks within a length stay below two to this power.
_RANK_BITS = 42


class WordIds(dict):
    """Ids of each word, as bytes, by a tokenizer that lowers case, drops white space and never
    joins words across it.

    Letters of Western European languages are one word to the tokenizer's model, which is then
    asked directly; all other words take the whole way.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
        from tokenizers import Tokenizer

        super().__init__()
        self.library = Tokenizer.from_str(tokenizer)
        self.model = self.library.model

    def __missing__(self, word: bytes) -> bytes:
        if LETTERS.fullmatch(word):
            lowered = word.decode().lower()
            if not word.isascii():
                lowered = lowered.encode().decode("latin-1").translate(BYTE_SYMBOLS)
            ids = _as_bytes([token.id for token in self.model.tokenize(lowered)])
        elif word[-1:] in MARKS and LETTERS.fullmatch(word, 0, len(word) - 1):
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = _as_bytes(self.library.encode(word.decode(), add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        if len(self) > MEMORY:
            self.clear()
        return [b"".join(map(self.__getitem__, (text or b"").replace(b"\n", b" ").split(b" "))) for text in texts]


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, *, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The ids of every text and ``end_id``, cut only where they exceed ``capacity``.

    One row per piece: ``doc_id, piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids``, four bytes each.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    end, step = _as_bytes([end_id]), capacity * ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(tokenizer.value)
        for batch in batches:
            for first, held in slices(batch.column(1), SLICE_BYTES):
                coded = [ids + end for ids in encoder.encode(held)]
                pieces = [ids[at:at + step] for ids in coded for at in range(0, len(ids), step)]
                counts = np.array([-(-len(ids) // step) for ids in coded])
                row = np.repeat(np.arange(len(coded)), counts)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + first)), pa.array(nth, pa.int32()), pa.array(nth * capacity, pa.int64()),
                     pa.array([len(p) // ID_BYTES for p in pieces], pa.int64()), pa.array(pieces, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of which lengths fill ``room`` best, with the longest tried first.

    Bit ``n`` of ``reach`` tells that some pieces add up to ``n``. Multiples of a length are
    tried in powers of two, so a million pieces take no more steps than a few.
    """
    within = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reach >> room:
            times = min(times, left)
            steps.append((reach, length, times))
            reach = (reach | reach << length * times) & within
            left -= times
            times *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= length * times
    return chosen


def draw_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Which ranks of each length go where.

    One row per length of a combination: the length, the first rank that it takes, the first
    sequence, how many pieces of the length a sequence has, and the place of the first. Ranks go
    on until the next row of the length. ``counts`` is used up.
    """
    taken, rows, sequence = dict.fromkeys(counts, 0), [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest({n: c for n, c in counts.items() if c}, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(counts[n] // times for n, times in chosen.items())
        offset = 0
        for length, times in chosen.items():
            rows.append((length, taken[length], sequence, times, offset))
            taken[length] += repeats * times
            counts[length] -= repeats * times
            offset += length * times
            if not counts[length]:
                del counts[length]
        sequence += repeats
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _numbered(df: DataFrame, length_col: str, task: str, nth: str, capacity: int) -> DataFrame:
    """``df`` with the task of each row, and its number among the task's rows of that length."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column(length_col).fill_null(0).to_numpy(zero_copy_only=False)
            length = np.where((length < 0) | (length > capacity), 0, length)
            by = np.argsort(length, kind="stable")
            added = np.bincount(length, minlength=capacity + 1)
            rank = np.empty(len(by), dtype=np.int64)
            rank[by] = np.arange(len(by)) - (np.cumsum(added) - added)[length[by]]
            rank += seen[length]
            seen += added
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(by), part), pa.int64()), pa.array(rank)],
                                             names=[*batch.schema.names, task, nth])

    return df.mapInArrow(number, T.StructType([*df.schema.fields, T.StructField(task, T.LongType()), T.StructField(nth, T.LongType())]))


def pack(pieces: DataFrame, capacity: int, *, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the method finds.

    No sequence exceeds ``capacity``, and its pieces follow each other without gaps. Columns of
    these two names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    task, nth, before = unused(pieces, "task"), unused(pieces, "nth"), unused(pieces, "before")
    rows = saved(_numbered(pieces.withColumn(length_col, F.col(length_col).cast("long")), length_col, task, nth, capacity))
    fits = F.col(length_col).between(1, capacity)
    counted = saved(rows.where(fits).groupBy(task, length_col).agg(F.count(F.lit(1)).alias(before)))
    # one row for each length, at most ``capacity`` of them
    totals = {r[0]: r[1] for r in counted.groupBy(length_col).agg(F.sum(before)).collect()}
    plan = draw_plan(totals, capacity)
    starts = (plan[:, 0] << _RANK_BITS) + plan[:, 1]
    earlier = Window.partitionBy(length_col).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    ranked = (rows.join(counted, [task, length_col], "left")
              .select(*(F.col(f"`{c}`") for c in pieces.columns), (F.col(before) + F.col(nth)).alias(before)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, length = batch.column(before), batch.column(length_col)
            known = rank.is_valid().to_numpy(zero_copy_only=False)
            r = rank.fill_null(0).to_numpy(zero_copy_only=False)[known]
            n = length.fill_null(0).to_numpy(zero_copy_only=False)[known]
            _, first, sequence, times, offset = plan[np.searchsorted(starts, (n << _RANK_BITS) + r, side="right") - 1].T
            into, nth_there = np.divmod(r - first, np.maximum(times, 1))
            found = []
            for values in (sequence + into, offset + nth_there * n):
                whole = np.zeros(len(known), dtype=np.int64)
                whole[known] = values
                found.append(pa.array(whole, mask=~known))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = [f for f in ranked.schema.fields if f.name != before]
    return ranked.mapInArrow(place, T.StructType([*fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
