"""Periodic runs of words: stretches where the same words return three times or more.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are equal)
and a length of at least ``max(SHORTEST, 3 * q)`` that no neighbouring word extends.

**Candidates.** A run with period ``p`` holds so many pairs of equal words ``p`` apart that one of
them, with the next few, lies on any grid of that many steps. The grids of all periods together
have about n log n points, and comparing a few words at each leaves those that may be in a run.

**Extensions.** How far a candidate reaches to either side is read off a run-length grammar made
by recompression: rounds that replace every block of one repeated symbol take turns with rounds
that replace pairs, where a hash of each symbol decides whether it may begin or end a pair. Equal
stretches of text get equal symbols but for their edges. Two places are compared by climbing to
larger symbols as long as they agree, and descending where they differ, so an exact extension
takes about log n steps, also through blocks of any length.

Defined results for odd input: null and empty texts have no words and no runs, and collapse to an
empty text; repeated rows get the same answer; null ids stay null; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import mix, slices

#: Words that a run has at least.
SHORTEST = 24
#: Times that a run's period fits into it at least.
TURNS = 3
#: Words compared at a grid point before it counts as a candidate.
PROBE = 4
#: Bytes of text that are searched together.
SLICE_BYTES = 1 << 20
#: Symbols that the last round may leave, and extensions that are followed side by side.
FEW = 16
AT_ONCE = 1 << 18


@dataclass
class Side:
    """What a walk in one direction needs to know of each symbol of the grammar."""

    outer: np.ndarray  # whether its parent begins with it, seen in walking direction
    child: np.ndarray  # its first child in that direction
    ahead: np.ndarray  # equal symbols from it to the end of its block, or 1


class Grammar:
    """All rounds of recompression of one text, with the symbols of the text itself first."""

    def __init__(self, text: np.ndarray):
        names, fresh = text.astype(np.int64), int(text.max(initial=0)) + 1
        parts = {part: [] for part in ("name", "parent", "first", "last", "begin", "end", "ahead", "behind")}
        parts["begin"].append(np.full(len(text), -1))
        parts["end"].append(np.full(len(text), -1))
        base, blocks = 0, True
        while True:
            count, more = len(names), len(names) > FEW
            cut = np.ones(count, dtype=bool)
            if more and blocks:
                cut[1:] = names[1:] != names[:-1]
            elif more:
                begins_pair = mix(names.astype(np.uint64) + np.uint64(base)) & np.uint64(1) == 0
                cut[1:] = ~(begins_pair[:-1] & ~begins_pair[1:])
            at = np.arange(count)
            begin = np.flatnonzero(cut)
            end = np.append(begin[1:], count)[:len(begin)]
            parent = np.cumsum(cut) - 1
            parts["name"].append(names)
            parts["parent"].append(parent + base + count if more else np.full(count, -1))
            parts["first"].append(cut)
            parts["last"].append(end[parent] - 1 == at)
            parts["ahead"].append(end[parent] - at if blocks else np.ones(count, dtype=np.int64))
            parts["behind"].append(at - begin[parent] + 1 if blocks else np.ones(count, dtype=np.int64))
            if not more:
                break
            parts["begin"].append(begin + base)
            parts["end"].append(end - 1 + base)
            merged = end - begin > 1
            # a block is known by its symbol and length, a pair by its two symbols
            other = (end - begin)[merged] if blocks else names[end[merged] - 1]
            _, which = np.unique(names[begin[merged]] * (fresh + count + 1) + other, return_inverse=True)
            names = names[begin]
            names[merged] = fresh + which
            fresh += int(which.max(initial=-1)) + 1
            base += count
            blocks = not blocks
        whole = {part: np.concatenate(arrays) for part, arrays in parts.items()}
        self.name, self.parent = whole["name"], whole["parent"]
        self.forward = Side(whole["first"], whole["begin"], whole["ahead"])
        self.backward = Side(whole["last"], whole["end"], whole["behind"])

    def common(self, x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
        """How many symbols of the text agree from the places ``x`` and ``y`` on, forward (1) or
        backward (-1). The text must have a symbol of its own at each end."""
        side = self.forward if step == 1 else self.backward
        begun, result = x, np.zeros(len(x), dtype=np.int64)
        query, climbing = np.arange(len(x)), np.ones(len(x), dtype=bool)
        while len(query):
            equal = self.name[x] == self.name[y]
            above_x, above_y = self.parent[x], self.parent[y]
            may_climb = climbing & equal & side.outer[x] & side.outer[y] & (above_x >= 0)
            climbs = may_climb & (self.name[above_x] == self.name[above_y])
            climbing &= equal & (climbs | ~may_climb)
            ahead = np.minimum(side.ahead[x], side.ahead[y]) * step
            below_x, below_y = side.child[x], side.child[y]
            ends = ~equal & (below_x < 0)
            result[query[ends]] = np.abs(x[ends] - begun[query[ends]])
            x = np.where(climbs, above_x, np.where(equal, x + ahead, below_x))
            y = np.where(climbs, above_y, np.where(equal, y + ahead, below_y))
            on = ~ends
            x, y, query, climbing = x[on], y[on], query[on], climbing[on]
        return result


def grid_candidates(text: np.ndarray, period: int) -> np.ndarray:
    """Places of the period's grid where the next words return after one period."""
    step = max(SHORTEST - period, (TURNS - 1) * period) - PROBE + 1
    last = len(text) - period - PROBE + 1
    found = np.flatnonzero(text[:max(last, 0):step] == text[period:period + max(last, 0):step]) * step
    for n in range(1, PROBE):
        found = found[text[found + n] == text[found + n + period]]
    return found


def runs_of(text: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a text as rows ``start, end, period``, ordered by start and period.

    ``text`` may hold several texts, of up to ``longest`` words, as long as a symbol found nowhere
    else comes before, between and after them.
    """
    grammar, found = None, [np.zeros((0, 3), dtype=np.int64)]
    # the end and period of a run that covers each place
    end_at, period_at = np.zeros(len(text), dtype=np.int64), np.ones(len(text), dtype=np.int64)
    low = 1
    while low <= longest // TURNS:
        periods = range(low, min(2 * low, longest // TURNS + 1))
        places = [grid_candidates(text, p) for p in periods]
        period = np.repeat(np.array(periods), [len(p) for p in places])
        place = np.concatenate(places)
        # multiples of a known run's period lead to the same run again
        new = (place + period >= end_at[place]) | (period % period_at[place] != 0)
        place, period = place[new], period[new]
        low *= 2
        if not len(place):
            continue
        grammar = grammar or Grammar(text)
        for at in range(0, len(place), AT_ONCE):
            i, p = place[at:at + AT_ONCE], period[at:at + AT_ONCE]
            start = i - grammar.common(i - 1, i + p - 1, -1)
            end = i + p + grammar.common(i, i + p, 1)
            long = end - start >= np.maximum(SHORTEST, TURNS * p)
            found.append(np.unique(np.stack([start, end, p], axis=1)[long], axis=0))
            for s, e, q in found[-1]:
                free = end_at[s:e] < e
                end_at[s:e][free], period_at[s:e][free] = e, q
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # a stretch has one smallest period; its multiples were candidates too
    smallest = np.ones(len(runs), dtype=bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[bytes | None]) -> tuple[list[np.ndarray], list[bytes]]:
    """Runs of each text, and the text without the returns."""
    split = [(text or b"").split() for text in texts]  # bytes are split at ASCII white space only
    known: dict[bytes, int] = {}
    begins = np.cumsum([1, *(len(words) + 1 for words in split)])
    whole = np.empty(begins[-1], dtype=np.int64)
    for words, begin in zip(split, begins):
        whole[begin:begin + len(words)] = [known.setdefault(word, len(known)) for word in words]
    whole[begins - 1] = np.arange(len(known), len(known) + len(begins))
    runs = runs_of(whole, max(map(len, split), default=0))
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    found, collapsed = [], []
    for n, words in enumerate(split):
        mine = runs[slice(*np.searchsorted(owner, [n, n + 1]))] - [begins[n], begins[n], 0]
        if len(mine):
            kept = np.ones(len(words), dtype=bool)
            for start, end, period in mine:
                kept[start + period:end] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        found.append(mine)
        collapsed.append(b" ".join(words))
    return found, collapsed


def collapse_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its ``runs`` as an array of ``start, length, period``
    (words counted from 0) ordered by start and period, and the ``collapsed`` text: of each run
    only the first period stays, and one space stands between words."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, held in slices(batch.column(1), SLICE_BYTES):
                found, collapsed = _search(held)
                start, end, period = np.concatenate(found).T
                runs = pa.StructArray.from_arrays([pa.array(start), pa.array(end - start), pa.array(period)],
                                                  names=["start", "length", "period"])
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(held)), pa.ListArray.from_arrays(ends, runs),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(search, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
