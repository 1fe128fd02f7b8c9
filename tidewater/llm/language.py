"""Language of a text by cross-parsing entropy.

Each language gets a suffix automaton of labelled text, which accepts exactly the strings
that occur in it. A text is parsed greedily: a phrase goes on as long as the automaton
accepts it. Text in the same language falls apart into few long phrases, any other text into
many short ones. The language with the fewest phrases per symbol wins.

Symbols are UTF-8 bytes with A-Z lowered; a run of ASCII bytes other than letters counts as
one blank. Texts are parsed whole, in stretches of ``STRETCH`` symbols that numpy advances
side by side. Languages are learned from a bounded sample of labelled rows: up to
``EXCERPTS`` excerpts of up to ``EXCERPT_CHARS`` characters each, from places and documents
that a hash picks. That sample is all that reaches Spark's driver.

Defined results for odd input: a null text, a text without letters, and any text when no
language could be learned get ``und`` with score 0; ties go to the first language in
alphabetical order; repeated rows get the same answer; columns of any name are kept or
ignored, never mixed up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.kept import kept
from tidewater.llm.words import joined, slices

UNKNOWN = "und"
EXCERPTS = 32
EXCERPT_CHARS = 800
STRETCH = 512
#: Symbols that a phrase of text in a learned language has at least on average, and phrases that
#: don't count against a text.
LEAST_PHRASE = 2
FORGIVEN = 8
#: Bytes of text that are parsed side by side.
SLICE_BYTES = 1 << 20

_BLANK = 32
_KEPT = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


def learn_sample(labelled: DataFrame, text_col: str, lang_col: str) -> dict[str, list[str]]:
    """Excerpts of labelled text per language; the same rows give the same excerpts."""
    rows = (labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
            .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
            .withColumn("pick", F.xxhash64("text"))
            .withColumn("bin", F.pmod(F.col("pick"), F.lit(EXCERPTS))))
    least = rows.groupBy("lang", "bin").agg(F.min("pick").alias("pick"))
    begin = F.pmod(F.shiftright("pick", 16), F.greatest(F.lit(1), F.length("text") - EXCERPT_CHARS)) + 1
    chosen = (rows.join(F.broadcast(least), ["lang", "bin", "pick"], "left_semi")
              .select("lang", F.substring("text", begin.cast("int"), F.lit(EXCERPT_CHARS)).alias("text")).distinct())
    found: dict[str, list[str]] = {}
    for row in sorted(chosen.collect()):
        found.setdefault(row["lang"], []).append(row["text"])
    return found


def symbols(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as symbols, each with a blank at its end, and where each begins."""
    data, begins = joined(texts)
    kept = _KEPT[data]
    blank = ~kept
    blank[1:] &= kept[:-1]
    blank[begins[:-1]] = ~kept[begins[:-1]]
    stays = kept | blank
    places = np.concatenate([[0], np.cumsum(stays)])
    return np.where(kept, data, _BLANK)[stays], places[begins]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``.

    State 0 is the start. States are added one symbol at a time; a state is split when a
    longer context makes its substrings end in different places.
    """
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] > length[at] + 1:
                split = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = split
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = split
                    at = link[at]
                target = split
            link[new] = target
        last = new
    return moves


class Parser:
    """Counts phrases of many texts against all languages at once.

    ``table`` holds, for a state and a symbol, where the parse goes. Where the automaton
    accepts no longer phrase, a new one begins with this symbol, and the entry is negative.
    The last symbol class pads short stretches and changes nothing.
    """

    def __init__(self, sample: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in sample]
        learned = [symbols([text.encode()])[0].tobytes() for _, text in sample]
        used = sorted(set().union(*learned))
        self.width = len(used) + 2
        self.classes = np.full(256, len(used), dtype=np.int32)
        self.classes[used] = np.arange(len(used))
        # An automaton has at most two states a symbol. Rows that stay unused take no memory.
        table = np.empty((sum(2 * len(text) + 1 for text in learned), self.width), dtype=np.int32)
        self.roots = []
        base = 0
        for text in learned:
            moves = suffix_automaton(text)
            # entries are offsets of states in the flat table; an unknown symbol is a phrase of its own
            root = base * self.width
            part = table[base:base + len(moves)]
            part[:] = -1 - root
            for symbol, state in moves[0].items():
                part[:, self.classes[symbol]] = -1 - (root + state * self.width)
            for state, row in enumerate(moves):
                for symbol, target in row.items():
                    part[state, self.classes[symbol]] = root + target * self.width
            part[:, -1] = root + np.arange(len(moves)) * self.width
            self.roots.append(root)
            base += len(moves)
            del moves  # far larger than its part of the table; the next one takes its place
        self.table = table[:base].ravel()

    def phrases(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per text and language, and symbols per text."""
        data, begins = symbols(texts)
        counts = np.diff(begins)
        stretches = -(-counts // STRETCH)
        text_of = np.repeat(np.arange(len(texts)), stretches)
        nth = np.arange(len(text_of)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        start = begins[text_of] + nth * STRETCH
        size = np.minimum(STRETCH, begins[text_of + 1] - start)
        by = np.argsort(-size, kind="stable")  # so that those still running are always the first
        text_of, start, size = text_of[by], start[by], size[by]
        coded = self.classes[data]
        state = np.repeat(np.array(self.roots, dtype=np.int32)[:, None], len(start), axis=1)
        found = np.ones(state.shape, dtype=np.int32)
        running = np.searchsorted(-size, -np.arange(STRETCH), side="left")
        for step in range(int(size.max(initial=0))):
            n = running[step]
            to = self.table[state[:, :n] + coded[start[:n] + step]]
            ended = to >> 31
            found[:, :n] -= ended
            state[:, :n] = to ^ ended
        totals = np.stack([np.bincount(text_of, weights=f, minlength=len(texts)) for f in found], axis=1)
        return totals, counts


def _judge(texts: pa.Array, sample: tuple[tuple[str, str], ...]) -> tuple[list[str], np.ndarray]:
    parser = kept(Parser, sample)
    langs, scores = [], []
    for _, held in slices(texts, SLICE_BYTES):
        phrases, counts = parser.phrases(held)
        rates = phrases / np.maximum(counts, 1)[:, None]
        best = rates.argmin(axis=1)
        ordered = np.sort(rates, axis=1)
        next_best = ordered[:, 1] if rates.shape[1] > 1 else np.ones(len(held))
        langs += [parser.languages[b] for b in best]
        scores.append(np.clip(1 - ordered[:, 0] / np.maximum(next_best, 1e-12), 0, 1))
    return langs, np.concatenate(scores) if scores else np.zeros(0)


def with_language(docs: DataFrame, labelled: DataFrame, lang_as: str, score_as: str, *, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """``docs`` with the predicted language and a score from 0 (a tie) towards 1: by how
    large a part the winner's phrases are fewer than the runner-up's. Predictions use the
    text only; languages are learned from ``labelled``."""
    sample = tuple((lang, " ".join(texts)) for lang, texts in sorted(learn_sample(labelled, text_col, lang_col).items()))
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if not sample:
        return docs.withColumns({lang_as: F.lit(UNKNOWN), score_as: F.lit(0.0)})
    schema = T.StructType([*docs.schema.fields, T.StructField(lang_as, T.StringType()),
                           T.StructField(score_as, T.DoubleType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = _judge(batch.column(text_col), sample)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores)],
                                             names=[*batch.schema.names, lang_as, score_as])

    return docs.mapInArrow(judge, schema).withColumns({
        lang_as: F.when(has_letter, F.col(lang_as)).otherwise(UNKNOWN),
        score_as: F.when(has_letter, F.col(score_as)).otherwise(0.0)})


def predict_language(docs: DataFrame, labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """One row ``doc_id, lang_pred, score`` per document."""
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    renamed = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    return with_language(slim, renamed, "lang_pred", "score").drop("text")


def keep_known_languages(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without texts that have no letter or are in none of the languages learned.

    Text in a learned language falls apart into phrases of several symbols. Where even the best
    language needs more than one phrase for every ``LEAST_PHRASE`` symbols, the text is in another
    language or in none; ``FORGIVEN`` phrases don't count, so that short texts stay. If no row has
    a language, all texts with a letter stay. Only the texts go through Python.
    """
    sample = tuple((lang, " ".join(texts)) for lang, texts in sorted(learn_sample(docs, text_col, lang_col).items()))
    lettered = docs.where(F.col(text_col).rlike(r"\p{L}"))
    if not sample:
        return lettered

    def known(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0, dtype=bool)]
        for _, held in slices(texts, SLICE_BYTES):
            phrases, counts = kept(Parser, sample).phrases(held)
            found.append((phrases.min(axis=1) - FORGIVEN) * LEAST_PHRASE <= counts)
        return pa.array(np.concatenate(found))

    return lettered.where(F.arrow_udf(known, T.BooleanType())(F.col(text_col)))


def fold(id_col: Column, folds: int = 4) -> Column:
    """The fold of a row for held-out tests, from the CRC-32 of its id as text."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds
