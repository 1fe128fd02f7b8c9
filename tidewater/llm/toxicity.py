"""Severity of toxic text by cumulative-link ordinal regression.

Grades are ordered from 0 (clean) upwards. One weight per word gives a text's score, and the
chance of a grade above k is the logistic function of the score less threshold k. All
thresholds share the weights. The expected severity is the sum of these chances.

Features are the distinct words of a text. Only words whose link with the grades is far beyond
chance get a weight (a score test against the model without words), so that long texts gather no
noise. The model is fitted on a bounded
sample: ``SAMPLE_ROWS`` graded texts with the smallest hashes. Every text is scored whole.

Defined results for odd input: a null or empty text has the severity that the thresholds alone
give; ungraded rows and grades below 0 aren't learned from; with fewer than two grades every
text has severity 0; an id with several grades counts once with its highest; repeated rows
score alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import ALPHANUMERIC, slices, words_of

SAMPLE_ROWS = 10_000
#: Graded texts that a word must occur in to get a weight.
LEAST_TEXTS = 5
#: Standard errors by which a word's score must differ from zero.
SURE = 5.0
#: Keeps the weight of a word finite that only occurs in the highest grade.
PENALTY = 1e-5
ROUNDS = 1000
SLICE_BYTES = 1 << 20


@dataclass
class OrdinalModel:
    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each text and threshold, the chance of a higher grade."""
        return _logistic(scores[:, None] - self.thresholds[None, :])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _climb(row: np.ndarray, column: np.ndarray, n_words: int, grades: np.ndarray, n_thresholds: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by proximal gradient steps that are scaled for each weight.
    Text ``row[i]`` holds word ``column[i]``."""
    reached = np.array([(grades > k).mean() for k in range(n_thresholds)]).clip(1e-4, 1 - 1e-4)
    thresholds = np.log(1 / reached - 1)
    weights = np.zeros(n_words)
    squares, edge_squares = np.full(n_words, 1e-10), np.full(n_thresholds, 1e-10)
    at = np.arange(len(grades))
    for _ in range(ROUNDS):
        scores = np.bincount(row, weights[column], minlength=len(grades))
        # chance of at most each grade, from "none" to "any"
        up_to = np.zeros((len(grades), n_thresholds + 2))
        up_to[:, 1:-1] = _logistic(thresholds[None, :] - scores[:, None])
        up_to[:, -1] = 1
        below, upto = up_to[at, grades], up_to[at, grades + 1]
        chance = np.maximum(upto - below, 1e-12)
        slope = (1 - upto - below) / len(grades)
        gradient = np.bincount(column, slope[row], minlength=n_words)
        edge = np.zeros(n_thresholds + 2)
        np.add.at(edge, grades + 1, -upto * (1 - upto) / chance / len(grades))
        np.add.at(edge, grades, below * (1 - below) / chance / len(grades))
        squares += gradient ** 2
        edge_squares += edge[1:-1] ** 2
        step = 0.5 / np.sqrt(squares)
        moved = weights - step * gradient
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        thresholds = np.maximum.accumulate(thresholds - 0.5 / np.sqrt(edge_squares) * edge[1:-1])
    return weights, thresholds


def fit(features: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Maximise the penalised likelihood of ``grades`` given each text's distinct words."""
    n_thresholds = int(grades.max(initial=0))
    if not len(grades) or n_thresholds == 0 or grades.min() == n_thresholds:
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.full(max(n_thresholds, 1), 35.0))
    words, column, held = np.unique(np.concatenate(features), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    common = held >= LEAST_TEXTS
    used = common[column]
    row, column, words = row[used], (np.cumsum(common) - 1)[column[used]], words[common]

    share = np.bincount(grades, minlength=n_thresholds + 1).cumsum() / len(grades)
    slope = 1 - share[grades] - np.append(0, share)[grades]
    score = np.bincount(column, slope[row], minlength=len(words))
    kept = np.abs(score) >= SURE * slope.std() * np.sqrt(np.bincount(column, minlength=len(words)))
    used = kept[column]
    row, column, words = row[used], (np.cumsum(kept) - 1)[column[used]], words[kept]
    weights, thresholds = _climb(row, column, len(words), grades, n_thresholds)
    return OrdinalModel(words, weights, thresholds)


def _distinct_words(texts: list[bytes | None]) -> list[np.ndarray]:
    words = words_of(texts, ALPHANUMERIC)
    return [np.unique(words.hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:])]


def learn_severity(docs: DataFrame, graded: DataFrame) -> OrdinalModel:
    """Fit the model on ``docs`` (``doc_id, text``) that ``graded`` (``doc_id, grade``) covers."""
    sample = (graded.where("grade >= 0 and doc_id is not null").groupBy("doc_id").agg(F.max("grade").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, held in slices(batch.column(1), SLICE_BYTES):
                found = pa.array([w.tobytes() for w in _distinct_words(held)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(held)), found], names=["grade", "words"])

    rows = (docs.join(F.broadcast(sample), "doc_id").select(F.col("grade").cast("int"), "text")
            .mapInArrow(words, "grade int, words binary").toArrow())
    return fit([np.frombuffer(w, dtype=np.uint64) for w in rows["words"].to_pylist()],
               rows["grade"].to_numpy().astype(np.int64))


def score_severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``doc_id, severity, chance`` for ``docs`` (``doc_id, text``): the expected grade, and
    the chance of the highest grade."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, held in slices(batch.column(1), SLICE_BYTES):
                scores = np.zeros(len(held))
                words = words_of(held, ALPHANUMERIC)
                if len(model.words) and len(words.hashes):
                    place = np.minimum(np.searchsorted(model.words, words.hashes), len(model.words) - 1)
                    hit = np.flatnonzero(model.words[place] == words.hashes)
                    text = np.searchsorted(words.bounds, hit, side="right") - 1
                    once = np.unique(text * len(model.words) + place[hit])
                    scores = np.bincount(once // len(model.words), model.weights[once % len(model.words)], len(held))
                above = model.above(scores)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(held)), pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
                    names=["doc_id", "severity", "chance"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, severity double, chance double")


def toxic_severity(docs: DataFrame, graded: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   grade_col: str = "grade") -> DataFrame:
    """Learn from the graded documents and score all of them."""
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return score_severity(slim, learn_severity(slim, graded.select(F.col(id_col).alias("doc_id"), F.col(grade_col).alias("grade"))))
