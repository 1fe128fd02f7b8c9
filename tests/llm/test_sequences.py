"""Packing, token alignment and periodic runs against plain computations on odd texts."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import alignment, packing, queries, repeats

DOCS = "doc_id long, text string, length string, sequence_id string, row string"
PARTS = ["a", "the", "Words", " ", " ", "  ", "\n", "\t", "é", "▁", "<|endoftext|>", "\x1c", "\xa0", "it's", "12", "中文", "\U0001f600",
         "\x00", "!!", ".", "    ", "̌", "J", "<0x41>", "\r\n", "aaaa"]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i if i != 3 else None, t, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    odd = ["".join(rng.choice(PARTS, rng.integers(1, 25))) for _ in range(600)]
    return [None, "", " ", "plain words", "plain words", *odd, "long " * 5000]


def test_pieces_are_the_library_s_ids(spark, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    got = {}
    for r in packing.token_pieces(_docs(spark, texts), _file("word_bpe_49k.json"), 100).orderBy("piece").collect():
        ids = got.setdefault(r["doc_id"], [])
        assert r["start"] == len(ids) and r["length"] == len(r["ids"]) // 4 <= 100 and r["piece"] == len(ids) // 100
        ids += np.frombuffer(r["ids"], "<u4").tolist()
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i if i != 3 else None] == [*library.encode(text or "", add_special_tokens=False).ids, 0], text


def test_sequences_are_full_and_without_gaps(spark):
    rng = np.random.default_rng(1)
    full = [np.diff([0, *sorted(rng.choice(range(1, 100), rng.integers(0, 6), replace=False)), 100]) for _ in range(900)]
    lengths = [None, 0, -5, 101, *map(int, rng.permutation(np.concatenate(full)))]  # 900 sequences can hold them
    rows = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "id long, length int, task string").repartition(7)
    got = packing.pack(rows, 100).toPandas()
    assert len(got) == len(lengths) and list(got.columns) == ["id", "length", "task", "sequence_id", "offset"]
    assert set(got[got.sequence_id.isna()].id) == {0, 1, 2, 3}
    placed = got.dropna(subset=["sequence_id"]).sort_values(["sequence_id", "offset"])
    for _, bin_ in placed.groupby("sequence_id"):
        assert (bin_.offset == bin_.length.cumsum() - bin_.length).all() and bin_.length.sum() <= 100
    assert placed.sequence_id.nunique() <= 905
    assert packing.pack(rows.limit(0), 100).count() == 0


def test_fullest_combination_equals_all_combinations():
    rng = np.random.default_rng(2)
    for _ in range(300):
        counts = {int(n): int(c) for n, c in zip(rng.integers(1, 40, 5), rng.integers(1, 5, 5))}
        room = int(rng.integers(0, 60))
        sums = {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1) if s + n * k <= room}
        chosen = packing.fullest(counts, room)
        assert sum(n * k for n, k in chosen.items()) == max(sums) and all(k <= counts[n] for n, k in chosen.items())


def _plain_alignment(texts):
    """Links of whole texts, by overlapping byte ranges."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    first, second = Tokenizer.from_file(_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    symbols = alignment.byte_symbols()
    found = []
    for text in texts:
        a, b = first.encode(f" {text}", add_special_tokens=False).ids if text else [], second.encode(text or "")
        bytes_a = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else
                   second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            found.append((0, 0, "", []))
            continue
        ends_a, ends_b = np.cumsum([0, *map(len, bytes_a)]), np.cumsum([0, *map(len, bytes_b)])
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if ends_a[i] < ends_b[j + 1] and ends_b[j] < ends_a[i + 1]]
        cuts = sorted(set(ends_a) & set(ends_b))
        inside = lambda ids, ends, low, high: ",".join(str(t) for t, end in zip(ids, ends[1:]) if low < end <= high)
        groups = [f"{inside(a, ends_a, low, high)}|{inside(b, ends_b, low, high)}" for low, high in zip(cuts, cuts[1:])]
        found.append((len(a), len(b), ";".join(groups), links))
    return found


@pytest.mark.parametrize("frequent", [1 << 20, 40])
def test_links_equal_overlaps(spark, texts, frequent):
    texts = texts[:300]
    plain = _plain_alignment(texts)
    docs = Counter(link for *_, links in plain for link in set(links))
    best = {}
    for (a, _), n in docs.items():
        best[a] = max(best.get(a, 0), n)
    aligned = alignment.align_tokens(_docs(spark, texts), _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model"))
    size = alignment.vocabulary_size(_file("byte_bpe_50k.json"))
    got = {r["doc_id"]: r for r in alignment.with_link_counts(aligned, size, frequent=frequent).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        r = got[i if i != 3 else None]
        assert (r["n_a"], r["n_b"], r["groups"], r["n_links"]) == (n_a, n_b, groups, len(links)), texts[i]
        assert r["count_sum"] == sum(docs[link] for link in links)
        assert r["n_best"] == sum(docs[link] == best[link[0]] for link in links)
    assert alignment.with_link_counts(aligned.limit(0), size).count() == 0


def _plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q) and i > start:
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((start, q, end - start) for (start, end), q in found.items())


def test_runs_equal_a_search_by_every_period(spark):
    rng = np.random.default_rng(6)
    texts = [None, "", " \t\n ", "a", "a " * 23, "a " * 24, "é\xa0b " * 30, "a b c d e f g h i " * 60]
    for _ in range(500):
        letters = list("abcdefghijkl")[:rng.choice([1, 2, 3, 12])]
        words = rng.choice(letters, rng.integers(0, 90)).tolist()
        for _ in range(rng.integers(0, 4)):
            turn, at = rng.choice(letters, rng.integers(1, 30)).tolist(), rng.integers(0, len(words) + 1)
            words[at:at] = (turn * 7)[:rng.integers(1, 7 * len(turn) + 1)]
        texts.append(rng.choice([" ", "\n", " \r\n"]).join(words))
    docs = _docs(spark, texts)
    got = {r["doc_id"]: r for r in repeats.collapse_runs(docs).collect()}
    best = {r["doc_id"]: r for r in queries.returning_words(docs).collect()}
    assert len(got) == len(best) == len(texts)
    total = 0
    for i, text in enumerate(texts):
        words, key = (text or "").encode().split(), i if i != 3 else None
        expected = _plain_runs(words)
        total += len(expected)
        assert [(r["start"], r["period"], r["length"]) for r in got[key]["runs"]] == expected, text
        dropped = {w for start, q, length in expected for w in range(start + q, start + length)}
        assert got[key]["collapsed"].encode() == b" ".join(w for n, w in enumerate(words) if n not in dropped)
        top = max(expected, key=lambda r: (r[2] * 1000 // r[1], -r[0], -r[1]), default=None)
        assert best[key]["n_runs"] == len(expected)
        assert best[key]["exponent_milli"] == (top and top[2] * 1000 // top[1])
    assert total > 100 and repeats.collapse_runs(docs.where(F.lit(False))).count() == 0


def test_accented_words_go_to_the_model_directly():
    ids = packing.WordIds(open(_file("word_bpe_49k.json")).read())
    words = [a + b + mark for a in map(chr, range(0xC0, 0x100)) for b in ("", "x", "\u00c9", "\u00df", "\u00d7") for mark in ("", ".", "?!")]
    expected = {word: ids.library.encode(word, add_special_tokens=False).ids for word in words}
    assert {word: np.frombuffer(ids[word.encode()], "<u4").tolist() for word in words} == expected
    ids.clear()
    ids.library = None  # these words don't need it
    assert [len(ids[word.encode()]) // 4 for word in ("\u00c9t\u00e9", "stra\u00dfe")] == [
        len(ids.model.tokenize(word)) for word in ("\u00c3\u00a9t\u00c3\u00a9", "stra\u00c3\u0141e")]
