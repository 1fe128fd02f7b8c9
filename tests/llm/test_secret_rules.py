"""Trigram queries of expressions, and texts with very many matches."""

from __future__ import annotations

import re

import pytest

from tidewater.llm import secret_scan
from tidewater.llm.trigrams import trigram_query


@pytest.mark.parametrize("pattern,strings", [
    ("AKIA[A-Z0-9]+", {"akia"}), ("gh[ps]_[a-z]+", {"ghp_", "ghs_"}), ("(?:key|code)s?=x", {"key=x", "keys=x", "code=x", "codes=x"}),
    ("[0-9]+(?:abc)+", {"abc"}), ("(?:abc)*", None), ("ab[0-9]", None), ("abcd|e", None), ("(?:abc|x)y", None), ("(", None),
])
def test_query_of_an_expression(pattern, strings):
    expected = sorted(sorted({s[i:i + 3] for i in range(len(s) - 2)}) for s in strings or ())
    assert sorted(trigram_query(pattern)) == expected


def test_short_mandatory_strings_search_every_text(spark):
    rule = secret_scan.Rule("pin", "#[0-9]+", 3)
    docs = spark.createDataFrame([(1, "a #1234"), (2, None), (3, "#1")], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(docs, rules=(rule,)).collect()}
    assert found == {1: [(2, 7, "pin")], 2: [], 3: []}


def test_text_with_very_many_matches(spark):
    # made-up checksums and keys; every third one is too short to count, some rules overlap
    text = "é ".join(f"{n:015x}{'0' * (n % 3)}" + (f" token={n:012x}{n:08x}" if n % 7 == 0 else "") for n in range(60_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = secret_scan.find_secrets(docs).first().spans
    expected = sorted((m.start(), n, m.end()) for n, rule in enumerate(secret_scan.BASE_RULES)
                      for m in re.finditer(rule.pattern, text) if len(m.group(rule.group)) >= rule.shortest)
    assert [(s.start, s.end) for s in spans] == [(start, end) for start, _, end in expected]
    plain, at = [], 0
    for start, _, end in expected:
        if start >= at:
            plain += [text[at:start], secret_scan.MASK]
        at = max(at, end)
    assert secret_scan.mask_secrets(docs).first().text == "".join(plain) + text[at:]
