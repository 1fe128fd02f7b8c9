"""Secrets in text, found through a trigram index of the corpus.

A regular expression that must contain certain letters can only match a text that has their
trigrams. Each rule's expression is turned into a Boolean trigram query: all trigrams of one
string, or all of another. The index lists, for every trigram that some query asks for, the texts
that have it. Intersecting these lists gives a rule's candidates, and only they are searched with
the rule's expression. Rules without mandatory trigrams search every text.

Everything is built-in Spark functions. Positions count characters from 0, ends are exclusive.
Arrays of matches are worked on in blocks, as appending to one long array copies it each time.

Defined results for odd input: a null or empty text has no secrets; repeated rows are found
alike; a null id stays null; an empty table gives no rows; other columns are ignored, or kept
when texts are masked.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.names import unused
from tidewater.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches; those whose ``group`` is shorter than ``shortest`` are dropped."""

    kind: str
    pattern: str
    shortest: int
    group: int = 0

    @property
    def query(self) -> list[list[str]]:
        return trigram_query(self.pattern)


#: Assignments of credentials, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]+", 16),
)
#: What follows the BEGIN line of a private key: everything up to its END line. If that line is
#: missing, header fields and the base64 runs after them, with a last short one. Loops over groups
#: are possessive, as Java would otherwise need stack space for each turn.
_KEY_BODY = (r"""(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"""
             r"""|(?:[\s\\"',>#*]*+[A-Za-z-]+: [^\r\n\\]*+)*+"""
             r"""(?:(?:[\s\\"',>#*]*+[A-Za-z0-9+/=]{16,}+)++(?:[\s\\"',>#*]*+[A-Za-z0-9+/=]++)?"""
             r"""|[\s\\"',>#*]*+[A-Za-z0-9+/=]++\s*+(?![\s\S])))?""")
#: Published formats of tokens and keys that carry a prefix of their own.
PREFIX_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----" + _KEY_BODY, 27),
)
RULES = BASE_RULES + PREFIX_RULES
MASK = "[SECRET]"


#: Matches of a text that are worked on together.
BLOCK = 512


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BLOCK)),
                       lambda first: F.slice(items, first + 1, BLOCK))


def _ahead(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number, all those ahead of it combined; 0 for the first."""
    def walk(items: Column) -> Column:
        return F.aggregate(items, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("each")), lambda a, n: F.struct(
            combine(a["at"], n).alias("at"), F.concat(a["each"], F.array(a["at"])).alias("each")))

    def joined(walked: Column) -> Column:
        return F.flatten(F.zip_with(walked, walk(F.transform(walked, lambda w: w["at"]))["each"],
                                    lambda w, before: F.transform(w["each"], lambda n: combine(before, n))))

    return _bound(numbers, lambda bound: _bound(F.transform(_blocks(bound), walk), joined))


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``row_key, kinds`` for the texts that some rule with mandatory trigrams has to search."""
    asked = [(rule.kind, n, gram, len(grams)) for rule in rules
             for n, grams in enumerate(rule.query) for gram in grams]
    grams = sorted({gram for _, _, gram, _ in asked})
    lowered = texts.select("row_key", F.lower("text").alias("lowered"))
    index = lowered.select("row_key", F.explode(F.array_compact(F.array(
        *(F.when(F.contains("lowered", F.lit(g)), F.lit(g)) for g in grams)))).alias("gram")).distinct()
    queries = texts.sparkSession.createDataFrame(asked, "kind string, alternative int, gram string, needed int")
    return (index.join(F.broadcast(queries), "gram")
            .groupBy("row_key", "kind", "alternative", "needed").agg(F.count(F.lit(1)).alias("found"))
            .where("found = needed").groupBy("row_key").agg(F.collect_set("kind").alias("kinds")))


def spans_of(text: Column, rule: Rule) -> Column:
    """All leftmost matches of a rule that don't overlap, as an array of ``start, end, kind``.

    The pieces between matches and the matches themselves alternate, so a running sum of
    their lengths gives the positions.
    """
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    judged = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length) if rule.group else whole
    span = "array<struct<start:int,end:int,kind:string>>"

    def placed(matches: Column) -> Column:
        at = _ahead(F.transform(matches, lambda m: m["gap"] + F.coalesce(m["size"], F.lit(0))), lambda a, b: a + b)
        return F.array_compact(F.zip_with(matches, at, lambda m, at: F.when(m["judged"] >= rule.shortest, F.struct(
            (at + m["gap"]).alias("start"), (at + m["gap"] + m["size"]).alias("end"), F.lit(rule.kind).alias("kind")))))

    found = _bound(F.arrays_zip(gaps.alias("gap"), whole.alias("size"), judged.alias("judged")), placed)
    return F.when(text.rlike(rule.pattern), found.cast(span)).otherwise(F.array().cast(span))


def with_spans(docs: DataFrame, spans_as: str, *, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with an array of ``start, end, kind``, ordered by start and then by the order
    of the rules."""
    key, kinds = unused(docs, "row_key"), unused(docs, "kinds")
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows with equal texts may share a key: they are candidates for the same rules. The id
    # columns spread such rows over the tasks.
    spread = [F.col(f"`{f.name}`") for f in docs.schema.fields if f.dataType.typeName() in ("long", "integer", "string")]
    keyed = docs.withColumn(key, F.xxhash64(*spread, text))
    found = (candidates(keyed.select(F.col(key).alias("row_key"), text.alias("text")), rules)
             .select(F.col("row_key").alias(key), F.col("kinds").alias(kinds)))
    each = [F.when(F.array_contains(kinds, rule.kind), spans_of(text, rule)) if rule.query else spans_of(text, rule)
            for rule in rules]
    order = F.array(*(F.lit(rule.kind) for rule in rules))
    ranked = F.array_sort(F.transform(F.flatten(F.array_compact(F.array(*each))), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return (keyed.join(found, key, "left")
            .withColumn(spans_as, F.transform(ranked, lambda s: F.struct(s["start"], s["end"], s["kind"])))
            .drop(key, kinds))


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row ``doc_id, spans`` per document."""
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return with_spans(slim, "spans", rules=rules).select("doc_id", "spans")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``MASK``; overlapping spans become one mask."""
    def block_masked(cuts: Column) -> Column:
        first = F.get(cuts, F.lit(0))["from"]
        stretch = F.substring(text, first + 1, F.get(cuts, F.size(cuts) - 1)["to"] - first)
        return _bound(F.struct(stretch.alias("text"), first.alias("first")), lambda s: F.array_join(F.transform(
            cuts, lambda c: F.concat(F.substring(s["text"], c["from"] - s["first"] + 1, c["to"] - c["from"]), F.lit(MASK))), ""))

    def whole_masked(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: s["end"])
        cuts = F.array_compact(F.zip_with(spans, _ahead(ends, F.greatest), lambda s, at: F.when(
            s["start"] >= at, F.struct(at.alias("from"), s["start"].alias("to")))))
        rest = F.substring(text, F.coalesce(F.array_max(ends), F.lit(0)) + 1, F.length(text))
        return F.concat(F.array_join(_bound(cuts, lambda c: F.transform(_blocks(c), block_masked)), ""), rest)

    return _bound(spans, whole_masked)


def mask_secrets(docs: DataFrame, *, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the secrets in their texts masked. No row is dropped."""
    spans = unused(docs, "spans")
    return (with_spans(docs, spans, text_col=text_col, rules=rules)
            .withColumn(text_col, F.when(F.size(spans) > 0, masked(F.col(text_col), F.col(spans))).otherwise(F.col(text_col)))
            .drop(spans))
