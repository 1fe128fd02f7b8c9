"""Verdicts on URLs: given rules first, then association rules mined from judged URLs.

A URL is a set of tokens: its host's labels and their place, its folders, and the names of its
query parameters. Spark's FP-growth finds token combinations that are frequent among URLs with
a known verdict. Those that come with one verdict in at least ``CONFIDENCE`` of the cases
become rules. An inverted index lists each rule under its rarest token; a URL looks up its own
tokens there and takes the rules whose tokens it has all of. The surest rule decides.

Everything is built-in Spark functions and Spark's own learner. Defined results for odd input:
a null URL, or one without ``://``, has empty host and path, no tokens, and the default
verdict; repeated rows get the same verdict; with no judged URL at all, everything that no
given rule fits gets the default; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import saved

SUPPORT = 0.005
CONFIDENCE = 0.8
DEFAULT = "allow"
VERDICTS = ("allow", "block")


@dataclass(frozen=True)
class GivenRule:
    """Fits ``host`` and its subdomains where the URL's path begins with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def given_rule(host: Column, path: Column, rules: tuple[GivenRule, ...]) -> Column:
    """Name and verdict of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def tokens_of(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL, sorted. Numbers in the path are left out."""
    labels = F.reverse(F.split(host, r"\."))
    named = F.transform(labels, lambda label, i: F.concat(F.lit("host"), i.cast("string"), F.lit("="), label))
    folders = F.transform(F.filter(F.split(path, "/"), lambda p: (p != "") & ~p.rlike("^[0-9]+")), lambda p: F.concat(F.lit("path="), p))
    keys = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1)), lambda k: F.concat(F.lit("key="), k))
    return F.when(host != "", F.array_sort(F.array_distinct(F.concat(named, folders, keys)))).otherwise(F.array().cast("array<string>"))


def mine_rules(judged: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``tokens, verdict, confidence, held`` mined from ``judged`` (``tokens, verdict``)."""
    marks = [f"verdict={v}" for v in VERDICTS]
    baskets = judged.select(F.concat("tokens", F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    sets = model.freqItemsets.select(
        F.array_sort(F.array_except("items", F.array(*map(F.lit, marks)))).alias("tokens"),
        F.array_intersect("items", F.array(*map(F.lit, marks))).alias("marks"), "freq")
    whole = sets.where(F.size("marks") == 0).select("tokens", F.col("freq").alias("of"))
    return (sets.where((F.size("marks") == 1) & (F.size("tokens") > 0)).join(whole, "tokens")
            .select("tokens", F.substring_index(F.col("marks")[0], "=", -1).alias("verdict"),
                    (F.col("freq") / F.col("of")).alias("confidence"), F.col("freq").alias("held"))
            .where(F.col("confidence") >= confidence))


def mined_verdicts(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """``tokens, verdict`` for the distinct token sets that some rule fits."""
    spread = rules.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    index = (rules.withColumn("rule", F.col("tokens")).withColumn("token", F.explode("tokens")).join(spread, "token")
             .groupBy("rule", "verdict", "confidence", "held").agg(F.min(F.struct("uses", "token"))["token"].alias("token")))
    return (tokens.withColumn("token", F.explode("tokens")).join(index, "token")
            .where(F.size(F.array_except("rule", "tokens")) == 0)
            .groupBy("tokens").agg(F.max(F.struct("confidence", "held", "verdict"))["verdict"].alias("mined")))


def judge_urls(pages: DataFrame, rules: tuple[GivenRule, ...], *, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row ``page_id, host, path, rule, verdict, mined`` per page. URLs that a given rule
    fits are the examples from which the verdicts on the others are learned."""
    url, host, path = F.col("url"), F.col("host"), F.col("path")
    rows = (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
            .withColumns({"host": host_of(url), "path": path_of(url)})
            .withColumns({"given": given_rule(host, path, rules), "tokens": tokens_of(url, host, path)}))
    judged = rows.where("given is not null").select("tokens", F.col("given.verdict").alias("verdict"))
    mined = mined_verdicts(rows.where("given is null").select("tokens").distinct(), saved(mine_rules(judged)))
    return (rows.join(mined, "tokens", "left")
            .select("page_id", "host", "path", F.col("given.rule").alias("rule"),
                    F.coalesce("given.verdict", "mined", F.lit(DEFAULT)).alias("verdict"), "mined"))
