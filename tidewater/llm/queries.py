"""The corpus operators applied to the tables of one folder.

Each function takes a Spark session and the folder that holds ``documents.parquet`` and the
other tables, and returns one row per document, page or found neighbour. Digests stand for
values that are too long to compare by eye; the operators return the values themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    alignment, decontamination, language, near_duplicates, neighbours, packing, pieces, repeats, secret_scan, sharding,
    toxicity, url_rules,
)
from tidewater.llm.url_rules import GivenRule

N_SHARDS = 8
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
#: Hosts and paths whose verdict is settled.
URL_RULES = (
    GivenRule("org", "/", "allow"),
    GivenRule("example.org", "/es/", "block"),
    GivenRule("example.org", "/en/1", "block"),
    GivenRule("com", "/fr/", "allow"),
    GivenRule("com", "/de/", "block"),
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and in which items."""
    found = decontamination.benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["n_words"])), F.lit(0)).alias("longest_match"))


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of equal row counts that share the mixture of sources."""
    placed = sharding.interleave(table(spark, root, "documents"), N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def piece_encoding(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    model = os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    coded = pieces.encode_pieces(table(spark, root, "documents"), model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = table(spark, root, "documents")
    remainder = language.fold(F.col("doc_id"))
    found = language.predict_language(docs, docs.where(remainder != 2))
    return found.select("doc_id", F.coalesce(remainder == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one that stays of each."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts and positions of the base kinds, and all positions."""
    found = secret_scan.find_secrets(table(spark, root, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*(rule.kind for rule in secret_scan.BASE_RULES)))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document. Labelled texts are graded 0 if they are good, 1 if
    they are poor, and 2 if they are toxic."""
    grade = F.when(F.col("toxic") == 1, 2).when(F.col("toxic") == 0, 1 - F.coalesce("quality", F.lit(1)))
    graded = table(spark, root, "labels").select("doc_id", grade.alias("grade"))
    found = toxicity.toxic_severity(table(spark, root, "documents"), graded)
    return found.select("doc_id", "severity", "chance", (F.col("chance") >= 0.5).alias("toxic"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be crawled."""
    return url_rules.judge_urls(table(spark, root, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def packed_documents(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    tokenizer = os.path.join(model_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    cut = packing.token_pieces(table(spark, root, "documents"), tokenizer, SEQUENCE_TOKENS)
    return packing.pack(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def tokenizer_links(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in each document, and
    how many documents share its links."""
    folder = model_dir or os.environ["TOKENIZER_DIR"]
    byte_file = os.path.join(folder, BYTE_TOKENIZER)
    aligned = alignment.align_tokens(table(spark, root, "documents"), byte_file, os.path.join(folder, PIECE_MODEL))
    written = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counted = alignment.with_link_counts(aligned.withColumn("groups_sha256", written).drop("groups"),
                                         alignment.vocabulary_size(byte_file))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def returning_words(docs: DataFrame) -> DataFrame:
    """Runs of returning words per document: their number, the one with the most turns (the first
    of equals), and digests of all runs and of the text without the returns."""
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.reduce("runs", F.element_at("runs", 1), lambda best, run: F.when(more(run, best), run).otherwise(best))
    written = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(written, F.lit("\n"))).otherwise("")
    return (repeats.collapse_runs(docs)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, best).alias("best"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
