"""Corpus jobs of (spark, root): each applies one text operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import (
    byte_bpe, cotraining, decontaminate, divergence, katz, main_text, near_duplicates, packing, quality_rules,
    resampling, secrets, shards, url_rules,
)

URL_RULES = (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
    ("com/fr/", "allow"), ("com/de/", "block"),
)
SHARDS = 24


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def rank_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages the allow and block rules let through."""
    return url_rules.judge(_table(spark, root, "pages"), url_rules.rule_table(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a model of six sevenths of the corpus."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return katz.score(_table(spark, root, "documents"), ~held_out).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by equal or nearly equal two-word shingles."""
    return near_duplicates.group(_table(spark, root, "documents"), width=2)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shards of nearly equal bytes that keep documents with like metadata together."""
    return shards.partition(_table(spark, root, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from the labelled ones."""
    return cotraining.score(_table(spark, root, "documents"), _table(spark, root, "labels"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = decontaminate.judge(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page."""
    return main_text.extract_pages(_table(spark, root, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials, with counts of the strong kinds."""
    found = secrets.scan(_table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter("spans", lambda s: s["kind"].isin(*secrets.STRONG))
    return found.select("doc_id", *[count(kind) for kind in secrets.STRONG],
                        _sha256(secrets.as_text(strong)).alias("base_sha256"),
                        secrets.as_text(F.col("spans")).alias("spans"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of each document, with digests of its ids and of the decoded bytes."""
    encoded = byte_bpe.encode(_table(spark, root, "documents"), rank_path())
    return byte_bpe.decode(encoded, rank_path()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return quality_rules.judge(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_stop_words")


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of the documents that is most like the benchmark's texts, in order, and every document's score."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How each source's vocabulary differs from the others of its language, and by which terms."""
    return divergence.audit(_table(spark, root, "documents"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 4096 tokens."""
    pieces = packing.tokenize(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
