"""Training-corpus pipeline: raw documents in, deduplicated token ids out.

``STAGES`` lists the steps in order. Each takes the documents its predecessor kept;
all but the last return them with their columns. ``run`` writes every stage's result
to the shared checkpoint folder and reads it back for the next.

Ids may repeat or be null: stages that drop documents judge every row by a number of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import byte_bpe, decontaminate, near_duplicates, quality_rules, secrets
from estatelens.llm.jobs import rank_path
from estatelens.llm.storage import settled, written

ROW = "_row"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or full of symbols."""
    return quality_rules.judge(docs.select(F.struct("*").alias("row"), "text", "lang")).filter("kept").select("row.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, stored so that each read sees the same one."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that of the smallest id, without an id only if none has one."""
    rows = _numbered(docs)

    def first_rows() -> DataFrame:
        groups = near_duplicates.group(rows, ROW).select(F.col("doc_id").alias(ROW), "component_id")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first")
        return groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first).select(f"first.{ROW}")

    kept = settled(first_rows, "kept")
    return rows.join(kept, ROW, "left_semi").drop(ROW)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    rows = _numbered(docs)
    hit = settled(lambda: decontaminate.judge(rows, benchmark, ROW).filter("contaminated").select(F.col("doc_id").alias(ROW)), "hit")
    return rows.join(hit, ROW, "left_anti").drop(ROW)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; no document is dropped."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers.

    Codecs end with their tasks, so idle workers hold no memory that the next run's stages need.
    """
    return byte_bpe.encode(docs, rank_path(), keep=False).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
