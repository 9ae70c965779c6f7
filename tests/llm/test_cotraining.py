import os

from pyspark.sql import functions as F

from estatelens.llm import cotraining


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 0
    scored = cotraining.score(docs, labels.filter(~held_out)).join(labels.filter(held_out), "doc_id")
    right = {r.quality: r.right for r in scored.groupBy("quality").agg(
        F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double")).alias("right")).collect()}
    assert right[1] >= 0.97 and right[0] >= 0.9


def test_odd_rows_and_few_labels(spark):
    docs = spark.createDataFrame([(1, "good words here", "en", "a", 9.0), (2, "### $$$ |||", "en", "a", 9.0), (3, None, None, None, 9.0),
                                  (None, "", "en", "b", 9.0), (1, "good words here", "en", "a", 9.0)],
                                 "doc_id long, text string, lang string, source string, score double")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (8, 1), (5, 0), (5, 1)], "doc_id long, quality int")
    got = cotraining.score(docs, labels).collect()
    assert [r.doc_id for r in got] == [1, 2, 3, None, 1] and got[0] == got[4]
    assert got[0].kept and not got[1].kept
    assert {r.score for r in cotraining.score(docs, labels.filter("quality = 1")).collect()} == {0.5}
    assert cotraining.score(docs.limit(0), labels).count() == 0


def test_every_unlabelled_document_teaches(spark):
    """Made-up documents: only unlabelled ones hold the word 'zork', and only their source tells that they are bad."""
    labelled = [(i, f"{'nice' if i % 2 else 'poor'} {i}", "en", "fine" if i % 2 else "spam") for i in range(200)]
    unlabelled = [(1000 + i, f"zork {i}", "en", "spam") for i in range(300)] + [(2000 + i, f"mork {i}", "en", "fine") for i in range(300)]
    asked = [(5000, "zork", "xx", None), (5001, "mork", "xx", None)]
    schema = "doc_id long, text string, lang string, source string"
    docs = spark.createDataFrame(labelled + unlabelled + asked, schema)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")

    def scores(df, **options):
        return {r.doc_id: r.score for r in cotraining.score(df, labels, **options).collect()}

    alone, taught = scores(docs, rounds=0), scores(docs)
    assert alone[5000] == alone[5001]
    assert taught[5000] < taught[5001]
    assert scores(docs.repartition(7)) == taught  # counts do not depend on how the rows are spread


def test_very_long_text(spark):
    docs = spark.createDataFrame([(1, "good words " * 400_000, "en", "a"), (2, "# $ " * 10, "en", "b")], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in cotraining.score(docs, labels).collect()} == {1: True, 2: False}
