import random

import corpus
import corpus_pipeline

COLUMNS = "doc_id long, text string, source string"


def test_one_row_of_each_group_stays_with_repeated_and_null_ids(spark):
    rng = random.Random(1)
    copied, unnamed, single, other = (corpus.prose(rng, 80, 9999) for _ in range(4))
    docs = spark.createDataFrame(
        [(None, copied, "a"), (4, copied, "a"), (4, copied, "a"), (4, copied + " end", "a"), (7, copied, "a"),
         (None, unnamed, "b"), (None, unnamed, "b"), (None, single, "c"), (4, other, "d"), (9, None, "e"), (9, None, "e")], COLUMNS)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.source, r.doc_id) for r in got.collect()) == [
        ("a", 4), ("b", None), ("c", None), ("d", 4), ("e", 9), ("e", 9)]


def test_contaminated_rows_go_and_clean_ones_stay_with_repeated_and_null_ids(spark, scratch):
    rng = random.Random(2)
    passage, clean = corpus.prose(rng, 30, 9999), corpus.prose(rng, 60, 9999)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, passage, "hit"), (None, clean, "a"), (1, passage, "hit"), (1, passage, "hit"),
                                  (1, clean, "b"), (2, None, "c")], COLUMNS)
    got = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert got.columns == docs.columns
    assert sorted((r.source, r.doc_id) for r in got.collect()) == [("a", None), ("b", 1), ("c", 2)]
