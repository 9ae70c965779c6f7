import random
import zlib
from collections import defaultdict

import pytest

from estatelens.llm import shards
import corpus


@pytest.mark.parametrize("count", [1, 5, 24])
def test_shards_are_whole_balanced_and_numbered(spark, count):
    rng = random.Random(count)
    rows = [(i, corpus.prose(rng, rng.randint(1, 60)), rng.choice(["en", "en", "de", None]),
             f"src{rng.randrange(9) if rng.random() < 0.6 else 0}", 1) for i in range(4000)]
    rows += [(5000, None, None, None, 1), (5001, "", "en", "src0", 1), (None, "é", "en", "src0", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")
    got = shards.number(shards.partition(docs, count).drop("slot").withColumn("u", (shards.F.col("text_crc32") % 97) / 97),
                        rows_per_run=500).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i in texts)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id])) for r in got)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(count))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 0.05 * sum(sizes.values()) / count + 800


def test_empty_table_and_identical_rows(spark):
    docs = spark.createDataFrame([(1, "same", "en", "s")] * 30, "doc_id long, text string, lang string, source string")
    assert shards.partition(docs.limit(0), 4).count() == 0
    got = shards.partition(docs, 4).collect()
    assert len(got) == 30 and len({r.shard for r in got}) == 1 and sorted(r.slot for r in got) == list(range(30))


def test_sources_that_start_alike_keep_their_documents_together(spark):
    docs = spark.createDataFrame([(i, f"{i:08d}", "en", f"https://{'abcd'[i % 4]}.example.org/") for i in range(400)],
                                 "doc_id long, text string, lang string, source string")
    found = {(r.doc_id % 4, r.shard) for r in shards.partition(docs, 4).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3)}


def test_ranks_follow_the_order_of_whole_values(spark):
    values = ["", "https://a", "https://b", "https://b/1", "é"] + [f"x{i:04d}" for i in range(3000)]
    rows = spark.createDataFrame([(v, v) for v in values * 2], "name string, place string").repartition(7)
    got = {(r.name, r.place) for r in shards.ranked(rows, "place").collect()}
    assert got == {(v, float(i)) for i, v in enumerate(sorted(values))}
