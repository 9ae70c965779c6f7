import hashlib
import math
import random
import re
import zlib
from collections import Counter

import corpus
import pytest

from estatelens.llm import ranking, resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plainly(docs, target, percent, least, longest, buckets):
    """(doc_id: n_features, weight, score) and the drawn ids in order, by a full sort."""
    def features(text):
        words = corpus.words(text, WORDS)
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for _, text in rows for b in features(text)[1]) for rows in (docs, target))
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in s}
    out, pool = {}, []
    for doc_id, text in docs:
        n, found = features(text)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[doc_id] = len(found), weight, score
        if n >= least:
            pool.append((-score, doc_id))
    return out, [d for _, d in sorted(pool)[:len(pool) * percent // 100]]


@pytest.mark.parametrize("percent, longest, bracket", [(10, 1, 0.001), (50, 2, 0.0), (100, 1, 0.02), (0, 1, 0.1)])
def test_equals_a_full_sort(spark, percent, longest, bracket):
    docs = corpus.documents()
    target = [(1, "w1 w2 w3 w4 É w9"), (2, None), (3, corpus.prose(random.Random(3), 300))]
    want, drawn = plainly(docs, target, percent, 20, longest, 500)
    rows = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int").repartition(5)
    got = resampling.resample(rows, spark.createDataFrame(target, "item_id long, text string"), percent=percent,
                              longest=longest, buckets=500, bracket=bracket).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in got} == want and len(got) == len(docs)
    assert [r.doc_id for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(drawn) + 1))


def test_ties_repeated_rows_and_null_ids_are_drawn_one_by_one(spark):
    text = " ".join(["same"] * 20)
    rows = spark.createDataFrame([(7, text)] * 40 + [(None, text)] * 10 + [(1, "short")] * 50, "doc_id long, text string")
    got = resampling.resample(rows, rows.limit(0), percent=50).collect()
    assert len(got) == 100 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 26))
    assert all(r["rank"] is None for r in got if r.doc_id == 1)


def test_empty_corpus(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(rows, rows).count() == 0


def test_a_crowded_score_widens_no_further_than_needed(spark):
    scores = spark.createDataFrame([(min(i, 700),) for i in range(1000)], "score long")
    for wanted in (1, 299, 300, 301, 700, 1000):
        low, high, above = resampling.cutoff_bracket(scores, wanted, 1000)
        cutoff = sorted((min(i, 700) for i in range(1000)), reverse=True)[wanted - 1]
        assert low <= cutoff <= high and above == sum(min(i, 700) > high for i in range(1000)) < wanted


def test_ranks_over_many_tasks(spark):
    values = [i % 97 for i in range(5000)]
    got = ranking.ranked(spark.createDataFrame([(v,) for v in values], "v long").repartition(9), ranking.F.desc("v")).collect()
    assert [r.v for r in sorted(got, key=lambda r: r["rank"])] == sorted(values, reverse=True)
    assert sorted(r["rank"] for r in got) == list(range(1, 5001))
