import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from estatelens.llm import katz
import corpus


class Plain:
    """The same model, word by word."""

    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            tokens = [*corpus.words(text), None]
            self.words.update(tokens)
            self.pairs.update(zip([None, *tokens], tokens))
        self.total = sum(self.words.values())
        self.after = {}
        for (a, b), n in self.pairs.items():
            self.after.setdefault(a, {})[b] = n
        of_count = Counter(self.pairs.values())
        self.factors = katz.discounts(katz.np.array([of_count[r] for r in range(1, 7)]))

    def single(self, word):
        return (self.words[word] + 1) / (self.total + len(self.words) + 1)

    def chance(self, before, word):
        seen = self.after.get(before)
        if not seen:
            return self.single(word)
        spare = all(n > 5 for n in seen.values())
        count = self.words[before] + spare
        share = {w: (n if n > 5 else self.factors[n - 1] * n) / count for w, n in seen.items()}
        if word in share:
            return share[word]
        return (1 - sum(share.values())) / (1 - sum(map(self.single, seen))) * self.single(word)


@pytest.mark.parametrize("keys", [2_000_000, 400])
def test_scores_equal_the_plain_model(spark, monkeypatch, keys):
    monkeypatch.setattr(katz, "KEYS_PER_PART", keys)
    rows = [*corpus.documents(8), *[(800 + i, "again and again " * 4) for i in range(9)], (None, "w1 w2"), (900, "w1 w2")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double").repartition(3)
    got = katz.score(docs, F.col("doc_id") % 3 != 0).collect()
    model = Plain([t for i, t in rows if i is not None and i % 3])
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        tokens = [*corpus.words(texts[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in model.words for t in tokens), model.total)
        assert math.isclose(r.base_score, sum(math.log10(model.single(t)) for t in tokens), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(model.chance(a, b)) for a, b in zip([None, *tokens], tokens)), rel_tol=1e-9)
    for before in [None, "again", "and", "w1", "never seen"]:
        assert math.isclose(sum(model.chance(before, w) for w in [*model.words, "unknown"]), 1)


def test_empty_table_and_no_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert katz.score(docs.limit(0), F.lit(True)).count() == 0
    got = sorted((r.n_tokens, r.n_known, r.score) for r in katz.score(docs, F.lit(None).cast("boolean")).collect())
    assert got == [(1, 0, 0.0), (3, 0, 0.0)]


def test_word_lists_are_not_shuffled_again(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c")], "doc_id long, text string")
    plan = katz.score(docs, F.lit(True))._jdf.queryExecution().executedPlan().toString()
    assert "tokens#" in plan and "words#" not in plan


def test_counts_above_32_bits_add_up():
    word, other = katz.np.uint64(5), katz.np.uint64(9)
    asked = [(0, [word, other], [3_000_000_000, 1]), (1, [word], [2_500_000_000])]
    requests = katz.pa.Table.from_batches([katz._rows(
        [katz._request(0, block, katz.np.array(keys), katz.np.array(counts)) for block, keys, counts in asked], katz._REQUEST)])
    answers = {r["block"]: r for r in katz._count_words(requests).to_pylist()}
    assert katz.unpack(answers[0]["reply"], "<i8").tolist() == [5_500_000_000, 1]
    assert katz.unpack(answers[1]["reply"], "<i8").tolist() == [5_500_000_000]
    assert answers[-1]["sums"] == [2, 2, 5_500_000_001]
