import random
import re
from collections import Counter, defaultdict

import corpus
import pytest

from estatelens.llm import divergence

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plainly(rows, least=3, top=200):
    """Every pair of sources over every kept term."""
    rows = [(lang or "", source or "", corpus.words(text, TERMS)) for text, lang, source in rows]
    out = set()
    for lang in {r[0] for r in rows}:
        uses, documents = defaultdict(Counter), Counter()
        for _, source, terms in (r for r in rows if r[0] == lang):
            uses[source].update(terms)
            documents.update(set(terms))
        kept = {t for t, n in documents.items() if n >= least}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p, q = {s: shares(uses[s]) for s in uses}, shares(sum(uses.values(), Counter()))

        def gap(a, b):
            return (a - b) ** 2 // b

        for s in uses:
            parts = {"pair": [(o, sum(gap(p[s][t], p[o][t]) for t in kept)) for o in uses if o != s],
                     "term": [(t, gap(p[s][t], q[t])) for t in kept if uses[s][t] and p[s][t] > q[t]]}
            for part, items in parts.items():
                items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:top if part == "term" else None]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("sources, held", [(2, 200_000), (9, 50)])
def test_equals_the_sum_over_all_terms_and_pairs(spark, monkeypatch, sources, held):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    rng = random.Random(sources)
    letters = str.maketrans("0123456789", "abcdéfghÉj")
    rows = [(corpus.prose(rng, rng.randint(0, 80), 60 + 900 * (i % 3)).translate(letters), rng.choice(["en", "de"]),
             f"s{int(sources * rng.random() ** 2)}") for i in range(300)]
    rows += [(None, None, None), ("wa wa wa", None, "s1"), ("", "en", "silent"), ("12 34", "fr", "a"), ("12", "fr", "b"),
             ("Wa WA", "en", None), ("zz " * 9000, "en", "s0")] + [rows[0]] * 3
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, term string").repartition(4)
    got = divergence.audit(docs).collect()
    assert {tuple(r) for r in got} == plainly(rows) and len(got) == len({tuple(r) for r in got})


def test_few_top_terms_and_an_empty_table(spark):
    rows = [("a b c d e f", "en", "x")] * 3 + [("g h i j k l a", "en", "y")] * 4
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert {tuple(r) for r in divergence.audit(docs, top_terms=2).collect()} == plainly(rows, top=2)
    assert divergence.audit(docs.limit(0)).count() == 0
