import random
import re
from collections import Counter

from estatelens.llm import quality_rules
import corpus
import corpus_pipeline


def expected(text):
    text = text or ""
    found = corpus.BLANK_WORDS.findall(text)
    lines = [x for x in text.split("\n") if corpus.BLANK_WORDS.search(x)]
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    failed = len(found) < 50 or 100 * len(inside) > 50 * len(found)
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside), failed)


def test_counts_equal_a_plain_reading(spark):
    rng = random.Random(2)
    docs = corpus.documents(4)
    docs += [(700, "a b c d a b c e a b c"), (701, "x " * 80), (702, "same line\nsame line\n\n \nsame line\n"),
             (703, "𝒳 é# <b> & 100% | x"), (704, corpus.prose(rng, 300, 12))]
    got = {r.doc_id: tuple(r)[1:] for r in quality_rules.judge(
        spark.createDataFrame(docs, "doc_id long, text string")).select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    assert got == {i: expected(t) for i, t in docs}


def test_thresholds_keep_prose_and_drop_symbols(spark):
    prose = " ".join(f"the {w} of {v}" for w, v in zip(
        corpus.prose(random.Random(1), 40, 9999).split(), corpus.prose(random.Random(2), 40, 9999).split()))
    docs = spark.createDataFrame([(1, prose, True), (2, prose.replace(" ", " ### "), True), (3, None, True),
                                  (None, prose, False)], "doc_id long, text string, kept boolean")
    got = [(r.doc_id, r.kept) for r in quality_rules.judge(docs).collect()]
    assert got == [(1, True), (2, False), (3, False), (None, True)]
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_stop_words_are_asked_for_only_in_their_languages(spark):
    russian = " ".join(f"слово{i} и дом{i}" for i in range(40))
    strange = " ".join(f"word{i}" for i in range(90))
    docs = spark.createDataFrame([(1, russian, "ru"), (2, strange, "en"), (3, strange, "de-AT"), (4, strange, None),
                                  (5, strange, "ru"), (6, "и дом " * 60, "ru")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()} == {
        1: True, 2: False, 3: False, 4: True, 5: True, 6: False}
    assert {r.doc_id for r in corpus_pipeline.apply_quality_rules(spark, docs, "").collect()} == {1, 4, 5}
