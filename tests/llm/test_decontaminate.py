import random
import re

from estatelens.llm import decontaminate
import corpus

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(docs, items, width):
    windows = {}
    for item, text in items:
        found = corpus.words(text, WORD)
        n = min(width, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            windows.setdefault(tuple(found[i:i + n]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        found = corpus.words(text, WORD)
        hit, names = set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(found) - n + 1):
                if (w := tuple(found[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    names |= windows[w]
        out[doc] = (len(found), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(found))
    return out


def test_hits_equal_comparing_every_window(spark):
    rng = random.Random(3)
    items = [(i, corpus.prose(rng, n, 50)) for i, n in enumerate([40, 13, 12, 25, 1, 2, 30])]
    items += [(20, None), (21, "... ---"), (22, items[0][1]), (23, "again again " * 9)]
    docs = corpus.documents(5)
    docs += [(500 + i, f"{corpus.prose(rng, 20)} {text}, {corpus.prose(rng, rng.choice([5, 900]))}")
             for i, (_, text) in enumerate(items)]
    docs += [(600, items[0][1].upper().replace(" ", "--")), (601, " ".join(items[3][1].split()[2:19])),
             (602, "again " * 60), (603, items[0][1] + " " + items[0][1])]
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontaminate.judge(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == brute_force(docs, items, 13)


def test_empty_tables_null_ids_and_repeated_rows(spark):
    text = corpus.prose(random.Random(1), 30)
    docs = spark.createDataFrame([(None, text, 0), (1, text, 0), (1, text, 0), (2, None, 0)],
                                 "doc_id long, text string, n_hit int")
    none = spark.createDataFrame([], "item_id long, text string")
    item = spark.createDataFrame([(5, text)], "item_id long, text string")
    assert [r.n_hit for r in decontaminate.judge(docs, none).collect()] == [0] * 4
    assert decontaminate.judge(docs.limit(0), item).count() == 0
    got = sorted(((r.doc_id, r.n_hit, r["items"]) for r in decontaminate.judge(docs, item).collect()), key=str)
    assert got == [(1, 30, ["5"]), (1, 30, ["5"]), (2, 0, []), (None, 30, ["5"])]
