import pytest

from estatelens.llm import near_duplicates
from estatelens.llm.components import connected_components
import corpus


def shingles(text, width):
    found = corpus.words(text)
    if len(found) < width:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)}


def brute_force(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


@pytest.mark.parametrize("width,seed", [(2, 1), (5, 2)])
def test_groups_equal_comparing_every_pair(spark, width, seed):
    rows = corpus.documents(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates.group(docs, width=width).collect()}
    assert got == brute_force(rows, width, 80)


def test_null_ids_repeated_rows_and_clashing_columns(spark):
    text = "the same few words in every row of this table"
    docs = spark.createDataFrame([(None, text, 1), (4, text, 2), (4, text, 3), (7, text, 4), (9, None, 5)],
                                 "doc_id long, text string, component_id int")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates.group(docs).collect()), key=str)
    assert got == [(4, 4, True), (4, 4, True), (7, 4, False), (9, 9, True), (None, None, True)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.group(docs).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 60).selectExpr("id as a", "id + 1 as b").unionByName(
        spark.createDataFrame([(100, 200), (200, 100), (7, 7)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 200: 100}


def test_fewer_matches_are_needed_for_a_lower_similarity():
    need = [near_duplicates.fewest_matches(128, s) for s in (0.5, 0.8, 0.95)]
    assert need == sorted(need) and need[1] < 0.9 * 128
