import os
import random
from collections import Counter, defaultdict

import corpus
import numpy as np
import pytest
from tokenizers import Tokenizer

from estatelens.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit(lengths, capacity):
    """Number of sequences when pieces are placed one by one, the longest first, where least room is left."""
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(free) if room >= length]
        i = min(fits, key=free.__getitem__) if fits else len(free)
        free += [capacity] * (i == len(free))
        free[i] -= length
    return len(free)


@pytest.mark.parametrize("seed", range(8))
def test_plan_equals_best_fit_piece_by_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 50, 400])
    lengths = [1 + int(capacity * rng.random() ** rng.choice([1, 3])) for _ in range(rng.choice([3, 60, 900]))]
    used, taken = defaultdict(list), Counter()
    counts = Counter(min(n, capacity) for n in lengths)
    runs = packing.plan(dict(counts), capacity)
    for n, count in counts.items():
        own = sorted(r for r in runs if r[0] == n)
        for rank in range(count):
            _, start, each, sequence, offset = [r for r in own if r[1] <= rank][-1]
            step, place = divmod(rank - start, each)
            used[sequence + step].append((offset + place * n, n))
            taken[n] += 1
    for places in used.values():
        ends = 0
        for offset, n in sorted(places):
            assert offset == ends
            ends += n
        assert ends <= capacity
    assert taken == counts and len(used) == best_fit([min(n, capacity) for n in lengths], capacity)


def test_tokens_equal_the_library_and_sequences_hold_them(spark):
    rng = random.Random(2)
    docs = corpus.documents() + [(1, "It's  <|endoftext|> the DÉJÀ é vu\x1c1 ΣΣ don't 42!? 你好"), (2, "x" * 9000),
                                 (3, "́ a"), (None, "no id"), (5, corpus.prose(rng, 3000)), (5, corpus.prose(rng, 900))] + [(6, None)] * 300
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    rows = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, offset int").repartition(6)
    packed = packing.pack(packing.tokenize(rows, PATH, longest=512), 512)
    got = packed.collect()
    whole = defaultdict(list)
    for r in got:
        whole[r.doc_id].append((r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
        assert r.start == 512 * r.piece and len(r.ids) == 4 * r.length
    want = defaultdict(list)
    for i, text in docs:
        want[i] += [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert {i: sorted(x for p in parts for x in p[2]) for i, parts in whole.items()} == {i: sorted(ids) for i, ids in want.items()}
    assert [x for _, _, ids in sorted(whole[2]) for x in ids] == want[2]

    places = defaultdict(dict)
    for r in got:
        places[r.sequence_id][r.offset] = bytes(r.ids)
    assert len(places) == best_fit([r.length for r in got], 512)
    for r in packing.sequences(packed).collect():
        assert bytes(r.ids) == b"".join(ids for _, ids in sorted(places[r.sequence_id].items())) and len(r.ids) <= 4 * 512
        assert all(bytes(r.ids)[4 * at:].startswith(ids) for at, ids in places[r.sequence_id].items())


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.tokenize(rows, PATH)).count() == 0
