import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from estatelens.llm import byte_bpe
import corpus

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.isfile(RANKS), reason="needs the vocabulary file in TOKENIZER_DIR")
ODD = [None, "", " ", "  \n\n  x", "I'll don't 'r 're", "naïve 𝒳 🙂🙂🙂 汉字 ١٢٣", "\x00\x7f", "=" * 700, "a" * 3000,
       " " * 300 + "b", "<|endoftext|>", "tab\tand space   x", "THE QUICK brown fox 12345"]


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, "rb") as file:
        return byte_bpe.Codec(file.read())


def test_documents_encode_like_the_library_and_decode_back(spark, library):
    rows = corpus.documents(6) + [(900 + i, t) for i, t in enumerate(ODD)] + [(None, "x"), (900, "again")]
    docs = spark.createDataFrame([(i, t, b"0") for i, t in rows], "doc_id long, text string, ids binary")
    got = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert [r.doc_id for r in got] == [i for i, _ in rows]
    for row, (_, text) in zip(got, rows):
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
    assert byte_bpe.encode(docs.limit(0), RANKS).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.text(st.characters(codec="utf-8"), max_size=40))
def test_any_text_encodes_like_the_library(codec, library, text):
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.text("ab' rel\n1.é", max_size=25), st.text("l're \n2é", max_size=6), st.data())
def test_edits_equal_encoding_anew(codec, text, new, data):
    start = data.draw(st.integers(0, len(text)))
    stop = data.draw(st.integers(start, len(text)))
    edited = byte_bpe.EncodedText(codec, text)
    edited.replace(start, stop, new)
    assert edited.text == text[:start] + new + text[stop:]
    assert edited.packed() == codec.encode(edited.text)
    edited.append(new)
    assert edited.packed() == codec.encode(edited.text)


def test_prefix_table_appends_and_replaces_exactly(codec):
    rng = random.Random(1)
    whole = b"".join(rng.choice([b"the", b"re", b"turn", b"e", b"r", b"\xc3\xa9"]) for _ in range(60))
    table = byte_bpe.PrefixTable(codec)
    for i in range(0, len(whole), 7):
        table.append(whole[i:i + 7])
    assert table.ids() == byte_bpe.PrefixTable(codec, whole).ids()
    table.replace_tail(20, b"ing")
    assert table.ids() == byte_bpe.PrefixTable(codec, whole[:20] + b"ing").ids()


def test_pieces_that_come_again_survive_full_memory(codec, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "RECENT", 40)
    learnt = []
    monkeypatch.setattr(codec, "learn", lambda pieces, learn=codec.learn: (learnt.extend(pieces), learn(pieces)))
    codec.pieces, codec.older = {}, {}
    for i in range(30):
        text = "often" + "".join(f" w{'abcdefghij'[j]}{chr(97 + i % 26)}q{'xyz'[i % 3]}" for j in range(10))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode_ordinary(text)
        assert len(codec.pieces) <= 40 and len(codec.older) <= 40
    assert learnt.count("often") == 1


def test_workers_hold_no_codec_of_a_finished_job_unless_asked(spark, tmp_path):
    with open(RANKS, "rb") as file:
        ranks = file.read()

    def held(keep: bool) -> bool:
        vocabulary = ranks + b"\n" * (2 + keep)  # the same tokens, but a file that no other test uses
        path = tmp_path / f"{keep}.tiktoken"
        path.write_bytes(vocabulary)
        name = hashlib.sha256(vocabulary).hexdigest()
        byte_bpe.encode(spark.range(64).selectExpr("id AS doc_id", "'some text' AS text"), str(path), keep=keep).collect()

        def look(batches):
            from estatelens.llm.byte_bpe import _codecs
            for _ in batches:
                yield pa.RecordBatch.from_pydict({"held": [name in _codecs]})

        return any(r.held for r in spark.range(0, 64, 1, 64).mapInArrow(look, "held boolean").collect())

    assert held(True) and not held(False)
