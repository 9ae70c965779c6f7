"""Language-model scores with a Katz backoff bigram model counted over the whole corpus.

The probability of a word after its predecessor is the Good-Turing discounted share of that
word pair in the training documents. The mass that discounting frees goes to unseen
successors, in proportion to their single-word probabilities; each backoff weight is
computed from the exact sums over the seen successors, so every distribution adds up to one.

Counts are far too large for one machine, and so are word-by-word joins: the corpus would be
shuffled many times over. Instead, texts are read once into *blocks* of numbered words. A
block asks for each of its distinct words and pairs once. Requests are packed, dealt by hash
over the parts of a count table, added up there, and answered in the order they were asked.
A frequent word costs one request per block, however often it occurs.

Words are compared by 64-bit hashes. Every text ends with an end token, which also stands
before its first word.

Defined results for unusual input: a null or blank text is its end token alone; without
training documents every word has the same probability; repeated rows count as often as they
occur and get equal scores; extra input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.storage import written
from estatelens.llm.token_hashes import mix, slices, word_hashes

MAX_DISCOUNTED = 5     # counts above this are taken at face value
KEYS_PER_PART = 2_000_000
BLOCK_BYTES = 8 << 20   # of text
_END = np.uint64(0x5EED_0F_7E87)

_REQUEST = "part int, block long, keys binary, counts binary, extra binary"
_REPLY = "part int, block long, reply binary, extra binary, sums array<long>"


def pack(values: np.ndarray) -> bytes:
    """Compressed array: bytes of equal rank lie together, as most high ones are zero."""
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: str) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, "<u8"), dtype=np.uint64)


def _one_by_one(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows hold megabytes, so only one at a time becomes Python objects."""
    for at in range(batch.num_rows):
        yield from batch.slice(at, 1).to_pylist()


def _one(values: pa.Array) -> pa.Array:
    """All values as the list of a single row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbered words of about BLOCK_BYTES of text, with the sorted distinct words."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, 2, BLOCK_BYTES):
            hashes, counts = zip(*[(h, c) for _, h, c in word_hashes(part.column(2))])
            sizes = np.concatenate(counts)
            tokens = np.insert(np.concatenate(hashes), np.cumsum(sizes), _END)
            words, numbers = np.unique(tokens, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), _one(part.column(0)), _one(part.column(1)), _one(pa.array(sizes + 1)),
                 pa.array([_pack_keys(words)], pa.binary()), pa.array([pack(numbers.astype("<u4"))], pa.binary()),
                 pa.array([len(words)]), pa.array([len(tokens)])],
                names=["block", "doc_ids", "trained", "sizes", "words", "tokens", "n_words", "n_tokens"])
            number += 1


def _request(part: int, block: int, keys, counts, extra=b"") -> dict:
    return {"part": part, "block": block, "keys": _pack_keys(keys), "counts": pack(counts.astype("<i8")), "extra": extra}


def _rows(rows: list[dict], like: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in like.split(", "))])
    return pa.RecordBatch.from_pylist(rows, schema)


def _sum_requests(table: pa.Table) -> tuple:
    """(distinct keys, their summed counts, each request's places among the keys)."""
    asked = [_unpack_keys(k) for k in table["keys"].to_pylist()]
    counts = np.concatenate([unpack(c, "<i8") for c in table["counts"].to_pylist()])
    keys, first, places = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    return (keys, np.bincount(places, counts, len(keys)).astype(np.int64), first,
            np.split(places, np.cumsum([len(a) for a in asked])[:-1]))


def _count_words(table: pa.Table) -> pa.Table:
    """Training count of each word asked for, and its number within the part."""
    keys, counts, _, places = _sum_requests(table)
    part = table["part"][0].as_py()
    rows = [{"part": part, "block": block, "reply": pack(counts[at]), "extra": pack(at.astype("<u4"))}
            for block, at in zip(table["block"].to_pylist(), places)]
    rows.append({"part": part, "block": -1, "sums": [len(keys), int((counts > 0).sum()), int(counts.sum())]})
    return pa.Table.from_batches([_rows(rows, _REPLY)])


class _Block:
    """A block with the answers about its words."""

    def __init__(self, row: dict, offsets: np.ndarray):
        self.row, self.size = row, int(offsets[-1])
        answers = sorted(row["word_replies"], key=lambda r: r["part"])
        self.counts = np.concatenate([unpack(r["reply"], "<i8") for r in answers])
        self.ids = np.concatenate([unpack(r["extra"], "<u4") + np.uint64(offsets[r["part"]]) for r in answers])
        self.tokens = unpack(row["tokens"], "<u4")
        self.sizes = np.array(row["sizes"])
        before = np.roll(self.tokens, 1)  # an end token precedes each text; the last one serves the first text
        self.before = before
        self.pairs = self.ids[before] * np.uint64(self.size) + self.ids[self.tokens]

    def pair_parts(self, parts: int):
        """Distinct pairs per part: (part, keys, first occurrences, places in the token sequence)."""
        keys, first, places = np.unique(self.pairs, return_index=True, return_inverse=True)
        part = (mix(keys) % np.uint64(parts)).astype(np.int64)
        return keys, first, places, part


def _ranges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part of each 64-bit hash, in ascending ranges."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, with the places where it does; parts that nothing asks get no request."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    return zip(parts.tolist(), np.split(order, starts[1:]))


def discounts(pairs_with_count: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 1 to MAX_DISCOUNTED; (r - 0.5) / r where the counts of counts give none."""
    k, n = MAX_DISCOUNTED, pairs_with_count.astype(float)
    r = np.arange(1, k + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        common = (k + 1) * n[k] / n[0]
        found = ((r + 1) * n[1:] / (r * n[:-1]) - common) / (1 - common)
    return np.where(np.isfinite(found) & (found > 0) & (found < 1), found, (r - 0.5) / r)


def score(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document under a model of those for which ``training`` is true.

    Returns doc_id, trained, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (add-one single-word model) and score (the backoff model); scores are log10 probabilities.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("trained"),
                         F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    blocks = written(source.mapInArrow(_read_blocks, f"block long, doc_ids array<{id_type}>, trained array<boolean>, "
                                       "sizes array<long>, words binary, tokens binary, n_words long, n_tokens long"), "blocks")
    volume = blocks.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    word_parts, pair_parts = (max(1, -(-(n or 0) // KEYS_PER_PART)) for n in volume)

    def ask_words(batches):
        for batch in batches:
            for row in _one_by_one(batch):
                keys, tokens = _unpack_keys(row["words"]), unpack(row["tokens"], "<u4")
                counts = np.bincount(tokens[np.repeat(row["trained"], row["sizes"])], minlength=len(keys))
                yield _rows([_request(p, row["block"], keys[own], counts[own])
                             for p, own in _by_part(_ranges(keys, word_parts))], _REQUEST)

    def answered(frame: DataFrame, replies: DataFrame, name: str) -> DataFrame:
        grouped = (replies.filter("block >= 0").groupBy("block")
                   .agg(F.collect_list(F.struct("part", "reply", "extra")).alias(name)))
        return frame.join(grouped, "block")

    words = written(blocks.mapInArrow(ask_words, _REQUEST).groupBy("part").applyInArrow(_count_words, _REPLY), "word_counts")
    sums = dict(words.filter("block < 0").select("part", "sums").collect())
    offsets = np.cumsum([0, *[sums[p][0] if p in sums else 0 for p in range(word_parts)]])
    known_words, total = sum(s[1] for s in sums.values()), sum(s[2] for s in sums.values())
    denominator = total + known_words + 1
    size = int(offsets[-1])

    def ask_pairs(batches):
        for batch in batches:
            for row in _one_by_one(batch):
                block = _Block(row, offsets)
                keys, first, places, part = block.pair_parts(pair_parts)
                counts = np.bincount(places[np.repeat(row["trained"], row["sizes"])], minlength=len(keys))
                follower = block.counts[block.tokens[first]]
                for p, own in _by_part(part):
                    yield _rows([_request(p, row["block"], keys[own], counts[own], pack(follower[own]))], _REQUEST)

    def count_pairs(table: pa.Table) -> pa.Table:
        keys, counts, first, places = _sum_requests(table)
        follower = np.concatenate([unpack(e, "<i8") for e in table["extra"].to_pylist()])[first]
        part = table["part"][0].as_py()
        rows = [{"part": part, "block": block, "reply": pack(counts[at]), "extra": None}
                for block, at in zip(table["block"].to_pylist(), places)]
        of_count = np.bincount(np.minimum(counts, MAX_DISCOUNTED + 2), minlength=MAX_DISCOUNTED + 3)[1:MAX_DISCOUNTED + 2]
        # Per first word: how many successors have each low count, and the summed weight of all of them.
        seen = counts > 0
        context, at = np.unique(keys[seen] // np.uint64(size), return_inverse=True)
        stats = [np.bincount(at, (counts[seen] == r), len(context)) for r in range(1, MAX_DISCOUNTED + 1)]
        stats.append(np.bincount(at, follower[seen] + 1, len(context)))
        rows.append({"part": part, "block": -1, "reply": _pack_keys(context), "extra": pack(np.concatenate(stats).astype("<i8")),
                     "sums": of_count.tolist()})
        return pa.Table.from_batches([_rows(rows, _REPLY)])

    # Joins shuffle every column they carry, so each step gets only those it reads.
    with_words = answered(blocks.drop("words", "n_words", "n_tokens"), words, "word_replies")
    pairs = written(with_words.drop("doc_ids").mapInArrow(ask_pairs, _REQUEST).groupBy("part").applyInArrow(count_pairs, _REPLY), "pair_counts")
    totals = [r["sums"] for r in pairs.filter("block < 0").select("sums").collect()]
    factors = discounts(np.sum(totals, axis=0) if totals else np.zeros(MAX_DISCOUNTED + 1))

    # Backoff weights: contexts are dealt by number, so that each part holds a range of them.
    def deal_contexts(batches):
        for batch in batches:
            for row in _one_by_one(batch):
                context = _unpack_keys(row["reply"])
                stats = unpack(row["extra"], "<i8").reshape(MAX_DISCOUNTED + 1, -1)
                part = np.searchsorted(offsets, context.astype(np.int64), "right") - 1
                yield _rows([{"part": p, "block": -1, "keys": _pack_keys(context[part == p]), "counts": b"",
                              "extra": pack(stats[:, part == p].ravel())} for p in np.unique(part).tolist()], _REQUEST)

    def ask_contexts(batches):
        for batch in batches:
            for row in _one_by_one(batch):
                for r in row["word_replies"]:
                    yield _rows([{"part": r["part"], "block": row["block"], "keys": r["extra"], "counts": r["reply"], "extra": b""}], _REQUEST)

    def weigh(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        low, width = int(offsets[part]), int(offsets[part + 1] - offsets[part])
        stats = np.zeros((MAX_DISCOUNTED + 1, width))
        rows = table.to_pylist()
        for row in rows:
            if row["block"] < 0:
                np.add.at(stats, (slice(None), _unpack_keys(row["keys"]).astype(np.int64) - low),
                          unpack(row["extra"], "<i8").reshape(MAX_DISCOUNTED + 1, -1))
        r = np.arange(1, MAX_DISCOUNTED + 1)
        freed = ((1 - factors) * r) @ stats[:-1]
        out = []
        for row in rows:
            if row["block"] >= 0:
                at, counts = unpack(row["keys"], "<u4"), unpack(row["counts"], "<i8").astype(float)
                # A context whose successors are all frequent frees nothing; one extra count is set apart for the rest.
                spare = (freed[at] <= 0) & (counts > 0)
                weight = np.where(counts > 0, (freed[at] + spare) / np.maximum(counts + spare, 1), 1.0)
                weight /= 1 - stats[-1, at] / denominator
                out.append({"part": part, "block": row["block"], "reply": pack(weight), "extra": pack(spare.astype("u1"))})
        return pa.Table.from_batches([_rows(out, _REPLY)])

    weights = written(
        pairs.filter("block < 0").mapInArrow(deal_contexts, _REQUEST).unionByName(
            with_words.select("block", "word_replies").mapInArrow(ask_contexts, _REQUEST))
        .groupBy("part").applyInArrow(weigh, _REPLY), "backoff_weights")

    def evaluate(batches):
        for batch in batches:
            for row in _one_by_one(batch):
                block = _Block(row, offsets)
                keys, _, places, part = block.pair_parts(pair_parts)
                together = np.empty(len(keys))
                own = dict(_by_part(part))
                for r in row["pair_replies"]:
                    together[own[r["part"]]] = unpack(r["reply"], "<i8")
                answers = sorted(row["weight_replies"], key=lambda r: r["part"])
                backoff = np.concatenate([unpack(r["reply"], "<f8") for r in answers])[block.before]
                spare = np.concatenate([unpack(r["extra"], "u1") for r in answers])[block.before]
                together, alone, context = together[places], block.counts[block.tokens], block.counts[block.before]
                single = (alone + 1) / denominator
                kept = np.concatenate(([0.0], factors, [1.0]))[np.minimum(together, MAX_DISCOUNTED + 1).astype(int)]
                chance = np.where(together > 0, kept * together / np.maximum(context + spare, 1), backoff * single)
                starts = np.cumsum(block.sizes) - block.sizes
                n = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type), pa.array(row["trained"]),
                     pa.array(block.sizes), pa.array(np.add.reduceat((alone > 0).astype(np.int64), starts)),
                     pa.array(np.full(n, total)), pa.array(np.add.reduceat(np.log10(single), starts)),
                     pa.array(np.add.reduceat(np.log10(chance), starts))],
                    names=["doc_id", "trained", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    ready = answered(answered(with_words, pairs, "pair_replies"), weights, "weight_replies")
    return ready.mapInArrow(evaluate, f"doc_id {id_type}, trained boolean, n_tokens long, n_known long, train_tokens long, "
                            "base_score double, score double")
