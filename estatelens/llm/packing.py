"""Pack token sequences of many lengths into as few rows of a fixed size as possible.

Best fit in order of falling length puts each piece where the least room is left. Pieces of equal
length are interchangeable, so the plan is made over *counts*: a histogram with one count per length,
however large the corpus, becomes runs of equal slots. Pieces then take the slots of their length in
order of their rank among the pieces of that length.

Tasks rank pieces without sorting: each numbers the pieces it holds per length, and the counts of the
tasks before it are added.

Defined results for unusual input: a null or empty text is its end mark alone; a null id stays null;
repeated rows are packed one by one; an empty table gives no rows and an empty plan; ``pack`` keeps
all columns of its input besides the two that it adds.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from estatelens.llm.byte_words import text_slices
from estatelens.llm.storage import written

CAPACITY = 4096
END_ID = 1
_REMEMBERED = 600_000  # words per worker process whose ids are kept
_LONG_WORD = 64        # bytes; longer words are rare and not remembered


class _WordIds(dict):
    """Packed ids of each word. The tokenizer never looks across white space, so a text's ids are those of its words."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.packed = [np.array([i], "<u4").tobytes() for i in range(self.tokenizer.get_vocab_size())]

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():  # ends in a token of its own
            ids = self[word[:-1]] + self[word[-1:]]
        elif word.isalpha():  # a single run of small ASCII letters: nothing to normalise or to split
            ids = b"".join([self.packed[token.id] for token in self.model.tokenize(word.decode())])
        else:
            ids = b"".join([self.packed[i] for i in self.tokenizer.encode(word.decode(), add_special_tokens=False).ids])
        if len(word) <= _LONG_WORD:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


_words: dict[str, _WordIds] = {}


def _word_ids(tokenizer: str) -> _WordIds:
    """One memory of words per worker process and tokenizer."""
    if tokenizer not in _words:
        _words[tokenizer] = _WordIds(tokenizer)
    return _words[tokenizer]


def tokenize(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
             end_id: int = END_ID, longest: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``longest`` tokens: doc_id, piece, start, length and packed ``ids``.

    The tokenizer must drop white space and case and part letters from punctuation. ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:  # a fixed file of a few megabytes
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(tokenizer.value)
        for rows, texts in text_slices(batches, 1):
            row, piece, ids = [], [], []
            for i, body in enumerate(texts):
                packed = b"".join(map(ids_of.__getitem__, body.lower().split())) + end
                for k, at in enumerate(range(0, len(packed), 4 * longest)):
                    row.append(i)
                    piece.append(k)
                    ids.append(packed[at:at + 4 * longest])
            number = np.array(piece, np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(row)), pa.array(number), pa.array(number.astype(np.int64) * longest),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best fit over ``counts`` (length: pieces) as runs (length, rank, per_sequence, sequence, offset).

    A run gives the pieces of one length from ``rank`` on their places: ``per_sequence`` of them follow
    each other from ``offset`` on in ``sequence``, the next ones in the sequence after it.
    """
    runs, sequences = [], 0
    spaces: list[int] = []                        # free room of the open sequences, sorted
    open_: dict[int, list[tuple[int, int]]] = {}  # free room: (first sequence, how many)

    def leave(first: int, many: int, space: int) -> None:
        if many and space:
            if space not in open_:
                insort(spaces, space)
            open_.setdefault(space, []).append((first, many))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            fit = bisect_left(spaces, length)
            if fit < len(spaces):
                space = spaces[fit]
                first, many = open_[space].pop()
                if not open_[space]:
                    del open_[space], spaces[fit]
            else:
                space, first = capacity, sequences
                many = -(-left // (capacity // length))
                sequences += many
            each = space // length
            full = min(many, left // each)
            if full:
                runs.append((length, rank, each, first, capacity - space))
                leave(first, full, space - each * length)
                rank, left = rank + full * each, left - full * each
            if left and full < many:  # too few to fill one more sequence
                runs.append((length, rank, left, first + full, capacity - space))
                leave(first + full, 1, space - left * length)
                full, left = full + 1, 0
            leave(first + full, many - full, space)
    return runs


def _numbered(rows: DataFrame, capacity: int) -> DataFrame:
    """``rows`` with the task that held them and their number among its rows of equal length."""
    at = rows.columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column(at).to_numpy()
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            nth = np.empty(len(length), np.int64)
            nth[order] = seen[ordered] + np.arange(len(length)) - np.searchsorted(ordered, ordered)
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), task, np.int32)), pa.array(nth)],
                                             names=[*batch.schema.names, "_task", "_nth"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("_task", T.IntegerType()),
                                              T.StructField("_nth", T.LongType())]))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset``; the column ``length`` must lie in 1 to ``capacity``."""
    columns = pieces.columns
    rows = written(_numbered(pieces, capacity), "pieces")
    held = rows.groupBy("length", "_task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("length", "_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most

    runs = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 5)
    first_run = np.searchsorted(runs[:, 0], np.arange(capacity + 2))  # runs of a length stand together, by rank
    length_at = columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(length_at).to_numpy(), batch.column(len(columns)).to_numpy()
            taken = np.empty(len(length), np.int64)
            for n in np.unique(length):
                here = length == n
                low, high = first_run[n], first_run[n + 1]
                taken[here] = low + np.searchsorted(runs[low:high, 1], rank[here], "right") - 1
            _, start, each, sequence, offset = runs[taken].T
            step, place = np.divmod(rank - start, each)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(columns)], pa.array(sequence + step), pa.array(offset + place * length)],
                names=[*columns, "sequence_id", "offset"])

    ranked = rows.join(before, ["length", "_task"]).select(*columns, (F.col("_nth") + F.col("_before")).alias("_rank"))
    return ranked.mapInArrow(run, T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                                                T.StructField("offset", T.LongType())]))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed rows themselves: sequence_id and its joined ``ids``, from ``pack(tokenize(...))``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # a sequence holds ``capacity`` tokens at most
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
