"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a byte string there is exactly one token that can end its BPE
encoding. ``PrefixTable`` stores that token per prefix; the encoding is read off by
walking back from the end. The table of a prefix never changes when bytes are
added, so appends are exact and cost only the new bytes, and after an edit only the
part behind it is redone. ``EncodedText`` does the same for a whole text, which a
pattern first splits into pieces.

Ids are stored packed, as little-endian unsigned 32-bit integers:
``numpy.frombuffer(ids, "<u4")`` reads them.

Defined results for unusual input: null and empty texts have no ids and decode to
no bytes; rows are independent; extra columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.llm.token_hashes import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000   # token pairs a worker keeps; beyond it they are computed again
RECENT = 200_000       # pieces of each of the two generations that a worker keeps
SLICE_BYTES = 1 << 20  # of text or ids handled at once, unless one row is larger
NEVER = 1 << 40        # rank of what is no token
_AHEAD = 2             # characters behind its end that a match of the pattern may depend on


class Codec:
    """Ranks of a byte-level vocabulary and what follows from them."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.longest = max(map(len, self.ranks))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.halves: dict = {}
        self.pairs: dict = {}
        self.pieces: dict = {}
        self.older: dict = {}

    def _merged(self, data: bytes, below: int = NEVER) -> list[bytes]:
        """BPE by its definition: join the neighbours of lowest rank while one is under ``below``."""
        parts = [data[i:i + 1] for i in range(len(data))]
        rank = self.ranks.get
        joined = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while joined and (lowest := min(joined)) < below:
            at = joined.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
            if at < len(joined):
                joined[at] = rank(parts[at] + parts[at + 1], NEVER)
        return parts

    def _halves(self, token: bytes) -> list[bytes]:
        """The two parts that BPE joins last to make a token; others if it never makes it."""
        known = self.halves.get(token)
        if known is None:
            known = self.halves[token] = self._merged(token, self.ranks[token])
        return known

    def _border_stays(self, left: bytes, right: bytes) -> bool:
        """Undo the joins on both sides of a border, latest first.

        The neighbours at the border must never have been the next to join. Of equal
        ranks the leftmost joins first, so a tie breaks the border only when the
        join undone lies to its right.
        """
        ranks = self.ranks
        limit = NEVER
        while ranks.get(left + right, NEVER) >= limit:
            if len(left) == len(right) == 1:
                return True
            if len(left) == 1 or len(right) > 1 and ranks[right] >= ranks[left]:
                limit = ranks[right] + 1
                right = self._halves(right)[0]
            else:
                limit = ranks[left]
                left = self._halves(left)[-1]
        return False

    def may_follow(self, before: int | None, token: int) -> bool:
        """Does BPE leave the border between two tokens (or one token alone) intact?"""
        key = before, token
        known = self.pairs.get(key)
        if known is None:
            data = self.tokens[token]
            known = len(self._halves(data)) <= 2 and (before is None or self._border_stays(self.tokens[before], data))
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            self.pairs[key] = known
        return known

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces in sorted order: each reuses its predecessor's table up to
        the first byte that differs."""
        table = PrefixTable(self)
        for data, piece in sorted((piece.encode(), piece) for piece in pieces):
            shared = 0
            for a, b in zip(table.data, data):
                if a != b:
                    break
                shared += 1
            table.replace_tail(shared, data[shared:])
            self.pieces[piece] = table.packed()

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text.

        Full memory becomes the older generation, whose pieces stay only if they occur again
        before the next one is full. Frequent pieces are thus never all forgotten at once.
        """
        split = [self.split(text or "") for text in texts]
        new = set(filterfalse(self.pieces.__contains__, chain.from_iterable(split)))
        if len(self.pieces) + len(new) > RECENT:
            self.older, self.pieces = self.pieces, {}
            new = set().union(*split)
        again = new & self.older.keys()
        self.pieces.update((piece, self.older[piece]) for piece in again)
        self.learn(new - again)
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in split]

    def encode(self, text: str | None) -> bytes:
        return self.encode_all([text])[0]

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))

    def decode_all(self, packed: list[bytes | None]) -> list[bytes]:
        return [self.decode(ids) for ids in packed]


class PrefixTable:
    """The last token of every prefix of a byte string."""

    def __init__(self, codec: Codec, data: bytes = b""):
        self.codec, self.data, self.last = codec, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        codec, last = self.codec, self.last
        data = self.data = self.data + more
        rank, known = codec.ranks.get, codec.pairs.get
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - 1, max(0, end - codec.longest) - 1, -1):
                token = rank(data[start:end])
                if token is None:
                    continue
                before = last[start - 1] if start else None
                fits = known((before, token))
                if fits or fits is None and codec.may_follow(before, token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends at byte {end}; the vocabulary lacks single bytes")

    def replace_tail(self, start: int, tail: bytes) -> None:
        """Put ``tail`` in place of everything from byte ``start`` on."""
        self.data = self.data[:start]
        del self.last[start:]
        self.append(tail)

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.codec.tokens[out[-1]])
        return out[::-1]

    def packed(self) -> bytes:
        return b"".join(map(self.codec.packed.__getitem__, self.ids()))


class EncodedText:
    """A text with the ids of its pieces, kept right under edits."""

    def __init__(self, codec: Codec, text: str = ""):
        self.codec, self.text, self.starts, self.pieces = codec, "", [], []
        self.replace(0, 0, text)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Replace text[start:stop]; only pieces near the edit are encoded again."""
        old_starts, old_pieces = self.starts, self.pieces
        self.text = self.text[:start] + new + self.text[stop:]
        moved = start + len(new) - stop
        ends = old_starts[1:] + [len(self.text) - moved] * bool(old_starts)
        keep = bisect_right(ends, start - _AHEAD)
        starts, pieces = old_starts[:keep], old_pieces[:keep]
        at = old_starts[keep] if keep < len(old_starts) else (ends[-1] if ends else 0)
        for match in regex.compile(SPLIT_PATTERN).finditer(self.text, at):
            if match.start() >= start + len(new):
                same = bisect_left(old_starts, match.start() - moved)
                if same < len(old_starts) and old_starts[same] == match.start() - moved:
                    starts += [s + moved for s in old_starts[same:]]
                    pieces += old_pieces[same:]
                    break
            starts.append(match.start())
            pieces.append(PrefixTable(self.codec, match[0].encode()).packed())
        self.starts, self.pieces = starts, pieces

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def packed(self) -> bytes:
        return b"".join(self.pieces)


_codecs: dict[str, Codec] = {}


def _codec(rank_file: bytes) -> Codec:
    """One codec per worker process and vocabulary, with its remembered pieces."""
    name = hashlib.sha256(rank_file).hexdigest()
    if name not in _codecs:
        _codecs[name] = Codec(rank_file)
    return _codecs[name]


def _map(rows: DataFrame, rank_path: str, name: str, work, keep: bool = True) -> DataFrame:
    """``rows`` with ``work(codec, value)`` of the second column in place of it, at the end."""
    with open(rank_path, "rb") as file:  # a vocabulary is a fixed file of about a megabyte
        ranks = rows.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value) if keep else Codec(ranks.value)
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                made = pa.array(work(codec, part.column(1).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), *part.columns[2:], made],
                                                 names=[part.schema.names[0], *part.schema.names[2:], name])

    kept = [f for i, f in enumerate(rows.schema.fields) if i != 1]
    return rows.mapInArrow(run, T.StructType([*kept, T.StructField(name, T.BinaryType())]))


def encode(docs: DataFrame, rank_path: str, doc_id: str = "doc_id", text: str = "text", keep: bool = True) -> DataFrame:
    """doc_id and packed ``ids`` of every whole text.

    Worker processes keep their codec for later tasks, which saves time but holds memory while
    they idle. Without ``keep`` each task has its own, and other jobs get that memory back.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return _map(rows, rank_path, "ids", Codec.encode_all, keep)


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``encoded`` with the ``decoded`` bytes of its packed ids."""
    return _map(encoded.select("doc_id", F.col("ids").alias("_ids"), "ids"), rank_path, "decoded", Codec.decode_all)
