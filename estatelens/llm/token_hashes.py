"""Vectorised word hashing over Arrow string columns.

Texts stay one byte buffer; words are found and hashed with array operations, so
a task handles tens of millions of words per minute without a Python string per
word. Equal words always get equal 64-bit hashes, on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20  # text handled at once, unless a single text is larger
_LONG_WORD = 64        # bytes; longer words are rare and hashed one by one

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, wrapping multiplication)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two hashes, in order."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _hash_chunk(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """data: the texts' bytes; ends: where each text ends. (word hashes, words per text)."""
    size = len(data)
    if size == 0:
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    padded = np.zeros(size + 8, np.uint8)
    padded[:size] = _LOWER[data]
    solid = ~_BLANK[data]
    breaks = np.zeros(size + 1, bool)
    breaks[0] = breaks[ends] = True
    starts = np.flatnonzero(solid & np.concatenate(([True], ~solid[:-1])) | solid & breaks[:size])
    stops = np.flatnonzero(solid & (np.concatenate((~solid[1:], [True])) | breaks[1:])) + 1
    eight = np.ndarray((size + 1,), "<u8", padded, strides=(1,))
    length = stops - starts
    hashes = mix(length.astype(np.uint64))
    short = length <= _LONG_WORD
    rows = np.flatnonzero(short)
    for lane in range(0, _LONG_WORD, 8):
        rows = rows[length[rows] > lane]
        if not len(rows):
            break
        part = eight[starts[rows] + lane] & _KEEP[np.minimum(length[rows] - lane, 8)]
        hashes[rows] = mix(hashes[rows] * np.uint64(0x9E3779B97F4A7C15) + part)
    for i in np.flatnonzero(~short):
        word = padded[starts[i]:stops[i]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    return hashes, counts


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of ``texts`` as (number of the first text, word hashes, words per text).

    Words are maximal runs without white space, A-Z read as a-z. Null texts
    have no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        hashes, counts = _hash_chunk(data[offsets[first]:offsets[last]],
                                     offsets[first + 1:last + 1] - offsets[first])
        yield first, hashes, counts
        first = last


def slices(batch: pa.RecordBatch, column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose text or binary ``column`` holds at most ``most_bytes``, one row at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(size, (size[at - 1] if at else 0) + most_bytes, "right"))
        part = batch.slice(at, max(end - at, 1))
        at += part.num_rows
        yield part
