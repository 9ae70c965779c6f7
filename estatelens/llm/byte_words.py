"""Words of texts as UTF-8 bytes, for tasks that count or hash them in bulk."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from estatelens.llm.token_hashes import slices

SLICE_BYTES = 4 << 20  # text turned into Python objects at once, unless a single text is longer
LETTERS = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"


def alphabet(ascii_characters: bytes) -> bytes:
    """Translation of a text's bytes: A-Z in lower case, other ASCII characters than the given ones blank."""
    small = bytes(range(256)).lower()
    return bytes(c if c > 127 or c in ascii_characters else 32 for c in small)


def text_slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Small runs of rows, each with the UTF-8 bytes of its texts; a null text is empty."""
    for batch in batches:
        for part in slices(batch, column, SLICE_BYTES):
            yield part, [text or b"" for text in part.column(column).cast(pa.binary()).to_pylist()]
