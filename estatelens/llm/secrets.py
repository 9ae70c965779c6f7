"""Find credentials in texts, with weak parts only where they complete each other.

Three strong patterns are always reported: values assigned to a secret-sounding
name (``assign``), access keys with the AKIA prefix (``access``) and long
hexadecimal strings (``hex``). Many real leaks hold parts that mean little alone:
a random-looking string, a user name, a host. These weak parts are reported only
when an interval join finds the missing counterpart in the same scope, the text
within ``SCOPE_CHARS`` of the part:

- ``secret`` (a random-looking string) next to an identifier or an endpoint,
- ``identifier`` (a named user or client) next to a strong or weak secret,
- ``endpoint`` (URL or address) next to both an identifier and a secret.

A scope never leaves its document, so the join is a binary search over sorted
spans inside the task that reads the text; nothing is shuffled.

Defined results for unusual input: null and empty texts have no spans; rows are
independent, so repeated rows and null ids need no care; ``redact`` returns all
input columns unchanged except the text.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRONG = ("assign", "access", "hex")
KINDS = (*STRONG, "secret", "identifier", "endpoint")
SCOPE_CHARS = 200
MIN_ENTROPY_BITS = 3.8  # per character of a random-looking string
MASK = "[REDACTED]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([^\s"',;]{3,})""",
                         re.IGNORECASE | re.ASCII)
_ENDPOINT = re.compile(r"""[a-z][a-z0-9+]{1,20}://[^\s"'<>]{4,}|(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?(?![\d.])""")

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def _random_looking(word: str) -> bool:
    """Digits, capitals and small letters mixed, with few repetitions."""
    if not (re.search("[0-9]", word) and re.search("[A-Z]", word) and re.search("[a-z]", word)):
        return False
    n = len(word)
    return -sum(c / n * math.log2(c / n) for c in Counter(word).values()) >= MIN_ENTROPY_BITS


def _strong(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


class _Parts:
    """Spans of one role, sorted, for interval look-ups."""

    def __init__(self, spans):
        self.spans = sorted(spans)
        self.reach = []  # the furthest end so far keeps look-ups right if spans overlap
        for _, end in self.spans:
            self.reach.append(max(end, self.reach[-1]) if self.reach else end)

    def near(self, start: int, end: int) -> bool:
        """Does a span touch the scope around [start, end)?"""
        first = bisect_left(self.reach, start - SCOPE_CHARS)
        return first < len(self.spans) and self.spans[first][0] <= end + SCOPE_CHARS


def find_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, number of the kind in KINDS, end) in code points, sorted."""
    if not text:
        return []
    strong = _strong(text)
    taken = _Parts((s, e) for s, _, e in strong)

    def free(start: int, end: int) -> bool:
        first = bisect_left(taken.reach, start + 1)
        return first == len(taken.spans) or taken.spans[first][0] >= end

    weak = [m.span() for m in _RANDOM.finditer(text) if free(*m.span()) and _random_looking(m[0])]
    if not strong and not weak:
        return []  # identifiers and endpoints need a secret
    names = [m.span() for m in _IDENTIFIER.finditer(text) if free(*m.span())]
    places = [m.span() for m in _ENDPOINT.finditer(text) if free(*m.span())]
    secrets = _Parts([(s, e) for s, kind, e in strong if kind != 1] + weak)
    identifiers = _Parts([(s, e) for s, kind, e in strong if kind == 1] + names)
    endpoints = _Parts(places)
    found = strong
    found += [(s, 3, e) for s, e in weak if identifiers.near(s, e) or endpoints.near(s, e)]
    found += [(s, 4, e) for s, e in names if secrets.near(s, e)]
    found += [(s, 5, e) for s, e in places if secrets.near(s, e) and identifiers.near(s, e)]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_spans(text.as_py())]
                 for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and its spans: kind, start and end (exclusive) in code points, sorted."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([source.schema["doc_id"], T.StructField("spans", SPANS)])
    return source.mapInArrow(_scan, schema)


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: str | None) -> str | None:
    """The text with every reported span replaced; overlapping spans count once."""
    out, at = [], 0
    for start, _, end in find_spans(text):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all credentials in the text masked."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = pa.array([mask(t.as_py()) for t in batch.column(place)], batch.schema.field(place).type)
            columns = [*batch.columns[:place], clean, *batch.columns[place + 1:]]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
