"""Word and shingle expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
BLANK = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column, separators: str = BLANK) -> Column:
    """Maximal runs without separators, in order; a null or blank text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(words: Column, width: int) -> Column:
    """64-bit hash of every run of ``width`` neighbouring words, in text order.

    ``words`` should be a materialised column or a lambda variable. Fewer
    words than ``width`` give an empty array.
    """
    starts = F.slice(words, 1, F.greatest(F.size(words) - F.lit(width - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[words[i + k] for k in range(1, width)]))
