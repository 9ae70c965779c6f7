"""Rule-based quality filter: one projection that compares text ratios with limits.

Every document gets a few exact counts (words, symbols, repeated lines,
repeated three-word windows, stop words). ``THRESHOLDS`` lists ratios of these
counts and the range a kept document must stay in; the table is compiled into a
single Spark expression, so judging needs no shuffle and no Python.

The minimum share of stop words holds only for documents whose language is one of those that
the stop words come from; a text in any other or an unknown language is not tested for it.

Defined results for unusual input: a null, empty or blank text has zero words
and fails; a ratio whose denominator is zero is not tested; columns of the input
keep their values, and a column with the name of a new one is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.words import let, shingle_hashes, split_words

MIN_WORDS = 50
# A document fails when more than this share of its words lies in repeated windows.
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3

# Frequent function words of English, German, French and Spanish.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "a and as be by for from in is it of on or that the this to was with "
    "das der die ein eine den des ist mit nicht und von zu "
    "au aux avec dans des du en est et la le les ou par pas pour que qui sur un une "
    "con de el es las lo los no para por que se su una y"
).split()


@dataclass(frozen=True)
class Threshold:
    """Keep documents whose ``amount / of`` lies in [low, high].

    With ``languages``, only documents in one of them are tested.
    """

    name: str
    amount: str
    of: str
    low: float = 0.0
    high: float = float("inf")
    languages: tuple[str, ...] = ()


THRESHOLDS = (
    Threshold("mean_word_length", "word_chars", "n_words", low=2.0, high=12.0),
    Threshold("symbols_per_word", "n_symbols", "n_words", high=0.1),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Threshold("stop_word_share", "n_stop_words", "n_words", low=0.02, languages=STOP_WORD_LANGUAGES),
)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Sorting (hash, position) pairs brings equal windows together; the sorted
    positions of repeated windows then add at most three words each.
    """
    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, i: F.when(
            i + 1 < F.size(at), F.least(F.get(at, i + 1) - p, F.lit(WINDOW_WORDS))
        ).otherwise(WINDOW_WORDS))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated(pairs: Column) -> Column:
        same = F.filter(pairs, lambda x, i: (
            F.coalesce(F.get(pairs, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(pairs, i + 1)["h"] == x["h"], F.lit(False))))
        return let(F.sort_array(F.transform(same, lambda x: x["at"])), covered)

    def counted(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(pairs, repeated))

    return let(shingle_hashes(words, WINDOW_WORDS), counted)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the thresholds use."""
    body = F.coalesce(F.col(text), F.lit(""))
    blanks = F.length(F.regexp_replace(body, r"[^\x20\x09-\x0D]+", ""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.col("_words")
    return (docs
            .withColumns({"_words": split_words(F.col(text)), "_lines": lines})
            .withColumns({
                "n_words": F.size(words).cast("long"),
                "word_chars": (F.length(body) - blanks).cast("long"),
                "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeated_words(words),
                "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
            })
            .drop("_words", "_lines"))


def base_failed() -> Column:
    """Too few words, or mostly repetition."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def within(language: Column, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """The threshold table as one boolean expression."""
    verdict = F.lit(True)
    for rule in thresholds:
        ratio = F.when(F.col(rule.of) > 0, F.col(rule.amount) / F.col(rule.of))
        if rule.languages:
            ratio = F.when(language.isin(*rule.languages), ratio)
        verdict = verdict & F.coalesce(ratio.between(rule.low, rule.high), F.lit(True))
    return verdict


def judge(docs: DataFrame, text: str = "text",
          thresholds: tuple[Threshold, ...] = THRESHOLDS, lang: str = "lang") -> DataFrame:
    """``docs`` with its counts, ``base_failed`` and ``kept``.

    ``lang`` holds language codes such as ``en`` or ``en-GB``; without that column all
    languages are unknown.
    """
    language = F.lower(F.substring_index(F.translate(F.col(lang), "_", "-"), "-", 1)) if lang in docs.columns else F.lit(None)
    # The row number is always true. It keeps a later filter on ``kept`` above this
    # projection; pushed below it, the filter would count the words again for every use.
    once = F.monotonically_increasing_id() >= 0
    return (measure(docs, text)
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & within(language, thresholds) & once))
