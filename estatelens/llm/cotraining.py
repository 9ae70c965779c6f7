"""Document quality by co-training two classifiers on separate views.

One classifier sees only the words of a text, the other only its page metadata: language,
source, length and layout. Both start from the same labelled documents. In each round,
either view labels every unlabelled document of which it is very sure, and the *other* view
learns from them. At the end both are calibrated on labelled documents set aside, combined,
and applied to every document.

Both views are naive Bayes classifiers over features that a document has or lacks, so all
they need from the corpus is how many good and bad documents have each feature. Every round
counts that over all documents, in one pass that shuffles only the counts, which have a
fixed number of features. Only labelled documents are sampled, at most ``MAX_LABELLED``, by
a hash of their ids; the others are treated as unlabelled.

Defined results for unusual input: null and empty texts are judged by their metadata;
null metadata is a value of its own; labels that are null, contradictory for one id, or
without a document are not used; without both classes among the labels every score is 0.5
and every document is kept; repeated rows get equal scores.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.llm.token_hashes import slices, word_hashes

MAX_LABELLED = 8_000
ROUNDS = 3
SURE = 0.97  # probability from which a view hands its label to the other
TEXT_SLOTS, NAME_SLOTS, BINS = 1 << 15, 1 << 8, 1 << 6
SYMBOLS = "#*$%&|<>!"
_LAYOUT = 5
# Slot 0 of either view is a feature that every document has.
SIZES = (1 + TEXT_SLOTS, 1 + _LAYOUT * BINS + 2 * NAME_SLOTS)
BATCH_BYTES = 8 << 20


@dataclass
class Rows:
    """The features (slots) that each document has, and where each document ends."""

    slots: np.ndarray
    ends: np.ndarray

    def mean(self, weights: np.ndarray) -> np.ndarray:
        """Evidence of each document: its weights' sum over the root of their number."""
        if not len(self.ends):
            return np.empty(0)
        sizes = np.diff(self.ends, prepend=0)  # never 0; each document is summed alone, so equal ones score the same
        return np.add.reduceat(weights[self.slots], self.ends - sizes) / np.sqrt(sizes)

    def count(self, chosen: np.ndarray, size: int) -> np.ndarray:
        """How many of the chosen documents have each feature."""
        return np.bincount(self.slots[np.repeat(chosen, np.diff(self.ends, prepend=0))], minlength=size)


def _name_slot(kind: int, name: str | None) -> int:
    digest = hashlib.blake2b(repr(name).encode(), digest_size=2).digest()
    return 1 + _LAYOUT * BINS + kind * NAME_SLOTS + int.from_bytes(digest, "little") % NAME_SLOTS


def featurise(texts: pa.Array, lang: pa.Array, source: pa.Array) -> tuple[Rows, Rows]:
    """(word features, metadata features) of some documents."""
    slots, ends, sizes, distinct = [], [], [], []
    for _, hashes, counts in word_hashes(texts):
        for words in np.split(hashes, np.cumsum(counts)[:-1]):
            words = np.unique(words)
            own = np.unique((words >> np.uint64(40)) % np.uint64(TEXT_SLOTS)).astype(np.int64) + 1
            slots += [np.zeros(1, np.int64), own]
            ends.append(1 + len(own))
            distinct.append(len(words))
        sizes += counts.tolist()
    words = Rows(np.concatenate(slots) if slots else np.empty(0, np.int64), np.cumsum(ends, dtype=np.int64))
    meta = np.zeros((len(texts), 3 + _LAYOUT), np.int64)
    for i, (text, a, b) in enumerate(zip(texts.to_pylist(), lang.to_pylist(), source.to_pylist())):
        text, n = text or "", max(sizes[i], 1)
        lines = text.split("\n")
        layout = (2 * np.log2(1 + sizes[i]), 4 * len(text) / n, 32 * np.sqrt(sum(map(text.count, SYMBOLS)) / n),
                  32 * distinct[i] / n, 32 * len(set(lines)) / len(lines))
        meta[i, 1:] = *(1 + k * BINS + min(int(x), BINS - 1) for k, x in enumerate(layout)), _name_slot(0, a), _name_slot(1, b)
    return words, Rows(meta.ravel(), np.arange(1, len(texts) + 1) * meta.shape[1])


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def calibrate(scores: np.ndarray, target: np.ndarray, steps: int = 500) -> np.ndarray:
    """Offset and slopes that turn a few scores into the log-odds of being good among labelled documents."""
    columns = np.column_stack((np.ones(len(target)), scores))
    weights, squares = np.zeros(columns.shape[1]), np.full(columns.shape[1], 1e-8)
    for _ in range(steps):
        slope = columns.T @ (_probability(columns @ weights) - target) / len(target) + 1e-3 * weights
        squares += slope * slope
        weights -= 0.3 * slope / np.sqrt(squares)
    return weights


@dataclass
class Model:
    views: list[np.ndarray]   # log-odds per feature, of words and of metadata
    single: list[np.ndarray]  # calibration of either view
    both: np.ndarray          # calibration of the two together

    def sure(self, features: tuple[Rows, Rows], view: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that a view is sure are good, and those it is sure are bad."""
        p = _probability(self.single[view][0] + self.single[view][1] * features[view].mean(self.views[view]))
        return p >= SURE, p <= 1 - SURE

    def score(self, features: tuple[Rows, Rows]) -> np.ndarray:
        a, b = (rows.mean(weights) for rows, weights in zip(features, self.views))
        return _probability(self.both[0] + self.both[1] * a + self.both[2] * b)


def learn(labelled: tuple[Rows, Rows], target: np.ndarray, guessed: list[np.ndarray]) -> Model:
    """Both views from labelled documents and the counts (good, bad per feature) of guessed ones."""
    aside = np.arange(len(target)) % 5 == 0
    if len({*target[aside]}) < 2 or len({*target[~aside]}) < 2:
        aside = np.zeros(len(target), bool)  # too few labels to set any aside
    held = aside if aside.any() else ~aside
    views = []
    for rows, size, more in zip(labelled, SIZES, guessed):
        good, bad = (rows.count(~aside & (target == kind), size) + more[i] for i, kind in enumerate((True, False)))
        views.append(np.log((good + 0.5) / (good[0] + 1)) - np.log((bad + 0.5) / (bad[0] + 1)))
    scores = np.column_stack([rows.mean(weights)[held] for rows, weights in zip(labelled, views)])
    return Model(views, [calibrate(scores[:, [v]], target[held]) for v in (0, 1)], calibrate(scores, target[held]))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, tuple[Rows, Rows]]]:
    for batch in batches:
        for part in slices(batch, 1, BATCH_BYTES):
            yield part, featurise(part.column(1), part.column(2), part.column(3))


def _labelled(rows: DataFrame, chosen: DataFrame, most: int) -> tuple[tuple[Rows, Rows], np.ndarray]:
    """Features and labels of the chosen documents; their texts stay on the executors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, features in _features(batches):
            lists = [pa.ListArray.from_arrays(pa.array(np.concatenate(([0], f.ends)), pa.int32()), pa.array(f.slots, pa.int32()))
                     for f in features]
            yield pa.RecordBatch.from_arrays([*lists, part.column(4), part.column(5), part.column(6)],
                                             names=["words", "meta", "target", "place", "content"])

    known = (rows.join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "text", "lang", "source", "target", F.xxhash64("doc_id").alias("place"),
                     F.xxhash64("text", "lang", "source").alias("content"))
             .mapInArrow(run, "words array<int>, meta array<int>, target boolean, place long, content long")
             .orderBy("place", "content").limit(most).toArrow())
    features = []
    for name in ("words", "meta"):
        column = known[name].combine_chunks()
        features.append(Rows(column.flatten().to_numpy().astype(np.int64),
                             np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)))
    return tuple(features), known["target"].to_numpy().astype(bool)


def _guess(rows: DataFrame, model: Model) -> list[np.ndarray]:
    """Per view, how many documents with each feature the other view is sure are good, and are bad."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros((2, size), np.int64) for size in SIZES]
        for _, features in _features(batches):
            for view in (0, 1):
                for kind, chosen in enumerate(shared.value.sure(features, 1 - view)):
                    counts[view][kind] += features[view].count(chosen, SIZES[view])
        for view in (0, 1):
            slots = np.flatnonzero(counts[view].any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slots), view)), pa.array(slots),
                                              pa.array(counts[view][0][slots]), pa.array(counts[view][1][slots])],
                                             names=["view", "slot", "good", "bad"])

    sums = (rows.mapInArrow(run, "view long, slot long, good long, bad long")
            .groupBy("view", "slot").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toArrow())
    view, slot, good, bad = (sums[c].to_numpy() for c in ("view", "slot", "good", "bad"))
    out = [np.zeros((2, size), np.int64) for size in SIZES]
    for v in (0, 1):
        out[v][:, slot[view == v]] = good[view == v], bad[view == v]
    return out


def score(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
          lang: str = "lang", source: str = "source", max_labelled: int = MAX_LABELLED, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, ``score`` (probability of good quality) and ``kept`` of every document."""
    rows = docs.select(*[F.col(c).alias(n) for c, n in ((doc_id, "doc_id"), (text, "text"), (lang, "lang"), (source, "source"))])
    chosen = (labels.groupBy(F.col(doc_id).alias("doc_id")).agg(F.min(label).alias("target"), F.max(label).alias("other"))
              .filter("doc_id is not null and target = other").select("doc_id", (F.col("target") > 0.5).alias("target"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    labelled, target = _labelled(rows, chosen, max_labelled)
    if len({*target}) < 2:
        return rows.select("doc_id", F.lit(0.5).alias("score"), F.lit(True).alias("kept"))
    unlabelled = rows.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")
    model = learn(labelled, target, [np.zeros((2, size), np.int64) for size in SIZES])
    for _ in range(rounds):
        model = learn(labelled, target, _guess(unlabelled, model))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, features in _features(batches):
            p = shared.value.score(features)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(p), pa.array(p >= 0.5)], names=["doc_id", "score", "kept"])

    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType()),
                                              T.StructField("kept", T.BooleanType())]))
