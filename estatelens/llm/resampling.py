"""Draw the documents of a corpus that look most like a target collection.

Words and short word runs are hashed into a fixed number of buckets. A bucket's *gain* says how much
more common it is in the target than in the corpus; a document's weight is the sum of its gains, and
its score adds noise of its own (Gumbel noise, so that taking the highest scores equals drawing
without replacement by weight).

1. Each task counts its texts' buckets in one array; the sums give the array of gains.
2. A second pass scores every text by looking its buckets up in that array.
3. A quantile sketch of the scores brackets the cutoff. Exact counts above and inside the bracket
   prove that the cutoff lies inside, or widen the bracket. Only the bracket is sorted to find it.
4. Drawn documents are numbered by range, never in a single task.

Defined results for unusual input: a null or word-free text has no features and weight 0; a null id
draws its noise from an empty name and sorts last among ties; repeated rows are drawn one by one; an
empty corpus gives no rows, an empty target leaves all gains to the smoothing; other columns of the
documents are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.byte_words import DIGITS, LETTERS, alphabet, text_slices
from estatelens.llm.ranking import ranked
from estatelens.llm.storage import written

BUCKETS = 10_000
LONGEST_RUN = 1      # words in the longest feature
MIN_WORDS = 20       # shorter documents are scored but never drawn
DRAWN_PERCENT = 10
NOISE_SEED = "2024"
GAIN_UNIT = 1000     # gains, noise and scores are whole thousandths
SKETCH_ACCURACY = 10_000
BRACKET = 0.001      # share of the documents on either side of the sketched cutoff

_WORDS = alphabet(LETTERS + DIGITS)


def _features(text: bytes, buckets: int, longest: int) -> tuple[int, np.ndarray]:
    """(words, bucket of every run of 1 to ``longest`` words)."""
    words = text.translate(_WORDS).split()
    runs = list(words)
    for n in range(2, longest + 1):
        runs += [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How often each bucket occurs in the single column ``texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, part in text_slices(batches, 0):
            total += np.bincount(np.concatenate([_features(text, buckets, longest)[1] for text in part]), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]  # one row per bucket at most
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in the target and in the corpus."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(GAIN_UNIT * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_words, n_features and weight of (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, 1):
            found = [(n, len(at), int(gains[at].sum())) for n, at in (_features(t, len(gains), longest) for t in texts)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *[pa.array(column, pa.int64()) for column in zip(*found, strict=True)]],
                names=["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def _noise(doc_id: Column, seed: str) -> Column:
    """The document's own draw from a Gumbel distribution, equal in every run."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0**32)
    return F.floor(F.lit(-float(GAIN_UNIT)) * F.log(-F.log(uniform)))


def cutoff_bracket(scores: DataFrame, wanted: int, of: int, bracket: float = BRACKET) -> tuple[int, int, int]:
    """(low, high, rows above high): the ``wanted``-highest of the ``of`` scores lies in [low, high]."""
    share = 1 - wanted / of
    while True:
        ends = F.array(F.lit(max(share - bracket, 0.0)), F.lit(min(share + bracket, 1.0)))
        least, low, high, most = scores.agg(
            F.min("score"), F.percentile_approx("score", ends, SKETCH_ACCURACY).alias("ends"), F.max("score")).select(
            F.col("min(score)"), F.col("ends")[0], F.col("ends")[1], F.col("max(score)")).first()
        if bracket >= 1:
            low, high = least, most
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            return low, high, above
        bracket = 4 * bracket + 1 / of


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, longest: int = LONGEST_RUN,
             buckets: int = BUCKETS, seed: str = NOISE_SEED, bracket: float = BRACKET) -> DataFrame:
    """One row per document: n_words, n_features, weight, score and rank, which is null if it was not drawn."""
    gains = bucket_gains(bucket_counts(docs.select(text), buckets, longest),
                         bucket_counts(target.select(target_text), buckets, longest))
    scored = written(_weighed(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), gains, longest)
                     .withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "scored")
    eligible = scored.filter(F.col("n_words") >= min_words)
    of = eligible.count()
    wanted = of * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select("*", unranked)

    low, high, above = cutoff_bracket(eligible, wanted, of, bracket)
    order = F.col("score").desc(), F.col("doc_id").asc_nulls_last()
    first = ranked(eligible.filter(F.col("score") > high), *order)
    place = F.col("rank") + above
    near = ranked(eligible.filter(F.col("score").between(low, high)), *order).withColumn("rank", F.when(place <= wanted, place))
    rest = scored.filter((F.col("n_words") < min_words) | (F.col("score") < low)).select("*", unranked)
    return first.unionByName(near).unionByName(rest)
