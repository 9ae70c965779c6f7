"""Find benchmark passages in a corpus with a prefix-filtered set join.

A benchmark item is covered by windows of ``WINDOW_WORDS`` neighbouring words (a
shorter item is one window). A window occurs where all of its shingles (runs of a few
words) stand one after another, and it can only occur where its *rarest* one does:

1. one pass over the texts gives the places of their shingles, of which only those known
   to the benchmark survive a join; this small table also yields their frequencies;
2. each window keeps one join token, its rarest shingle; a window with a shingle that no
   text has is dropped;
3. every place of a rarest shingle fixes where its window would begin. It is a candidate
   if the text holds the whole window, from its first to its last word;
4. a candidate is a hit if each of the window's shingles stands at its place. The texts
   are not read again.

Everything is DataFrame work: no collected groups, no all-pairs output. A passage
shared by a third of the corpus gives one row per text and window.

Defined results for unusual input: a null or word-free text or item has no words,
no hits and no items; repeated rows are judged one by one and give equal results;
an empty benchmark leaves every document clean; columns of the documents other
than the id and the text are ignored and cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.storage import written
from estatelens.llm.words import lower_ascii, shingle_hashes, split_words

WINDOW_WORDS = 13
SHINGLE_WORDS = 3  # less for windows of fewer words
OWN_ROWS = 1024    # keys over which the texts' own rows are spread
# ASCII characters that are neither digits nor small letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A document is contaminated when this share of its words lies in benchmark windows.
MIN_HIT_PERCENT = 5


def _words(text: str) -> Column:
    return split_words(lower_ascii(F.col(text)), SEPARATORS)


def _window_hash(words: Column) -> Column:
    """Equal for equal word sequences; separate calls cannot mix lengths up."""
    return F.xxhash64(F.size(words), F.array_join(words, " "))


def _item_windows(benchmark: DataFrame, item_id: str, text: str, width: int) -> DataFrame:
    """Distinct windows: item, window hash, length and words."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), _words(text).alias("words"))
    length = F.least(F.size("words"), F.lit(width))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (items.filter(F.size("words") > 0)
            .withColumn("n", length)
            .withColumn("window", F.explode(F.transform(starts, lambda s: F.slice("words", s, F.col("n")))))
            .select("item", _window_hash(F.col("window")).alias("window_hash"), "n", "window")
            .distinct())


def find_hits(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
              item_id: str = "item_id", item_text: str = "text",
              width: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """(documents, hits).

    documents: one row per input row with its id, ``doc_key`` and ``n_words``.
    hits: every occurrence of a benchmark window, as doc_key, start (word
    number from 0), n (words) and window_hash with the item it belongs to.
    """
    windows = written(_item_windows(benchmark, item_id, item_text, width), "windows")
    widths = sorted({min(r["n"], SHINGLE_WORDS) for r in windows.select("n").distinct().collect()})  # 3 at most
    by_width = [F.when(F.least("n", F.lit(SHINGLE_WORDS)) == w, shingle_hashes(F.col("window"), w)) for w in widths]
    shingles = written(windows.select("window_hash", "n", "window").distinct()
                       .select("window_hash", "n", F.posexplode(F.coalesce(*by_width) if by_width else F.array().cast("array<bigint>"))
                               .alias("at", "token")), "shingles")
    own_rows = docs.sparkSession.range(OWN_ROWS).select(F.col("id").alias("token"))  # carry each text's own row through the join
    vocabulary = written(shingles.select("token").unionByName(own_rows).distinct(), "vocabulary")

    doc_key = F.xxhash64("doc_id", "text")
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    tokens = F.concat(F.array(F.pmod("doc_key", F.lit(OWN_ROWS))), *[shingle_hashes(F.col("words"), w) for w in widths])
    place, first = None, F.lit(1)  # shingles of each width follow each other, the own row stands before them
    for w in widths:
        end = first + F.greatest(F.col("n_words") - (w - 1), F.lit(0))
        here = F.when((F.col("at") >= first) & (F.col("at") < end), F.col("at") - first)
        place, first = here if place is None else F.coalesce(place, here), end
    found = written(
        source.select("doc_id", doc_key.alias("doc_key"), _words("text").alias("words"))
        .select("doc_id", "doc_key", F.size("words").cast("long").alias("n_words"), F.posexplode(tokens).alias("at", "token"))
        .join(vocabulary, "token")
        .select("doc_id", "doc_key", "n_words", "token", (F.lit(None).cast("long") if place is None else place).alias("place")), "known_shingles")
    documents = found.filter("place is null").select("doc_id", "doc_key", "n_words")
    known = found.filter("place is not null").select("doc_key", "n_words", "token", "place")

    frequency = known.groupBy("token").agg(F.count("*").alias("uses"))
    rarest = written(
        shingles.join(frequency, "token", "left").groupBy("window_hash", "n")
        .agg(F.min(F.struct("uses", "at", "token")).alias("first"), F.count("*").alias("wanted"), F.count("uses").alias("present"))
        .filter("present = wanted")
        .select("window_hash", "n", "wanted", "first.at", "first.token"), "rarest")

    begin = F.col("place") - F.col("at")
    candidates = written(known.join(rarest, "token").filter((begin >= 0) & (begin + F.col("n") <= F.col("n_words")))
                         .select("doc_key", begin.alias("start"), "window_hash", "n", "wanted").distinct(), "candidates")
    expected = candidates.join(shingles, ["window_hash", "n"]).select(
        "doc_key", "start", "window_hash", "n", "wanted", "token", (F.col("start") + F.col("at")).alias("place"))
    hits = (expected.join(known.select("doc_key", "token", "place").distinct(), ["doc_key", "token", "place"])
            .groupBy("doc_key", "start", "window_hash", "n", "wanted").agg(F.count("*").alias("standing"))
            .filter("standing = wanted")
            .join(windows.select("window_hash", "n", "item"), ["window_hash", "n"])
            .select("doc_key", "start", "n", "window_hash", "item").distinct())
    return documents, hits


def judge(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
          item_id: str = "item_id", item_text: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: n_words, n_hit, items (sorted texts of ids), contaminated."""
    documents, hits = find_hits(docs, benchmark, doc_id, text, item_id, item_text, width)
    hits = written(hits, "hits")
    in_order = Window.partitionBy("doc_key").orderBy("start", "end")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    covered = (hits.select("doc_key", "start", (F.col("start") + F.col("n")).alias("end")).distinct()
               .withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
               .groupBy("doc_key")
               .agg(F.sum(F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0))).alias("n_hit")))
    items = hits.groupBy("doc_key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hit = F.coalesce(F.col("n_hit"), F.lit(0)).cast("long")
    return (documents.join(covered.join(items, "doc_key"), "doc_key", "left")
            .select("doc_id", "n_words", hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((hit > 0) & (100 * hit >= MIN_HIT_PERCENT * F.col("n_words"))).alias("contaminated")))
