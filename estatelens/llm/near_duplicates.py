"""Near-duplicate groups: MinHash candidates, Bayesian pruning, exact confirmation.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches ``min_percent``. The work goes in steps that each shrink the data:

1. One pass over the texts gives each document the size and a 128-bit
   fingerprint of its shingle set, ``BANDS`` band keys and a signature of one bit
   per MinHash function. Equal sets become one node, so exact copies cost no pairs.
2. Nodes that share a band key are candidates. Each is compared with the smallest
   node of its bucket, never with every other member.
3. Signatures are compared 64 functions at a time. A pair is dropped as soon as the
   posterior probability that it reaches the wanted similarity is below
   ``MISS_PROBABILITY``.
4. Survivors are confirmed on their full shingle sets.
5. Where a bucket still holds several groups, the members outside its best linked
   member's group are compared with that member, and what is then still apart with
   everyone else in the bucket, so no link is lost to the star in step 2. Such pairs are
   often just below the limit, so they get ``LONG_BATCHES`` signature batches and are
   confirmed inside the join, which emits links only.

A pair at the similarity limit of 0.8 shares no band with probability 5e-8.

Defined results for unusual input: a null or blank text has no shingles and links
with nothing; a text shorter than a shingle is one shingle; a row with a null id
cannot be named by others, so its component is null and it is kept; repeated rows
get equal results; input columns other than id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.llm.components import connected_components
from estatelens.llm.storage import written
from estatelens.llm.token_hashes import mix, pair, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS, ROWS = 32, 4
MISS_PROBABILITY = 1e-7
FILTER_BITS = 1 << 24  # 2 MB
_BATCH = 64  # MinHash functions per signature batch, one bit each
BATCHES, LONG_BATCHES = BANDS * ROWS // _BATCH, 16


def _minima(sets: list[np.ndarray], functions: int) -> np.ndarray:
    """The lowest value of each MinHash function over each (non-empty) set."""
    draw = np.random.default_rng(7).integers(0, 2**63, (functions, 2), dtype=np.uint64)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1])).astype(np.int64)
    spread = mix(np.concatenate(sets))
    lowest = np.empty((len(sets), functions), np.uint64)
    for f, (factor, offset) in enumerate(draw):
        lowest[:, f] = np.minimum.reduceat(spread * (factor * np.uint64(2) + np.uint64(1)) + offset, starts)
    return mix(lowest)


def _one_bit_each(minima: np.ndarray) -> list[np.ndarray]:
    """Signature batches: one bit per function, 64 to a number."""
    weights = np.uint64(1) << np.arange(_BATCH, dtype=np.uint64)
    return [((minima[:, at:at + _BATCH] & np.uint64(1)) * weights).sum(axis=1, dtype=np.uint64)
            for at in range(0, minima.shape[1], _BATCH)]


def _bit_columns(batches: int) -> list[str]:
    return [f"bits_{k + 1}" for k in range(batches)]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text."""
    for _, words, counts in word_hashes(texts):
        joined = words
        for k in range(1, width):
            joined = pair(joined[:-1], words[k:])
        end = 0
        for n in counts.tolist():
            start, end = end, end + n
            if n >= width:
                yield np.unique(joined[start:end - width + 1])
            elif n:  # all words as one shingle, told apart from a full one by its length
                whole = words[start:start + 1]
                for word in range(start + 1, end):
                    whole = pair(whole, words[word:word + 1])
                yield mix(whole + np.uint64(n))
            else:
                yield np.empty(0, np.uint64)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sets = list(shingle_sets(part.column(1), width))
                size = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(size)
                bands = np.zeros((len(sets), BANDS), np.int64)
                bits = np.zeros((len(sets), BATCHES), np.uint64)
                key = np.zeros((len(sets), 2), np.uint64)
                if len(full):
                    values = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate(([0], np.cumsum(size[full])[:-1]))
                    spread = mix(values)
                    key[full, 0] = np.add.reduceat(spread, starts)
                    key[full, 1] = np.add.reduceat(mix(spread + np.uint64(1)), starts)
                    lowest = _minima([sets[i] for i in full], BANDS * ROWS)
                    for b in range(BANDS):
                        band = np.full(len(full), b, np.uint64)
                        for row in range(ROWS):
                            band = pair(band, lowest[:, b * ROWS + row])
                        bands[full, b] = band.view(np.int64)
                    bits[full] = np.stack(_one_bit_each(lowest), axis=1)
                ends = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size),
                     pa.array(key[:, 0].view(np.int64)), pa.array(key[:, 1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel())),
                     *[pa.array(np.ascontiguousarray(bits[:, k]).view(np.int64)) for k in range(bits.shape[1])]],
                    names=["doc_id", "n_shingles", "key_1", "key_2", "bands", *_bit_columns(BATCHES)])
    return run


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), _lists(list(shingle_sets(part.column(1), width)))], names=["node", "shingles"])
    return run


def _long_signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sets = list(shingle_sets(part.column(1), width))
                bits = _one_bit_each(_minima(sets, LONG_BATCHES * _BATCH))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), _lists(sets),
                     *[pa.array(b.view(np.int64)) for b in bits]],
                    names=["node", "n_shingles", "shingles", *_bit_columns(LONG_BATCHES)])
    return run


def fewest_matches(compared: int, similarity: float, miss: float = MISS_PROBABILITY) -> int:
    """Least number of equal bits among ``compared`` that keeps a pair.

    With a flat prior on the similarity s, a bit is equal with probability
    (1 + s) / 2. Below the returned number, P(s >= similarity | equal bits) < miss.
    """
    s = np.linspace(0, 1, 20_001)
    equal = np.clip((1 + s) / 2, 0, 1 - 1e-12)
    for matches in range(compared + 1):
        log = matches * np.log(equal) + (compared - matches) * np.log1p(-equal)
        weight = np.exp(log - log.max())
        if weight[s >= similarity].sum() >= miss * weight.sum():
            return matches
    return compared


def _may_link(x: str, y: str, percent: int, batches: int = BATCHES) -> Column:
    """Set sizes and signature batches of two candidates still allow a link.

    The posterior is looked at after 1, 2, 4, 8 ... batches: doubling keeps the
    generated comparison short enough for the JVM to compile.
    """
    small, large = (f(f"{x}.n_shingles", f"{y}.n_shingles") for f in (F.least, F.greatest))
    ok = 100 * small >= percent * large
    seen = 1
    while seen <= batches:
        unequal = sum((F.bit_count(F.col(f"{x}.bits_{k}").bitwiseXOR(F.col(f"{y}.bits_{k}")))
                       for k in range(1, seen + 1)), F.lit(0))
        ok = ok & (unequal <= seen * _BATCH - fewest_matches(seen * _BATCH, percent / 100))
        seen *= 2
    return ok


def _first_shared_band(x: str, y: str) -> Column:
    """Key of the first band in which two signatures agree."""
    x_bands, y_bands = F.col(f"{x}.bands"), F.col(f"{y}.bands")
    return F.coalesce(*[F.when(x_bands[b] == y_bands[b], x_bands[b]) for b in range(BANDS)])


def _similar(x: str, y: str, percent: int) -> Column:
    """The Jaccard similarity of two full sets reaches the limit."""
    return F.size(F.array_intersect(x, y)) * (100 + percent) >= percent * (F.size(x) + F.size(y))


def _texts_of(source: DataFrame, nodes: DataFrame) -> DataFrame:
    """doc_id and text of the rows of ``source`` whose id is in ``nodes`` (doc_id).

    Most texts belong to no candidate. A bitmap of the wanted ids' hashes, of fixed size, lets the
    tasks drop them before the join, so that few texts travel. A full bitmap only drops fewer.
    """
    nodes = written(nodes.distinct(), "wanted")
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("bit")
    words = np.zeros(FILTER_BITS // 64, np.int64)
    for row in (nodes.select(bit).groupBy(F.shiftright("bit", 6).alias("word"))
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
                .collect()):  # FILTER_BITS / 64 rows at most
        words[row["word"]] = row["bits"]
    wanted = source.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            kept = (wanted.value[at >> 6] >> (at & 63)) & 1
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(kept.astype(bool))) for c in batch.columns[:2]], names=["doc_id", "text"])

    return source.select("doc_id", "text", bit).mapInArrow(run, source.schema).join(nodes, "doc_id", "left_semi")


def _confirmed(pairs: DataFrame, source: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough."""
    pairs = written(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    schema = T.StructType([T.StructField("node", source.schema["doc_id"].dataType),
                           T.StructField("shingles", T.ArrayType(T.LongType()))])
    sets = written(_texts_of(source, wanted).mapInArrow(_full_sets(width), schema), "sets")
    return (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .filter(_similar("x", "y", percent))
            .select("a", "b").distinct())


def group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
          width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    component_id is the smallest id reachable over links; one document of each
    component is kept.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType(
        [T.StructField("doc_id", source.schema["doc_id"].dataType)]
        + [T.StructField(c, T.LongType()) for c in ("n_shingles", "key_1", "key_2")]
        + [T.StructField("bands", T.ArrayType(T.LongType()))]
        + [T.StructField(c, T.LongType()) for c in _bit_columns(BATCHES)])
    signed = written(source.mapInArrow(_signatures(width), schema), "signatures")

    same_set = ["n_shingles", "key_1", "key_2"]
    nodes = written(signed.filter("doc_id is not null and n_shingles > 0").groupBy(*same_set)
                    .agg(F.min("doc_id").alias("node")), "nodes")
    signatures = signed.join(nodes.withColumnRenamed("node", "doc_id"), ["doc_id", *same_set], "left_semi")
    in_bands = signatures.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node")).distinct()
    buckets = in_bands.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1")
    light = signatures.select(F.col("doc_id").alias("node"), "n_shingles", *_bit_columns(BATCHES))
    members = written(in_bands.join(buckets, "bucket").select("bucket", "node", "first", "n"), "members")

    stars = members.filter("node <> first").select("node", "first").distinct()

    def near(stars: DataFrame) -> DataFrame:
        return (stars.join(light.alias("x"), "node")
                .join(light.withColumnRenamed("node", "first").alias("y"), "first")
                .filter(_may_link("x", "y", min_percent))
                .select(F.col("first").alias("a"), F.col("node").alias("b")).distinct())

    links = written(_confirmed(near(stars), source, width, min_percent), "links")
    groups = written(connected_components(links), "groups")

    # Buckets that still hold several groups: first compare with the best linked member ...
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))

    def still_apart(groups: DataFrame) -> DataFrame:
        known = (members.filter("n > 2").join(groups, "node", "left").join(degree, "node", "left")
                 .select("bucket", "node", "first", F.coalesce("component", "node").alias("component"),
                         F.struct(F.coalesce("links", F.lit(0)).alias("links"), "node", F.coalesce("component", "node").alias("component"))
                         .alias("standing")))
        centres = (known.groupBy("bucket").agg(F.max("standing").alias("centre"), F.min("component").alias("low"),
                                               F.max("component").alias("high")).filter("low <> high"))
        return known.join(centres, "bucket").select("bucket", "node", "first", "component", "centre")

    apart = written(still_apart(groups), "apart")
    spokes = apart.filter("component <> centre.component").select("node", F.col("centre.node").alias("first")).distinct()
    more = written(_confirmed(near(spokes), source, width, min_percent), "links")
    groups = written(connected_components(groups.toDF("a", "b").unionByName(more)), "groups")

    # ... then members outside its group with everyone else, by long signatures.
    apart = written(still_apart(groups).filter("node <> first"), "apart")
    texts = _texts_of(source, apart.select(F.col("node").alias("doc_id")))
    long_type = T.StructType([T.StructField("node", source.schema["doc_id"].dataType), T.StructField("n_shingles", T.LongType()),
                              T.StructField("shingles", T.ArrayType(T.LongType())), *[T.StructField(c, T.LongType()) for c in _bit_columns(LONG_BATCHES)]])
    bands = signatures.select(F.col("doc_id").alias("node"), "bands")
    signed_apart = apart.join(bands, "node").join(written(texts.mapInArrow(_long_signatures(width), long_type), "long_signatures"), "node")
    rest = (signed_apart.filter("component <> centre.component").alias("x").join(
        signed_apart.alias("y"),
        (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component"))
        & _may_link("x", "y", min_percent, LONG_BATCHES)
        # each pair is confirmed in one of its shared buckets only
        & (F.col("x.bucket") == _first_shared_band("x", "y"))
        & _similar("x.shingles", "y.shingles", min_percent))
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
    more = written(rest, "links")
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionByName(more))

    found = nodes.join(groups, "node", "left").select(
        *same_set, F.coalesce("component", "node").alias("component_id"))
    return (signed.select("doc_id", *same_set).join(found, same_set, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
