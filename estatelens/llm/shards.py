"""Balanced shards by k-d tree partitioning over document metadata.

The corpus is split in two again and again: each part is cut along the metadata
dimension in which it is widest, at the weighted median of document sizes (for an odd
number of shards, at the matching quantile). Documents that are near in metadata share
a shard, and all shards hold nearly the same number of bytes.

The medians of all parts of one level are found together in two grouped sums over
fixed bins: the first finds the bin of the dimension that holds the median, the second
cuts that bin by a uniform hash of the document, which also splits ties such as one
source with a third of all rows. Only the tree, a few numbers per shard, reaches the
driver.

Defined results for unusual input: null texts weigh only the row overhead; null metadata
counts as the smallest value; identical repeated rows cannot be told apart and stay in one
shard; an empty table gives no rows; extra input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.storage import written

ROW_BYTES = 8
BINS = 1 << 12
ROWS_PER_RUN = 200_000  # rows of a shard that one task numbers


def ranked(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with the texts in ``column`` replaced by their rank among its distinct values.

    Each task numbers a range of the sorted values; only one count per task is summed up.
    """
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    values = written(rows.select(F.col(column).alias("value")).distinct().orderBy("value").withColumn("at", F.monotonically_increasing_id()), "values")
    values = values.select("value", part.alias("part"), place.alias("place"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = values.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    ranks = values.join(F.broadcast(offsets), "part").select(
        F.col("value").alias(column), (F.col("offset") + F.col("place")).cast("double").alias("rank"))
    return rows.join(ranks, column).drop(column).withColumnRenamed("rank", column)


def _bin(value: Column, low: Column, high: Column) -> Column:
    part = F.when(high > low, (value - low) / (high - low)).otherwise(0.0)
    return F.least(F.greatest(F.floor(part * BINS), F.lit(0)), F.lit(BINS - 1)).cast("int")


def _crossing(sums: list, target: float) -> tuple[int, float]:
    """The bin in which the running sum passes ``target``, and the sum before it."""
    before = 0.0
    for bin_number, weight in sorted(sums):
        if before + weight >= target:
            return bin_number, before
        before += weight
    return BINS, before


def _lookup(numbers: dict[int, float], default: float = 0.0) -> Column:
    """The number of a row's node; the tree has at most twice as many nodes as shards."""
    value = F.lit(default)
    for node, number in numbers.items():
        value = F.when(F.col("node") == node, F.lit(number)).otherwise(value)
    return value


def assign(rows: DataFrame, weight: str, dimensions: Sequence[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` from 0 on.

    rows needs the numeric columns ``dimensions``, a ``weight`` and ``u``, a uniform
    number in [0, 1) per row.
    """
    whole = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in dimensions for f in (F.min, F.max)]).first()
    scale = {c: (whole[f"max_{c}"] or 0.0) - (whole[f"min_{c}"] or 0.0) for c in dimensions}
    sizes = {0: shards}  # node: shards below it; nodes are numbered by their first shard
    placed = rows.withColumn("node", F.lit(0))
    while max(sizes.values()) > 1:
        ranges = {r["node"]: r for r in placed.groupBy("node").agg(
            F.sum(weight).alias("weight"),
            *[f(c).alias(f"{f.__name__}_{c}") for c in dimensions for f in (F.min, F.max)]).collect()}
        splits = [n for n, size in sizes.items() if size > 1 and n in ranges]
        if not splits:
            break
        widest = {n: max(range(len(dimensions)), key=lambda i: (
            (ranges[n][f"max_{dimensions[i]}"] - ranges[n][f"min_{dimensions[i]}"]) / (scale[dimensions[i]] or 1.0), -i))
            for n in splits}
        value = F.lit(0.0)
        for i, c in enumerate(dimensions):
            chosen = [n for n in splits if widest[n] == i]
            value = F.when(F.col("node").isin(chosen), F.col(c)).otherwise(value) if chosen else value
        low = _lookup({n: float(ranges[n][f"min_{dimensions[widest[n]]}"]) for n in splits})
        high = _lookup({n: float(ranges[n][f"max_{dimensions[widest[n]]}"]) for n in splits})
        binned = placed.filter(F.col("node").isin(splits)).withColumn("bin", _bin(value, low, high))

        def sums(frame: DataFrame, column: str) -> dict[int, list]:
            found: dict[int, list] = {n: [] for n in splits}
            for r in frame.groupBy("node", column).agg(F.sum(weight).alias("weight")).collect():
                found[r["node"]].append((r[column], float(r["weight"])))
            return found

        target = {n: float(ranges[n]["weight"]) * (sizes[n] // 2) / sizes[n] for n in splits}
        cut = {n: _crossing(s, target[n]) for n, s in sums(binned, "bin").items()}
        tied = binned.filter(F.col("bin") == _lookup({n: b for n, (b, _) in cut.items()})).withColumn(
            "fine", F.floor(F.col("u") * BINS).cast("int"))
        fine = {n: _crossing(s, target[n] - cut[n][1])[0] for n, s in sums(tied, "fine").items()}

        for n in splits:  # rows beyond the cut move to the second half's node
            c = dimensions[widest[n]]
            at = _bin(F.col(c), F.lit(float(ranges[n][f"min_{c}"])), F.lit(float(ranges[n][f"max_{c}"])))
            beyond = (at > cut[n][0]) | ((at == cut[n][0]) & (F.floor(F.col("u") * BINS) > fine[n]))
            placed = placed.withColumn("node", F.when((F.col("node") == n) & beyond, n + sizes[n] // 2)
                                       .otherwise(F.col("node")))
        for n, size in list(sizes.items()):
            if size > 1:
                sizes[n], sizes[n + size // 2] = size // 2, size - size // 2
        placed = written(placed, "level")
    return placed.withColumn("shard", F.col("node").cast("int")).drop("node")


def number(rows: DataFrame, rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, 2, ... within each shard, in order of ``u``.

    Each shard is cut into runs of neighbouring ``u``; a task numbers one run.
    """
    runs = F.greatest(F.ceil(F.lit(rows.count() / rows_per_run)), F.lit(1))
    rows = rows.withColumn("run", F.floor(F.col("u") * runs).cast("int"))
    sizes = rows.groupBy("shard", "run").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("u", "doc_id"))
    return (rows.withColumn("place", place).join(offsets, ["shard", "run"])
            .withColumn("slot", F.col("offset") + F.col("place") - 1).drop("run", "place", "offset"))


def partition(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
              metadata: Sequence[str] = ("lang", "source")) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    Dimensions of the tree are the text's size and the ranks of the given metadata columns' values.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    described = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"d_{i}") for i, c in enumerate(metadata)])
    uniform = (F.xxhash64("doc_id", "text_crc32", "size") / F.lit(2.0**64) + 0.5) % 1.0
    rows = written(described.withColumns({"u": uniform, "d_size": F.log1p("size")}), "sizes")
    for i in range(len(metadata)):
        rows = ranked(rows, f"d_{i}")
    rows = written(rows, "ranked")
    dimensions = [*[f"d_{i}" for i in range(len(metadata))], "d_size"]
    return number(assign(rows, "size", dimensions, shards)).select("doc_id", "size", "text_crc32", "shard", "slot")
