"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.storage import written


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b") % 1_000_003).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component = smallest node.

    Each round hangs larger neighbours, then smaller ones, on the smallest node
    nearby, so paths halve and the edge table never outgrows its first size by
    more than a constant. The table is written once per round; no node's
    neighbours are ever collected. An empty table gives no rows.
    """
    stars = written(edges.filter("a <> b")
                    .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = (both.join(lowest, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select("b", "low").filter("b <> low").toDF("a", "b")
                 .unionByName(lowest.toDF("a", "b")).distinct())
        stars = written(small, "edges")
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    return (stars.toDF("node", "component")
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
