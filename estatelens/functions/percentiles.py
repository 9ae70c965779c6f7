"""Exact percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges per doubling of a value's size: a range spans about one percent of its values.
RANGES_PER_DOUBLING = 64


def _range(value: Column) -> Column:
    """Number of the range a value lies in; grows with the value, a few thousand ranges in all."""
    size = F.log2(F.abs(value.cast("double")) + 1) * RANGES_PER_DOUBLING
    return F.floor(F.signum(value.cast("double")) * size)


def exact_percentiles(rows: DataFrame, keys: Sequence[str], wanted: Mapping[str, tuple[str, float]]) -> DataFrame:
    """Nearest-rank percentiles per group: ``wanted`` maps an output column to (column, share).

    Repeated values are counted before they are shuffled. The counts per range of values tell
    which range holds the rank, and only that range's values are then put in order, so neither
    a group nor its distinct values ever sit in one task's memory. Nulls do not count, and a
    group without values has a null percentile. Whole numbers only.
    """
    columns = list(dict.fromkeys(c for c, _ in wanted.values()))
    long = rows.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_measure"), F.col(c).cast("long").alias("_value")) for c in columns])).alias("_m"))
    counts = (long.select(*keys, "_m.*").groupBy(*keys, "_measure", "_value").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_range", _range(F.col("_value"))))
    asked = F.array(*[F.struct(F.lit(name).alias("_name"), F.lit(c).alias("_measure"), F.lit(float(p)).alias("_share"))
                      for name, (c, p) in wanted.items()])

    group = Window.partitionBy(*keys, "_measure")
    found = (counts.filter(F.col("_value").isNotNull())
             .groupBy(*keys, "_measure", "_range").agg(F.sum("_n").alias("_n"))
             .withColumn("_upto", F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_all", F.sum("_n").over(group))
             .withColumn("_asked", F.explode(F.filter(asked, lambda a: a["_measure"] == F.col("_measure"))))
             .withColumn("_rank", F.greatest(F.ceil(F.col("_asked._share") * F.col("_all")), F.lit(1)))
             .filter((F.col("_rank") <= F.col("_upto")) & (F.col("_rank") > F.col("_upto") - F.col("_n")))
             .select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)], F.col("_measure").alias("_gm"),
                     F.col("_range").alias("_gr"), "_asked._name", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank")))

    same = (F.col("_measure") == F.col("_gm")) & (F.col("_range") == F.col("_gr"))
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_g{i}"))
    in_range = Window.partitionBy(*keys, "_name").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    values = (counts.join(found, same).withColumn("_upto", F.sum("_n").over(in_range))
              .filter((F.col("_rank") <= F.col("_upto")) & (F.col("_rank") > F.col("_upto") - F.col("_n"))))
    picked = values.select(*keys, "_name", "_value")
    # Groups without any value have a row here too.
    groups = counts.filter(F.col("_value").isNull()).select(*keys, F.lit(None).cast("string").alias("_name"), "_value")
    return picked.unionByName(groups).groupBy(*keys).agg(*[
        F.max(F.when(F.col("_name") == name, F.col("_value"))).cast("double").alias(name) for name in wanted])
