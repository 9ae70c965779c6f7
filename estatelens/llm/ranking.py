"""Global ranks without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.storage import written

_PLACES = 33  # monotonically_increasing_id() keeps a row's place within its task in so many bits


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3, ... in the given order; equal rows follow each other in any order.

    Each task sorts and numbers one range of the rows; what precedes a range is summed up from one
    count per task.
    """
    at = F.col("rank")
    part, place = F.shiftright(at, _PLACES), at.bitwiseAND(F.lit((1 << _PLACES) - 1))
    rows = written(rows.orderBy(*order).withColumn("rank", F.monotonically_increasing_id()), "in_order")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return (rows.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("rank", F.col("start") + place + 1).drop("part", "start"))
