"""Small Column builders used across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yes(c: str | Column) -> Column:
    """Flag that may arrive as boolean or text: YES / TRUE / Y (any case) is true."""
    return F.upper(F.coalesce(col(c).cast("string"), F.lit("NO"))).isin("YES", "TRUE", "Y")


def not_true(c: str | Column) -> Column:
    """NULL counts as false."""
    return ~F.coalesce(col(c), F.lit(False))


def utc_date(c: str | Column) -> Column:
    """Calendar date of a UTC instant (the session zone is UTC)."""
    return F.to_date(col(c))


def hour_of(c: str | Column) -> Column:
    return F.date_trunc("hour", col(c)).cast("timestamp")


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts nothing), as bigint."""
    return F.count(F.when(cond, F.lit(1)))


def split_part(c: str | Column, index: int, sep: str = ".") -> Column:
    """1-based part of a text split on a literal separator; '' when missing."""
    return F.split_part(col(c), F.lit(sep), F.lit(index))


def concat_label(*parts: str | Column, sep: str = ".") -> Column:
    """Parts joined with ``sep``; NULL when any part is NULL (SQL ``||``)."""
    out = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit(sep))
        out.append(col(p))
    return F.concat(*out)


def millis(c: str | Column) -> Column:
    """Instant truncated to whole milliseconds, as epoch milliseconds."""
    return F.unix_millis(col(c))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast, typed NULL for missing ones."""
    have = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty(spark, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
