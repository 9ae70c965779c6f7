"""Intermediate tables in the shared folder that every executor can reach."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from estatelens.session import new_run_folder, remove_own_folder

# Folders written since the innermost ``settled`` call began.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts the lineage (a lost executor costs no recomputation of earlier steps)
    and tells Spark the table's real size, so that a later join ships it to
    every task only when it is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, "corpus")
    if _steps.get() is not None:
        _steps.get().append(folder)
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The written result of ``make``; the tables that it wrote on its way are removed."""
    outer = _steps.set([])
    try:
        result, steps = make(), _steps.get()
        spark = result.sparkSession
    finally:
        _steps.reset(outer)
    result = written(result, name)
    for folder in steps:
        remove_own_folder(spark, folder)
    return result
