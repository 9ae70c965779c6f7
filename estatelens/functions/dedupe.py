"""Latest-row selection and duplicate removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row in ``order`` (top-1 per group).

    ``row_number() == 1`` plans as a WindowGroupLimit, which keeps only each
    partition's best row per key before the shuffle, so repeated rows cost
    little network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1)
              .drop("_rank"))


def final_statements(query_history: DataFrame) -> DataFrame:
    """One row per query_id: the statement's final state.

    Prefers a row whose status is not RUNNING, then the latest end_time,
    then the smallest status text. Project the columns a job needs *before*
    calling this: only they travel through the shuffle on query_id.
    """
    return latest_by(
        query_history,
        ["query_id"],
        [
            (F.col("execution_status") == "RUNNING").asc_nulls_last(),
            F.col("end_time").desc_nulls_last(),
            F.col("execution_status").asc_nulls_last(),
        ],
    )


def _finality(status: Column, end_time: Column) -> Column:
    """The order of ``final_statements`` as one value; the final state has the smallest."""
    return F.struct(F.coalesce((status == "RUNNING").cast("int"), F.lit(2)),
                    F.coalesce(-F.unix_micros(end_time), F.lit(2**63 - 1)),
                    status.isNull(), status)


def final_statements_within(query_history: DataFrame, within: Column) -> DataFrame:
    """The final states that satisfy ``within``, such as a range of start times.

    The same rows as filtering ``final_statements``, but the filter reaches the
    scan: only rows that satisfy it carry all their columns through the shuffle.
    Other rows matter only where they are a later state of the same statement,
    so they travel as an id and a rank and are joined on the same partitioning.
    """
    inside = final_statements(query_history.filter(within))
    outside = (query_history.filter(~F.coalesce(within, F.lit(False)))
               .select(F.col("query_id").alias("_other_id"),
                       _finality(F.col("execution_status"), F.col("end_time")).alias("_other_state")))
    later = ((F.col("query_id") == F.col("_other_id"))
             & (F.col("_other_state") < _finality(F.col("execution_status"), F.col("end_time"))))
    return inside.join(outside, later, "left_anti")
