"""Who used the warehouses: metered credits split over the statements that ran."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.columns import count_if
from estatelens.params import CollectionParams

HOUR = 3_600_000_000  # microseconds


def _hours(start: Column, end: Column) -> Column:
    """Numbers of the clock hours that [start, end) touches, in microseconds since 1970."""
    return F.sequence(F.floor(start / HOUR), F.floor((end - 1) / HOUR))


def credit_attribution(statements: DataFrame, metering: DataFrame, params: CollectionParams) -> DataFrame:
    """Credits and statements per warehouse, day and user; credits of idle hours have no user.

    ``statements`` has one row per statement. Statements and metered spans are both cut at clock
    hours and meet by warehouse and hour, so a statement that runs for a month is many small rows on
    many tasks, and no two spans are compared that do not share an hour. A metered span's credits are
    divided in proportion to the time that each statement ran within it. All metered credits appear
    in the result.

    A statement counts once a day, in the first metered span that it ran in: it started after all
    earlier spans of that day had ended. So statements are counted without comparing their ids.
    """
    span = ["warehouse_id", "start_time"]
    spans = (metering.filter(F.col("start_time") >= params.start_lit).dropDuplicates(span)
             .select(*span, F.unix_micros("start_time").alias("since"), F.unix_micros("end_time").alias("until"),
                     F.to_date("start_time").alias("usage_date"), "credits_used"))
    earlier = Window.partitionBy("warehouse_id", "usage_date").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    metered = (spans.filter("until > since")
               .select(*span, "since", "until", F.max("until").over(earlier).alias("metered_until"))
               .withColumn("hour", F.explode(_hours(F.col("since"), F.col("until")))))
    ran = (statements.filter(F.col("warehouse_id").isNotNull())
           .select("warehouse_id", "user_name",
                   F.unix_micros(F.greatest(F.col("start_time"), params.start_lit)).alias("ran_since"),
                   F.unix_micros(F.coalesce("end_time", params.end_lit)).alias("ran_until"))
           .filter("ran_until > ran_since")
           .withColumn("hour", F.explode(_hours(F.col("ran_since"), F.col("ran_until")))))
    hour_start = F.col("hour") * HOUR
    micros = F.least("until", "ran_until", hour_start + HOUR) - F.greatest("since", "ran_since", hour_start)
    first_hour = F.greatest("since", "ran_since") >= hour_start
    first_span = F.col("metered_until").isNull() | (F.col("ran_since") >= F.col("metered_until"))
    shares = (metered.join(ran, ["warehouse_id", "hour"])
              .select(*span, "user_name", micros.alias("micros"), (first_hour & first_span).alias("is_first"))
              .filter("micros > 0"))

    by_user = shares.groupBy(*span, "user_name").agg(F.sum("micros").alias("micros"), count_if(F.col("is_first")).alias("n_first"))
    in_span = F.sum("micros").over(Window.partitionBy(*span))  # one row per user
    used = by_user.withColumn("share", F.col("micros") / in_span)
    credits = F.when(F.col("share").isNull(), F.col("credits_used")).otherwise(F.coalesce(F.col("credits_used") * F.col("share"), F.lit(0.0)))
    return (spans.join(used, span, "left")  # idle spans have no user
            .groupBy("warehouse_id", "usage_date", "user_name")
            .agg(F.sum(credits).alias("credits"),
                 F.coalesce(F.sum(F.when(F.col("user_name").isNotNull(), F.col("n_first"))), F.lit(0)).alias("n_statements")))
