"""Usage, cost and run-history aggregates.

Repeated deliveries (identical rows) are removed on the natural key of each
source before summing; where possible the removal and the first aggregation
share one shuffle, and every aggregation is partial before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.columns import count_if, utc_date
from estatelens.params import CollectionParams

FAILED_RUN_STATES = ("FAILED", "ERROR", "TIMED_OUT")
PRICE_KEYS = ["sku_name", "cloud", "usage_unit"]


def price_segments(prices: DataFrame) -> DataFrame:
    """Price list cut into non-overlapping validity segments per (sku, cloud, unit).

    Each segment [seg_start, seg_end) (seg_end NULL = open) carries the price
    in force there: among the price rows covering it, the one that started
    last. Usage then matches at most one segment, so pricing needs no
    per-usage ranking (and no shuffle of usage rows). The price list is
    small; all of this runs on it alone.
    """
    p = prices.select(*PRICE_KEYS, "price_start_time", "price_end_time",
                      F.col("pricing.default").alias("price"), "currency_code")
    bounds = (p.select(*PRICE_KEYS, F.col("price_start_time").alias("b"))
               .unionByName(p.filter(F.col("price_end_time").isNotNull())
                             .select(*PRICE_KEYS, F.col("price_end_time").alias("b")))
               .distinct())
    w = Window.partitionBy(*PRICE_KEYS).orderBy("b")
    segs = bounds.select(*PRICE_KEYS, F.col("b").alias("seg_start"),
                         F.lead("b").over(w).alias("seg_end"))
    covering = segs.join(p, PRICE_KEYS).filter(
        (F.col("price_start_time") <= F.col("seg_start"))
        & (F.col("price_end_time").isNull()
           | (F.col("seg_end").isNotNull() & (F.col("seg_end") <= F.col("price_end_time")))))
    wr = Window.partitionBy(*PRICE_KEYS, "seg_start").orderBy(
        F.col("price_start_time").desc(), F.col("currency_code").desc())
    return (covering.withColumn("_r", F.row_number().over(wr)).filter("_r = 1")
                    .select(*PRICE_KEYS, "seg_start", "seg_end", "price", "currency_code"))


def priced_usage(usage: DataFrame, prices: DataFrame, keys: list[str]) -> DataFrame:
    """Summed ``usage_quantity``, ``list_cost`` (NULL if nothing is priced) and ``currency_code`` per ``keys``.

    Usage of equal keys, SKU and end time costs the same per unit, so it is summed first: the price
    join sees one row per hour of a key, however many records a busy SKU has.
    """
    hourly = (usage.groupBy(*dict.fromkeys([*keys, *PRICE_KEYS]), "usage_end_time")
              .agg(F.sum("usage_quantity").cast("decimal(19,6)").alias("usage_quantity")))
    # A few rows per SKU; adaptive execution broadcasts it from its measured size.
    segs = price_segments(prices)
    t = F.col("usage_end_time")
    cond = [hourly[k] == segs[k] for k in PRICE_KEYS] + [
        segs["seg_start"] <= t, segs["seg_end"].isNull() | (t < segs["seg_end"])]
    priced = hourly.join(segs, cond, "left").select(hourly["*"], segs["price"], segs["currency_code"])
    return priced.groupBy(*keys).agg(
        F.sum("usage_quantity").cast("decimal(38,6)").alias("usage_quantity"),
        F.sum(F.col("usage_quantity") * F.col("price")).cast("decimal(38,12)").alias("list_cost"),
        F.max("currency_code").alias("currency_code"))


def billing_usage_daily(usage: DataFrame, prices: DataFrame,
                        params: CollectionParams) -> DataFrame:
    """Daily usage and list cost per product, SKU, unit, type, warehouse, serverless."""
    u = usage.filter(F.col("usage_date") >= params.start_date_lit).select(
        "usage_date", "billing_origin_product", "sku_name", "cloud", "usage_unit", "usage_type",
        F.col("usage_metadata.warehouse_id").alias("warehouse_id"),
        F.col("product_features.is_serverless").alias("is_serverless"),
        "usage_quantity", "usage_end_time")
    return priced_usage(u, prices, ["usage_date", "billing_origin_product", "sku_name", "usage_unit",
                                    "usage_type", "warehouse_id", "is_serverless"])


def warehouse_metering_window(metering: DataFrame, params: CollectionParams) -> DataFrame:
    """Hourly credits per warehouse inside the window, repeated rows once."""
    return (
        metering.filter(F.col("start_time") >= params.start_lit)
        .dropDuplicates(["warehouse_id", "start_time"])
        .select("start_time", "end_time", "warehouse_name", "credits_used",
                "credits_used_compute", "credits_used_cloud_services")
    )


def load_method(pipe_name) -> F.Column:
    return F.when(pipe_name.isNotNull(), "snowpipe").otherwise("copy_into")


def load_status(status) -> F.Column:
    return (F.when(status.isin("Loaded", "Partially loaded"), "loaded")
             .when(status == "Load failed", "failed").otherwise("skipped"))


def copy_history_daily(copies: DataFrame, params: CollectionParams) -> DataFrame:
    """Daily file loads per target table, method and outcome (no file names or errors out)."""
    c = (copies.filter(F.col("last_load_time") >= params.start_lit)
               .select("stage_location", "file_name", "table_catalog_name", "table_schema_name",
                       "table_name", "last_load_time", "pipe_name", "status", "row_count",
                       "file_size", "error_count")
               .dropDuplicates(["stage_location", "file_name"]))
    return (
        c.groupBy(F.col("table_catalog_name").alias("table_catalog"),
                  F.col("table_schema_name").alias("table_schema"), "table_name",
                  utc_date("last_load_time").alias("load_date"),
                  load_method(F.col("pipe_name")).alias("load_method"),
                  load_status(F.col("status")).alias("load_status"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("row_count").alias("rows_loaded"),
            F.sum("file_size").alias("bytes_loaded"),
            count_if(F.coalesce(F.col("error_count"), F.lit(0)) > 0).alias("n_files_with_errors"),
            F.min("last_load_time").alias("first_load_time"),
            F.max("last_load_time").alias("last_load_time"),
        )
    )


def job_run_rollup(slices: DataFrame, params: CollectionParams) -> DataFrame:
    """Daily runs per job, trigger and run type: distinct runs, outcomes, run seconds.

    Three partial aggregations: repeated slices collapse in each task before
    the first shuffle (a slice delivered many times is one row per task),
    then one row per run with its outcome flags and seconds, then the counts
    per job and day. A job that runs very often is many small rows, never
    one hot key.
    """
    s = (slices.filter(F.col("period_start_time") >= params.start_lit)
               .select("job_id", "run_id", "period_start_time", "period_end_time",
                       "trigger_type", "run_type", "result_state")
               .dropDuplicates(["run_id", "period_start_time"]))
    per_run = (
        s.groupBy("job_id", utc_date("period_start_time").alias("usage_date"), "trigger_type",
                  "run_type", "run_id")
        .agg(
            F.max((F.col("result_state") == "SUCCEEDED").cast("int")).alias("ok"),
            F.max(F.col("result_state").isin(*FAILED_RUN_STATES).cast("int")).alias("bad"),
            F.sum(F.unix_seconds("period_end_time") - F.unix_seconds("period_start_time"))
             .alias("secs"),
        )
    )
    return (
        per_run.groupBy("job_id", "usage_date", "trigger_type", "run_type")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            count_if(F.col("ok") == 1).alias("n_succeeded"),
            count_if(F.col("bad") == 1).alias("n_failed"),
            F.sum("secs").alias("sum_run_seconds"),
        )
    )


def service_usage(audit: DataFrame, params: CollectionParams) -> DataFrame:
    """Daily audit events per service and action with distinct users.

    Reduced in two partial aggregations: per (service, action, day, user,
    event) removes repeated deliveries, per (service, action, day, user)
    shrinks to one row per user; only then the final group. No addresses,
    parameters or emails leave.
    """
    a = (audit.filter(F.col("event_date") >= params.start_date_lit)
              .select("service_name", "action_name", F.col("event_date").alias("usage_date"),
                      F.col("user_identity.email").alias("email"), "event_id"))
    keys = ["service_name", "action_name", "usage_date"]
    per_user = (a.dropDuplicates()
                 .groupBy(*keys, "email").agg(F.count(F.lit(1)).alias("n")))
    return (per_user.groupBy(*keys)
            .agg(F.sum("n").alias("n_events"),
                 F.count("email").alias("n_distinct_users")))


def table_lineage_rollup(lineage: DataFrame, params: CollectionParams) -> DataFrame:
    """Lineage edges with events, active days and first/last day seen."""
    l = lineage.filter((F.col("event_date") >= params.start_date_lit)
                       & (F.col("source_table_full_name").isNotNull()
                          | F.col("target_table_full_name").isNotNull()))
    keys = ["source_table_full_name", "source_type", "target_table_full_name", "target_type",
            "entity_type"]
    per_day = l.groupBy(*keys, "event_date").agg(F.count(F.lit(1)).alias("n"))
    return (per_day.groupBy(*keys)
            .agg(F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_active_days"),
                 F.min("event_date").alias("first_seen"), F.max("event_date").alias("last_seen")))
