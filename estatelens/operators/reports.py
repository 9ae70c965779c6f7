"""Cross-fact reports: one line per warehouse, one line per table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.columns import count_if
from estatelens.functions.dedupe import latest_by
from estatelens.operators.catalog import is_system
from estatelens.operators.usage import FAILED_RUN_STATES, priced_usage
from estatelens.params import CollectionParams


def warehouse_scorecard(workload: DataFrame, spend: DataFrame, concurrency: DataFrame) -> DataFrame:
    """Workload, credits and peak concurrency per warehouse over the window.

    Each fact is reduced to one row per warehouse first; the three small
    results are then joined, so no fact is ever joined row by row. A
    warehouse absent from a fact gets NULL there (unknown, not zero).
    """
    w = (workload.filter(F.col("warehouse_name").isNotNull())
         .groupBy("warehouse_name")
         .agg(F.sum("n_queries").alias("n_queries"), F.sum("sum_elapsed_ms").alias("sum_elapsed_ms")))
    s = (spend.filter(F.col("warehouse_name").isNotNull())
         .groupBy("warehouse_name").agg(F.sum("credits_used").alias("credits")))
    c = (concurrency.filter(F.col("warehouse_name").isNotNull())
         .groupBy("warehouse_name")
         .agg(F.max("peak_concurrent_queries").alias("peak_concurrency"),
              F.count(F.when(F.col("busy_seconds") > 0, F.lit(1))).alias("busy_hours")))
    return (w.join(s, "warehouse_name", "full").join(c, "warehouse_name", "full")
            .select("warehouse_name", "n_queries", "sum_elapsed_ms", "credits",
                    "peak_concurrency", "busy_hours"))


def table_usage_profile(snapshot: DataFrame, read_heat: DataFrame, copy_daily: DataFrame) -> DataFrame:
    """Per live user table: size, reads and file loads in the window.

    Reads and loads are first reduced to one row per table name; the table
    list then left-joins both, so a hot table is one pre-aggregated row.
    Tables never read or loaded show 0 (the window was observed).
    """
    t = snapshot.filter((F.col("table_type") == "BASE TABLE")
                        & ~is_system(F.col("table_catalog")))
    full = F.concat_ws(".", "table_catalog", "table_schema", "table_name")
    reads = (read_heat.groupBy(F.col("object_name").alias("full_name"))
             .agg(F.sum("n_reads").alias("n_reads"), F.max("last_read").alias("last_read")))
    loads = (copy_daily.filter(F.col("load_status") == "loaded")
             .groupBy("table_catalog", "table_schema", "table_name")
             .agg(F.sum("n_files").alias("n_files_loaded"),
                  F.max("last_load_time").alias("last_load_time")))
    return (t.withColumn("full_name", full)
            .join(reads, "full_name", "left")
            .join(loads, ["table_catalog", "table_schema", "table_name"], "left")
            .select("table_id", "table_catalog", "table_schema", "table_name", "bytes",
                    F.coalesce("n_reads", F.lit(0)).cast("bigint").alias("n_reads"), "last_read",
                    F.coalesce("n_files_loaded", F.lit(0)).cast("bigint").alias("n_files_loaded"),
                    "last_load_time"))


def job_scorecard(changes: DataFrame, slices: DataFrame, usage: DataFrame, prices: DataFrame,
                  lineage: DataFrame, params: CollectionParams) -> DataFrame:
    """One line per job: runs, failures, run time, usage, list cost and tables written in the window.

    A job counts if its definition, a run or its usage is known; each source is reduced to one row per
    job before they meet. Repeated run slices count once.
    """
    named = latest_by(changes.filter(F.col("job_id").isNotNull()).select("job_id", "name", "delete_time", "change_time", "workspace_id"),
                      ["job_id"], [F.col("change_time").desc_nulls_last(), F.col("workspace_id").desc_nulls_last()])
    named = named.select("job_id", F.col("name").alias("job_name"), F.col("delete_time").isNotNull().alias("is_deleted"))

    state = F.col("result_state")
    per_run = (slices.filter((F.col("period_start_time") >= params.start_lit) & F.col("job_id").isNotNull())
               .select("job_id", "run_id", "period_start_time", "period_end_time", "result_state").dropDuplicates()
               .groupBy("job_id", "run_id")
               .agg(F.max((state == "SUCCEEDED").cast("int")).alias("ok"), F.max(state.isin(*FAILED_RUN_STATES).cast("int")).alias("bad"),
                    F.sum(F.unix_seconds("period_end_time") - F.unix_seconds("period_start_time")).alias("seconds")))
    runs = per_run.groupBy("job_id").agg(
        F.count("run_id").alias("n_runs"), count_if(F.col("ok") == 1).alias("n_succeeded"),
        count_if(F.col("bad") == 1).alias("n_failed"), F.sum("seconds").alias("run_seconds"))

    billed = usage.filter((F.col("usage_date") >= params.start_date_lit) & F.col("usage_metadata.job_id").isNotNull()).select(
        F.col("usage_metadata.job_id").alias("job_id"), "sku_name", "cloud", "usage_unit", "usage_end_time",
        (F.upper(F.coalesce("usage_unit", F.lit("DBU"))) == "DBU").alias("is_dbu"), "usage_quantity")
    spend = priced_usage(billed, prices, ["job_id", "is_dbu"]).groupBy("job_id").agg(
        F.sum(F.when(F.col("is_dbu"), F.col("usage_quantity"))).cast("decimal(38,6)").alias("dbus"),
        F.sum(F.when(F.col("is_dbu"), F.col("list_cost"))).cast("decimal(38,12)").alias("list_cost"))

    written = (lineage.filter((F.col("event_date") >= params.start_date_lit) & (F.col("entity_type") == "JOB")
                              & F.col("target_table_full_name").isNotNull())
               .select("entity_id", "target_table_full_name").distinct()
               .groupBy("entity_id").agg(F.count("*").alias("n_tables_written")))
    jobs = named.join(runs, "job_id", "full").join(spend, "job_id", "full")
    counts = ["n_runs", "n_succeeded", "n_failed", "run_seconds"]
    return (jobs.join(written, F.col("job_id").cast("string") == F.col("entity_id"), "left")
            .select("job_id", "job_name", "is_deleted", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts],
                    F.coalesce("dbus", F.lit(0).cast("decimal(38,6)")).alias("dbus"), "list_cost",
                    F.coalesce("n_tables_written", F.lit(0).cast("bigint")).alias("n_tables_written")))
