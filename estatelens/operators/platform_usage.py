"""Aggregates over platform histories a deployment may or may not expose.

Same rules as the other evidence operators: a lookback window against a
fixed anchor, partial aggregation before every shuffle, labels and counts
instead of free text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.columns import count_if, utc_date
from estatelens.params import CollectionParams

# Storage histories always look back a full year, whatever the collection window.
STORAGE_HISTORY_DAYS = 365
# Feature histories that the platform keeps for 90 days.
FEATURE_HISTORY_DAYS = 90


def _since(params: CollectionParams, days: int | None):
    if days is None:
        return params.start_lit
    import datetime as dt
    return params.ts(params.anchor - dt.timedelta(days=days))


def metering_daily(daily: DataFrame, params: CollectionParams) -> DataFrame:
    """Daily credits by service type within the window."""
    return (daily.filter(F.col("usage_date") >= params.start_date_lit)
            .groupBy("usage_date", "service_type")
            .agg(F.sum("credits_used_compute").alias("credits_used_compute"),
                 F.sum("credits_used_cloud_services").alias("credits_used_cloud_services"),
                 F.sum("credits_used").alias("credits_used"),
                 F.sum("credits_adjustment_cloud_services").alias("credits_adjustment_cloud_services"),
                 F.sum("credits_billed").alias("credits_billed")))


def warehouse_load_hourly(load: DataFrame, params: CollectionParams) -> DataFrame:
    """Sub-hour load intervals averaged to hours per warehouse."""
    return (load.filter(F.col("start_time") >= params.start_lit)
            .groupBy(F.date_trunc("hour", "start_time").alias("hour_start"), "warehouse_name")
            .agg(F.avg("avg_running").alias("avg_running"),
                 F.avg("avg_queued_load").alias("avg_queued_load"),
                 F.avg("avg_queued_provisioning").alias("avg_queued_provisioning"),
                 F.avg("avg_blocked").alias("avg_blocked"),
                 F.max("avg_running").alias("peak_avg_running"),
                 F.count(F.lit(1)).alias("n_intervals")))


def pipe_usage_daily(pipe_usage: DataFrame, pipes: DataFrame, params: CollectionParams) -> DataFrame:
    """Daily continuous-ingest credits, bytes and files; known pipes are 'snowpipe'."""
    known = pipes.select("pipe_id").distinct().withColumn("_known", F.lit(True))
    u = (pipe_usage.filter((F.col("start_time") >= params.start_lit) & F.col("pipe_name").isNotNull())
         .join(known, "pipe_id", "left"))
    return (u.groupBy("pipe_id",
                      F.split_part("pipe_name", F.lit("."), F.lit(1)).alias("pipe_database"),
                      F.split_part("pipe_name", F.lit("."), F.lit(2)).alias("pipe_schema"),
                      "pipe_name",
                      F.when(F.col("_known"), "snowpipe").otherwise("unclassified").alias("source_kind"),
                      utc_date("start_time").alias("usage_date"))
            .agg(F.sum("credits_used").alias("credits_used"),
                 F.sum("bytes_inserted").alias("bytes_inserted"),
                 F.sum("files_inserted").alias("files_inserted"),
                 F.count(F.lit(1)).alias("n_intervals")))


def task_history_daily(tasks: DataFrame, params: CollectionParams) -> DataFrame:
    """Daily scheduled-task runs, successes and failures per task."""
    return (tasks.filter(F.col("scheduled_time") >= params.start_lit)
            .groupBy(F.col("database_name").alias("task_database"),
                     F.col("schema_name").alias("task_schema"), F.col("name").alias("task_name"),
                     utc_date("scheduled_time").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 count_if(F.col("state") == "SUCCEEDED").alias("n_succeeded"),
                 count_if(F.col("state") == "FAILED").alias("n_failed"),
                 F.min("scheduled_time").alias("first_scheduled_time"),
                 F.max("scheduled_time").alias("last_scheduled_time")))


def login_history(logins: DataFrame, params: CollectionParams) -> DataFrame:
    """Logins and successes per user, client type and client version (no addresses)."""
    return (logins.filter(F.col("event_timestamp") >= params.start_lit)
            .groupBy("user_name", F.col("reported_client_type").alias("client_type"),
                     F.col("reported_client_version").alias("client_version"))
            .agg(F.count(F.lit(1)).alias("n_logins"),
                 F.when(F.count("is_success") > 0, count_if(F.col("is_success") == "YES")).alias("n_successful"),
                 F.min("event_timestamp").alias("first_seen"),
                 F.max("event_timestamp").alias("last_seen")))


def dynamic_refresh_daily(refreshes: DataFrame, params: CollectionParams) -> DataFrame:
    """Daily refreshes of derived tables with success and failure counts."""
    return (refreshes.filter(F.col("refresh_start_time") >= params.start_lit)
            .groupBy(F.col("database_name").alias("table_database"),
                     F.col("schema_name").alias("table_schema"), F.col("name").alias("table_name"),
                     utc_date("refresh_start_time").alias("refresh_date"))
            .agg(F.count(F.lit(1)).alias("n_refreshes"),
                 count_if(F.col("state") == "SUCCEEDED").alias("n_succeeded"),
                 count_if(F.col("state").isin("FAILED", "UPSTREAM_FAILED")).alias("n_failed"),
                 F.min("refresh_start_time").alias("first_refresh"),
                 F.max("refresh_start_time").alias("last_refresh")))


def ai_function_usage(usage: DataFrame, params: CollectionParams) -> DataFrame:
    """Queries and credits per AI function and model (90-day history)."""
    return (usage.filter(F.col("start_time") >= _since(params, FEATURE_HISTORY_DAYS))
            .groupBy("function_name", "model_name")
            .agg(F.count(F.lit(1)).alias("n_queries"), F.sum("credits").alias("total_credits"),
                 F.min("start_time").alias("first_seen"), F.max("start_time").alias("last_seen")))


def search_optimization_usage(history: DataFrame, params: CollectionParams) -> DataFrame:
    """Search-index maintenance operations and credits per table (90-day history)."""
    return (history.filter(F.col("start_time") >= _since(params, FEATURE_HISTORY_DAYS))
            .groupBy("database_name", "schema_name", "table_name")
            .agg(F.count(F.lit(1)).alias("n_operations"), F.sum("credits_used").alias("total_credits"),
                 F.min("start_time").alias("first_seen"), F.max("start_time").alias("last_seen")))


def streaming_client_usage(history: DataFrame, params: CollectionParams) -> DataFrame:
    """Streaming-ingest events and bytes per client (90-day history)."""
    return (history.filter(F.col("event_timestamp") >= _since(params, FEATURE_HISTORY_DAYS))
            .groupBy("client_name")
            .agg(F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("n_events"), F.sum("blob_size_bytes").alias("total_blob_bytes")))


def storage_history(stage: DataFrame, database: DataFrame,
                    params: CollectionParams) -> dict[str, DataFrame]:
    """Daily stage and database storage bytes over the last 365 days."""
    since = F.lit((params.anchor.date()).isoformat()).cast("date") - F.expr(
        f"INTERVAL {STORAGE_HISTORY_DAYS} DAYS")
    return {
        "stage_storage_usage_history": stage.filter(F.col("usage_date") >= since)
            .select("usage_date", "average_stage_bytes"),
        "database_storage_usage_history": database.filter(F.col("usage_date") >= since)
            .select("usage_date", "database_name", "average_database_bytes",
                    "average_failsafe_bytes", "average_hybrid_table_storage_bytes"),
    }


def flow_update_rollup(updates: DataFrame, params: CollectionParams) -> DataFrame:
    """Daily managed-flow updates per flow: distinct updates, outcomes, seconds.

    Same shape and plan as the job run rollup: repeated slices collapse in
    each task before any shuffle, then one row per update, then the counts.
    """
    s = (updates.filter(F.col("period_start_time") >= params.start_lit)
         .dropDuplicates(["update_id", "period_start_time"]))
    per = (s.groupBy("pipeline_id", utc_date("period_start_time").alias("usage_date"),
                     "trigger_type", "update_type", "update_id")
           .agg(F.max((F.col("result_state") == "COMPLETED").cast("int")).alias("ok"),
                F.max((F.col("result_state") == "FAILED").cast("int")).alias("bad"),
                F.sum(F.unix_seconds("period_end_time") - F.unix_seconds("period_start_time")).alias("secs")))
    return (per.groupBy("pipeline_id", "usage_date", "trigger_type", "update_type")
            .agg(F.count(F.lit(1)).alias("n_updates"), count_if(F.col("ok") == 1).alias("n_succeeded"),
                 count_if(F.col("bad") == 1).alias("n_failed"), F.sum("secs").alias("sum_update_seconds")))


def maintenance_rollup(ops: DataFrame, params: CollectionParams) -> DataFrame:
    """Automatic table-maintenance operations per operation, status and day."""
    full = F.concat_ws(".", "catalog_name", "schema_name", "table_name")
    return (ops.filter(F.col("start_time") >= params.start_lit)
            .groupBy("operation_type", "operation_status", utc_date("start_time").alias("usage_date"))
            .agg(F.count(F.lit(1)).alias("n_operations"), F.countDistinct(full).alias("n_tables"),
                 F.sum("usage_quantity").cast("double").alias("usage_quantity")))


def grants_by_role(grants: DataFrame) -> DataFrame:
    """Live grants per role and object kind: grants, privileges, objects, databases."""
    return (grants.filter(F.col("deleted_on").isNull())
            .groupBy(F.col("grantee_name").alias("role_name"), "granted_on")
            .agg(F.count(F.lit(1)).alias("n_grants"), F.countDistinct("privilege").alias("n_privileges"),
                 F.countDistinct("name").alias("n_objects"),
                 F.countDistinct("table_catalog").alias("n_databases"),
                 F.max("created_on").alias("last_grant_created")))


def grants_by_securable(privileges: Mapping[str, DataFrame]) -> DataFrame:
    """Grants per securable kind and privilege with distinct grantees.

    ``privileges``: kind -> privilege table; all are stacked (UNION ALL,
    tagged with their kind) and grouped once.
    """
    stacked = None
    for kind, df in privileges.items():
        part = df.select(F.lit(kind).alias("securable_kind"), "privilege_type", "grantee")
        stacked = part if stacked is None else stacked.unionByName(part)
    return (stacked.groupBy("securable_kind", "privilege_type")
            .agg(F.count(F.lit(1)).alias("n_grants"), F.countDistinct("grantee").alias("n_grantees")))
