"""Report facts computed straight from the sources (all evidence complete)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import concurrency, facts, usage, workload
from estatelens.params import CollectionParams
from estatelens.plans import workload_jobs as wj
from estatelens.plans.context import JobContext


def _ctx(spark, root, params) -> JobContext:
    return JobContext.open(spark, root, params)


def sizing(spark: SparkSession, root: str, params: CollectionParams | None = None) -> DataFrame:
    """Per-table sizing with storage byte classes unknown."""
    return facts.sizing(_ctx(spark, root, params).table("catalog_tables"))


def spend_profile(spark: SparkSession, root: str,
                  params: CollectionParams | None = None) -> DataFrame:
    """Daily warehouse credits with metering coverage."""
    ctx = _ctx(spark, root, params)
    return facts.spend_profile(usage.warehouse_metering_window(ctx.table("warehouse_metering"),
                                                               ctx.params))


def _billing_daily(ctx: JobContext) -> DataFrame:
    return usage.billing_usage_daily(ctx.table("billing_usage"), ctx.table("list_prices"), ctx.params)


def spend_profile_billing(spark: SparkSession, root: str,
                          params: CollectionParams | None = None) -> DataFrame:
    """Daily DBUs and list cost per warehouse or product name."""
    ctx = _ctx(spark, root, params)
    return facts.spend_profile_billing(_billing_daily(ctx), ctx.table("warehouse_metering"))


def _rollup_compute(ctx: JobContext) -> DataFrame:
    return workload.query_workload_rollup_compute(ctx.statements(wj.COMPUTE_COLUMNS), ctx.params)


def spend_by_layer(spark: SparkSession, root: str,
                   params: CollectionParams | None = None) -> DataFrame:
    """Daily DBUs and cost per platform layer, SQL split by write share."""
    ctx = _ctx(spark, root, params)
    return facts.spend_by_layer(_billing_daily(ctx), _rollup_compute(ctx))


def ingestion_inventory(spark: SparkSession, root: str,
                        params: CollectionParams | None = None) -> DataFrame:
    """Per target table and load method: loads, files, rows, bytes."""
    ctx = _ctx(spark, root, params)
    daily = usage.copy_history_daily(ctx.table("copy_history"), ctx.params)
    return facts.ingestion_inventory(daily, ctx.params)


def ingestion_from_lineage(spark: SparkSession, root: str,
                           params: CollectionParams | None = None) -> DataFrame:
    """Tables written according to lineage, with active days and events."""
    ctx = _ctx(spark, root, params)
    return facts.ingestion_from_lineage(
        usage.table_lineage_rollup(ctx.table("table_lineage"), ctx.params))


def concurrency_profile(spark: SparkSession, root: str,
                        params: CollectionParams | None = None) -> DataFrame:
    """Exact warehouse-hour concurrency with coverage."""
    return facts.concurrency_profile(wj.query_concurrency(spark, root, params))


def concurrency_profile_named(spark: SparkSession, root: str,
                              params: CollectionParams | None = None) -> DataFrame:
    """Hourly peak concurrency per warehouse id with its name."""
    ctx = _ctx(spark, root, params)
    peaks = concurrency.query_concurrency_peak(
        ctx.statements(["warehouse_id", "start_time", "end_time"]), ctx.params)
    return facts.concurrency_profile_named(peaks, ctx.table("warehouse_metering"))


def tool_fingerprints(spark: SparkSession, root: str,
                      params: CollectionParams | None = None) -> DataFrame:
    """Tools from client software and query tags."""
    ctx = _ctx(spark, root, params)
    stm = ctx.statements(wj.FINGERPRINT_COLUMNS + ["session_id", "query_tag"])
    apps = workload.client_app_fingerprints(stm, ctx.table("user_sessions"), ctx.params)
    tags = workload.query_tag_fingerprints(stm, ctx.params)
    return facts.tool_fingerprints(apps, tags, ctx.params)


def tool_fingerprints_inline(spark: SparkSession, root: str,
                             params: CollectionParams | None = None) -> DataFrame:
    """Tools from the statements' own client columns."""
    return facts.tool_fingerprints_inline(wj.client_app_fingerprints_inline(spark, root, params))


def dialect_constructs(spark: SparkSession, root: str,
                       params: CollectionParams | None = None) -> DataFrame:
    """Eight warehouse construct counters over the window, long form."""
    return facts.dialect_constructs(wj.query_dialect_constructs(spark, root, params))


def dialect_constructs_spark(spark: SparkSession, root: str,
                             params: CollectionParams | None = None) -> DataFrame:
    """Thirteen lakehouse construct counters over the window, long form."""
    return facts.dialect_constructs_spark(wj.query_dialect_constructs_spark(spark, root, params))


def workload_rollup_fact(spark: SparkSession, root: str,
                         params: CollectionParams | None = None) -> DataFrame:
    """Daily workload rollup as a report fact."""
    return facts.workload_rollup_fact(wj.query_workload_rollup(spark, root, params))


def workload_rollup_compute_fact(spark: SparkSession, root: str,
                                 params: CollectionParams | None = None) -> DataFrame:
    """Compute-keyed rollup in the shared workload shape."""
    ctx = _ctx(spark, root, params)
    return facts.workload_rollup_compute_fact(_rollup_compute(ctx), ctx.table("warehouse_metering"))


def query_shapes_fact(spark: SparkSession, root: str,
                      params: CollectionParams | None = None) -> DataFrame:
    """Statement-shape ranking as a report fact."""
    return facts.query_shapes_fact(wj.query_shapes(spark, root, params))


def workload_profile(spark: SparkSession, root: str,
                     params: CollectionParams | None = None) -> DataFrame:
    """Warehouse-hour concurrency next to hourly metered credits."""
    ctx = _ctx(spark, root, params)
    conc = wj.query_concurrency(spark, root, params)
    metering = usage.warehouse_metering_window(ctx.table("warehouse_metering"), ctx.params)
    return facts.workload_profile(conc, metering)
