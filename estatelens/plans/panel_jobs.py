"""Dashboard panels and cross-fact reports, each from the sources under a root."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import catalog, concurrency, facts, panels, reports, usage, workload
from estatelens.params import CollectionParams
from estatelens.plans import fact_jobs as fj
from estatelens.plans import workload_jobs as wj
from estatelens.plans.context import JobContext
from estatelens.session import new_run_folder, stored

# The choice that the filtered dashboard opens with.
DASHBOARD_FILTERS = panels.Filters(warehouses=("XFORM_HEAVY_WH", "BI_WH_00"), start=dt.date(2026, 10, 10),
                                   end=dt.date(2026, 10, 20), database="RAW00")


def _ctx(spark, root, params) -> JobContext:
    return JobContext.open(spark, root, params)


def _workload_and_concurrency(ctx: JobContext) -> tuple[DataFrame, DataFrame]:
    """Rollup fact and concurrency fact from one deduplicated statement set.

    Both read the same projected statements, so the shuffle on query_id runs
    once and is reused.
    """
    stm = ctx.statements(wj.ROLLUP_COLUMNS)
    return (facts.workload_rollup_fact(workload.query_workload_rollup(stm, ctx.params)),
            facts.concurrency_profile(concurrency.query_concurrency(stm, ctx.params)))


def _spend(ctx: JobContext) -> DataFrame:
    return facts.spend_profile(usage.warehouse_metering_window(ctx.table("warehouse_metering"), ctx.params))


def warehouse_scorecard(spark: SparkSession, root: str,
                        params: CollectionParams | None = None) -> DataFrame:
    """One line per warehouse: workload, credits and peak concurrency."""
    ctx = _ctx(spark, root, params)
    work, conc = _workload_and_concurrency(ctx)
    return reports.warehouse_scorecard(work, _spend(ctx), conc)


def table_usage_profile(spark: SparkSession, root: str,
                        params: CollectionParams | None = None) -> DataFrame:
    """Per live user table: size, reads and loads in the window."""
    ctx = _ctx(spark, root, params)
    snap = catalog.catalog_snapshot(ctx.table("catalog_tables"))
    heat = workload.table_read_heat(ctx.table("access_history"), ctx.params)
    loads = usage.copy_history_daily(ctx.table("copy_history"), ctx.params)
    return reports.table_usage_profile(snap, heat, loads)


def panel_window(spark: SparkSession, root: str,
                 params: CollectionParams | None = None) -> DataFrame:
    """First and last active day shown on the dashboard."""
    return panels.panel_window(fj.spend_profile(spark, root, params),
                               fj.workload_rollup_fact(spark, root, params))


def panel_warehouses(spark: SparkSession, root: str,
                     params: CollectionParams | None = None) -> DataFrame:
    """Warehouse list with credits."""
    ctx = _ctx(spark, root, params)
    work, conc = _workload_and_concurrency(ctx)
    return panels.panel_warehouses(_spend(ctx), work, conc)


def panel_databases(spark: SparkSession, root: str,
                    params: CollectionParams | None = None) -> DataFrame:
    """Databases ranked by active storage bytes."""
    return panels.panel_databases(fj.sizing(spark, root, params))


def storage_by_database(spark: SparkSession, root: str,
                        params: CollectionParams | None = None) -> DataFrame:
    """Storage byte classes and table count per database."""
    return panels.storage_by_database(fj.sizing(spark, root, params))


def storage_by_schema(spark: SparkSession, root: str,
                      params: CollectionParams | None = None) -> DataFrame:
    """The 18 largest schemas by total storage bytes."""
    return panels.storage_by_schema(fj.sizing(spark, root, params))


def spend_daily(spark: SparkSession, root: str,
                params: CollectionParams | None = None) -> DataFrame:
    """Credits per day and warehouse."""
    return panels.spend_daily(fj.spend_profile(spark, root, params))


def spend_layers(spark: SparkSession, root: str,
                 params: CollectionParams | None = None) -> DataFrame:
    """DBUs and cost per layer and method with products and statuses."""
    return panels.spend_layers(fj.spend_by_layer(spark, root, params))


def spend_layers_panel(spark: SparkSession, root: str,
                       params: CollectionParams | None = None) -> DataFrame:
    """Billed and estimated DBUs per layer in chart order."""
    return panels.spend_layers_panel(spend_layers(spark, root, params))


def workload_points(spark: SparkSession, root: str,
                    params: CollectionParams | None = None) -> DataFrame:
    """Workload per warehouse, statement type and query class."""
    return panels.workload_points(fj.workload_rollup_fact(spark, root, params))


def workload_symlog(spark: SparkSession, root: str,
                    params: CollectionParams | None = None) -> DataFrame:
    """Signed-log plot coordinates of the workload points."""
    return panels.workload_symlog(workload_points(spark, root, params))


def concurrency_series(spark: SparkSession, root: str,
                       params: CollectionParams | None = None) -> DataFrame:
    """Concurrency chart series at hour (or, past 62 days, day) grain."""
    ctx = _ctx(spark, root, params)
    return panels.concurrency_series(fj.concurrency_profile(spark, root, params),
                                     ctx.params.history_days)


def queued_overload(spark: SparkSession, root: str,
                    params: CollectionParams | None = None) -> DataFrame:
    """Overload queueing per day and warehouse."""
    return panels.queued_overload(fj.workload_rollup_fact(spark, root, params))


def dialect_rate(spark: SparkSession, root: str,
                 params: CollectionParams | None = None) -> DataFrame:
    """Share of scanned statements using each construct."""
    return panels.dialect_rate(fj.dialect_constructs(spark, root, params))


def ingestion_by_database(spark: SparkSession, root: str,
                          params: CollectionParams | None = None) -> DataFrame:
    """Loaded bytes, files, rows and tables per database and method."""
    return panels.ingestion_by_database(fj.ingestion_inventory(spark, root, params))


def ingestion_panel(spark: SparkSession, root: str,
                    params: CollectionParams | None = None) -> DataFrame:
    """Ingestion chart rows per database and method."""
    return panels.ingestion_panel(ingestion_by_database(spark, root, params))


def top_tools(spark: SparkSession, root: str,
              params: CollectionParams | None = None) -> DataFrame:
    """The 14 tools with the most events."""
    return panels.top_tools(fj.tool_fingerprints(spark, root, params))


def pivot_long(spark: SparkSession, root: str,
               params: CollectionParams | None = None) -> DataFrame:
    """Daily credits pivoted wide: one row per day, one column per warehouse."""
    daily = spend_daily(spark, root, params).filter(F.col("warehouse_name").isNotNull())
    return panels.pivot_long(daily, "day", "warehouse_name", "credits")


def panel_collection(spark: SparkSession, root: str,
                     params: CollectionParams | None = None) -> DataFrame:
    """Dashboard header, from the latest recorded collection: version, profile, window, source kind and start."""
    ctx = _ctx(spark, root, params)
    p = ctx.params
    return (ctx.table_or_empty("collection_extractors").groupBy("collection_id")
            .agg(F.max("started_at").alias("started_at"), F.max("tool_version").alias("tool_version"), F.max("profile").alias("profile"))
            .orderBy(F.col("started_at").desc_nulls_last(), "collection_id").limit(1)
            .select("tool_version", "profile", F.lit(p.history_days).cast("int").alias("history_days"),
                    F.lit("warehouse+lakehouse").alias("source_kind"), "started_at",
                    p.start_lit.alias("window_start"), p.end_lit.alias("window_end")))


def dashboard_filtered(spark: SparkSession, root: str, params: CollectionParams | None = None,
                       filters: panels.Filters = DASHBOARD_FILTERS) -> DataFrame:
    """All main panels under one choice of warehouses, dates and database."""
    ctx = _ctx(spark, root, params)
    columns = list(dict.fromkeys([*wj.ROLLUP_COLUMNS, *wj.COMPUTE_COLUMNS]))
    statements = stored(ctx.statements(columns), f"{new_run_folder(spark, 'dashboard')}/statements")  # three facts read them
    billing = usage.billing_usage_daily(ctx.table("billing_usage"), ctx.table("list_prices"), ctx.params)
    return panels.dashboard(
        _spend(ctx), facts.workload_rollup_fact(workload.query_workload_rollup(statements, ctx.params)),
        facts.concurrency_profile(concurrency.query_concurrency(statements, ctx.params)),
        facts.spend_by_layer(billing, workload.query_workload_rollup_compute(statements, ctx.params)),
        fj.sizing(spark, root, ctx.params), fj.ingestion_inventory(spark, root, ctx.params), ctx.params.history_days, filters)
