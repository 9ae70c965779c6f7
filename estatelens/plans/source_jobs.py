"""Evidence jobs over usage, run, audit, lineage, job and catalog sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import catalog, state, usage
from estatelens.params import CollectionParams
from estatelens.plans.context import JobContext

# Scope of the scope-restriction query: one database and one database.schema pair.
DEFAULT_SCOPE = ("analytics00", "Raw00.Landing")


def billing_usage_daily(spark: SparkSession, root: str,
                        params: CollectionParams | None = None) -> DataFrame:
    """Daily platform usage and list cost, priced by the list price in force."""
    ctx = JobContext.open(spark, root, params)
    return usage.billing_usage_daily(ctx.table("billing_usage"), ctx.table("list_prices"), ctx.params)


def warehouse_metering_window(spark: SparkSession, root: str,
                              params: CollectionParams | None = None) -> DataFrame:
    """Hourly credits per warehouse inside the lookback window."""
    ctx = JobContext.open(spark, root, params)
    return usage.warehouse_metering_window(ctx.table("warehouse_metering"), ctx.params)


def copy_history_daily(spark: SparkSession, root: str,
                       params: CollectionParams | None = None) -> DataFrame:
    """Daily file loads per target table, method and outcome."""
    ctx = JobContext.open(spark, root, params)
    return usage.copy_history_daily(ctx.table("copy_history"), ctx.params)


def job_run_rollup(spark: SparkSession, root: str,
                   params: CollectionParams | None = None) -> DataFrame:
    """Daily job runs per job, trigger and run type."""
    ctx = JobContext.open(spark, root, params)
    return usage.job_run_rollup(ctx.table("job_run_timeline"), ctx.params)


def service_usage(spark: SparkSession, root: str,
                  params: CollectionParams | None = None) -> DataFrame:
    """Daily audit events per service and action with distinct users."""
    ctx = JobContext.open(spark, root, params)
    return usage.service_usage(ctx.table("audit_log"), ctx.params)


def table_lineage_rollup(spark: SparkSession, root: str,
                         params: CollectionParams | None = None) -> DataFrame:
    """Lineage edges with events, active days, first and last day."""
    ctx = JobContext.open(spark, root, params)
    return usage.table_lineage_rollup(ctx.table("table_lineage"), ctx.params)


def latest_jobs(spark: SparkSession, root: str,
                params: CollectionParams | None = None) -> DataFrame:
    """Current state of every job, deleted jobs kept with their delete time."""
    ctx = JobContext.open(spark, root, params)
    return state.latest_jobs(ctx.table("job_changes"))


def job_tasks(spark: SparkSession, root: str,
              params: CollectionParams | None = None) -> DataFrame:
    """One row per task of every live job document, reduced to kinds."""
    ctx = JobContext.open(spark, root, params)
    return state.job_tasks(state.live_job_documents(ctx.table("job_changes")))


def catalog_snapshot(spark: SparkSession, root: str,
                     params: CollectionParams | None = None) -> DataFrame:
    """Live catalog tables with their declared columns."""
    ctx = JobContext.open(spark, root, params)
    return catalog.catalog_snapshot(ctx.table("catalog_tables"))


def scope_filter(spark: SparkSession, root: str, params: CollectionParams | None = None,
                 scope: tuple[str, ...] = DEFAULT_SCOPE) -> DataFrame:
    """Catalog rows restricted to a scope of databases and database.schema pairs."""
    ctx = JobContext.open(spark, root, params)
    s = catalog.Scope.parse(scope, case="upper")
    rows = ctx.table("catalog_tables").select("table_id", "table_catalog", "table_schema",
                                              "table_name")
    return catalog.scope_filter(rows, s, "table_catalog", "table_schema")


def capped_inventory(spark: SparkSession, root: str,
                     params: CollectionParams | None = None) -> DataFrame:
    """Live catalog listing capped at 10,000 rows, with a truncation flag."""
    ctx = JobContext.open(spark, root, params)
    return catalog.capped_inventory(ctx.table("catalog_tables"))


def detail_targets(spark: SparkSession, root: str,
                   params: CollectionParams | None = None) -> DataFrame:
    """Tables chosen for detail lookups, scope before a 2,000 cap."""
    ctx = JobContext.open(spark, root, params)
    return catalog.detail_targets(ctx.table("catalog_tables"))
