"""Jobs that plan a migration: what to rebuild, what is in use, who uses it, how it can be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import attribution, coverage, dependencies, lakehouse, reports
from estatelens.params import CollectionParams
from estatelens.plans.context import JobContext


def rebuild_order(spark: SparkSession, root: str, params: CollectionParams | None = None) -> DataFrame:
    """Waves in which dependent objects can be rebuilt, circular ones apart."""
    return dependencies.rebuild_order(JobContext.open(spark, root, params).table("object_dependencies"))


def tables_in_use(spark: SparkSession, root: str, params: CollectionParams | None = None) -> DataFrame:
    """Lakehouse tables that are read, or that feed one that is."""
    ctx = JobContext.open(spark, root, params)
    return dependencies.tables_in_use(ctx.table("lakehouse_tables"), ctx.table("table_lineage"), ctx.params)


def warehouse_lineage(spark: SparkSession, root: str, params: CollectionParams | None = None) -> DataFrame:
    """Which warehouse tables feed which others, learnt from the statements."""
    ctx = JobContext.open(spark, root, params)
    return dependencies.warehouse_lineage(ctx.table("access_history"), ctx.params)


def credit_attribution(spark: SparkSession, root: str, params: CollectionParams | None = None) -> DataFrame:
    """Warehouse credits per user and day, idle hours apart."""
    ctx = JobContext.open(spark, root, params)
    statements = ctx.all_statements(["query_id", "warehouse_id", "user_name", "start_time", "end_time"])
    return attribution.credit_attribution(statements, ctx.table("warehouse_metering"), ctx.params)


def job_scorecard(spark: SparkSession, root: str, params: CollectionParams | None = None) -> DataFrame:
    """One line per scheduled job: runs, time, cost and tables written."""
    ctx = JobContext.open(spark, root, params)
    return reports.job_scorecard(*[ctx.table(t) for t in ("job_changes", "job_run_timeline", "billing_usage", "list_prices", "table_lineage")],
                                 ctx.params)


def resume_plan(spark: SparkSession, root: str, params: CollectionParams | None = None) -> DataFrame:
    """What each extractor of each collection achieved, and what a resumed run must redo."""
    ctx = JobContext.open(spark, root, params)
    return coverage.resume_plan(ctx.table("collection_extractors"), ctx.table("extract_attempts"))


def readable_in_place(spark: SparkSession, root: str, params: CollectionParams | None = None) -> DataFrame:
    """How each lakehouse table can be read where it lies."""
    return lakehouse.readable_in_place(JobContext.open(spark, root, params).table("lakehouse_tables"))


def lakehouse_table_signals(spark: SparkSession, root: str, params: CollectionParams | None = None) -> DataFrame:
    """Lakehouse table features in use, with sample names."""
    return lakehouse.lakehouse_table_signals(JobContext.open(spark, root, params).table("lakehouse_tables"))


def table_details(spark: SparkSession, root: str, params: CollectionParams | None = None) -> DataFrame:
    """Formats, features and properties of every lakehouse table that was looked up."""
    return lakehouse.table_details(lakehouse.detail_records(JobContext.open(spark, root, params).table("lakehouse_tables")))


def sizing_details(spark: SparkSession, root: str, params: CollectionParams | None = None) -> DataFrame:
    """Bytes and files of every lakehouse table."""
    tables = JobContext.open(spark, root, params).table("lakehouse_tables")
    return lakehouse.sizing_details(tables, lakehouse.table_details(lakehouse.detail_records(tables)))
