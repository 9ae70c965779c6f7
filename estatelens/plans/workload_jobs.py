"""Statement-history evidence jobs: one function of (spark, root) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import concurrency, workload
from estatelens.params import CollectionParams
from estatelens.plans.context import JobContext

ROLLUP_COLUMNS = [
    "query_type", "warehouse_name", "execution_status", "start_time", "total_elapsed_time",
    "bytes_scanned", "bytes_spilled_to_local_storage", "bytes_spilled_to_remote_storage",
    "queued_overload_time", "is_client_generated_statement",
]
COMPUTE_COLUMNS = [
    "compute_type", "warehouse_id", "query_type", "execution_status", "start_time",
    "from_result_cache", "total_elapsed_time", "bytes_scanned", "bytes_written",
    "rows_produced", "bytes_spilled_to_local_storage", "queued_overload_time",
    "queued_provisioning_time",
]
FINGERPRINT_COLUMNS = ["warehouse_name", "user_name", "start_time", "total_elapsed_time",
                       "bytes_scanned", "is_client_generated_statement"]


def query_workload_rollup(spark: SparkSession, root: str,
                          params: CollectionParams | None = None) -> DataFrame:
    """Daily workload per warehouse and statement type (counts, elapsed, bytes, spills, queueing)."""
    ctx = JobContext.open(spark, root, params)
    return workload.query_workload_rollup(ctx.statements(ROLLUP_COLUMNS), ctx.params)


def exact_workload_rollup(spark: SparkSession, root: str,
                          params: CollectionParams | None = None) -> DataFrame:
    """Daily workload per warehouse and statement type, with exact percentiles."""
    ctx = JobContext.open(spark, root, params)
    return workload.exact_workload_rollup(ctx.statements(ROLLUP_COLUMNS), ctx.params)


def query_workload_rollup_compute(spark: SparkSession, root: str,
                                  params: CollectionParams | None = None) -> DataFrame:
    """Daily workload per compute type, warehouse id and statement type."""
    ctx = JobContext.open(spark, root, params)
    return workload.query_workload_rollup_compute(ctx.statements(COMPUTE_COLUMNS), ctx.params)


def query_concurrency(spark: SparkSession, root: str,
                      params: CollectionParams | None = None) -> DataFrame:
    """Exact concurrent statements per warehouse-hour: peak, average, busy seconds."""
    ctx = JobContext.open(spark, root, params)
    cols = ["warehouse_name", "start_time", "end_time", "is_client_generated_statement"]
    return concurrency.query_concurrency(ctx.statements(cols), ctx.params)


def query_concurrency_peak(spark: SparkSession, root: str,
                           params: CollectionParams | None = None) -> DataFrame:
    """Hourly peak of running finished statements per warehouse id, and starts per hour."""
    ctx = JobContext.open(spark, root, params)
    cols = ["warehouse_id", "start_time", "end_time"]
    return concurrency.query_concurrency_peak(ctx.statements(cols), ctx.params)


def query_tag_fingerprints(spark: SparkSession, root: str,
                           params: CollectionParams | None = None) -> DataFrame:
    """Tools inferred from query tags per warehouse and day."""
    ctx = JobContext.open(spark, root, params)
    stm = ctx.statements(FINGERPRINT_COLUMNS + ["query_tag"])
    return workload.query_tag_fingerprints(stm, ctx.params)


def client_app_fingerprints(spark: SparkSession, root: str,
                            params: CollectionParams | None = None) -> DataFrame:
    """Client software per warehouse and day, via each statement's session."""
    ctx = JobContext.open(spark, root, params)
    stm = ctx.statements(FINGERPRINT_COLUMNS + ["session_id"])
    return workload.client_app_fingerprints(stm, ctx.table("user_sessions"), ctx.params)


def client_app_fingerprints_inline(spark: SparkSession, root: str,
                                   params: CollectionParams | None = None) -> DataFrame:
    """Client application, driver and compute type per day."""
    ctx = JobContext.open(spark, root, params)
    stm = ctx.statements(["client_application", "client_driver", "compute_type", "user_name",
                          "start_time", "total_elapsed_time", "bytes_scanned"])
    return workload.client_app_fingerprints_inline(stm, ctx.params)


def query_shapes(spark: SparkSession, root: str,
                 params: CollectionParams | None = None) -> DataFrame:
    """Heaviest statement shapes, the rest folded into remainder rows."""
    ctx = JobContext.open(spark, root, params)
    stm = ctx.statements(["query_parameterized_hash", "query_parameterized_hash_version",
                          "query_type", "warehouse_name", "start_time", "total_elapsed_time",
                          "bytes_scanned", "is_client_generated_statement"])
    return workload.query_shapes(stm, ctx.params)


def query_dialect_constructs(spark: SparkSession, root: str,
                             params: CollectionParams | None = None) -> DataFrame:
    """Daily statements using each warehouse-specific construct."""
    ctx = JobContext.open(spark, root, params)
    stm = ctx.flagged_statements(["start_time", "is_client_generated_statement"])
    return workload.query_dialect_constructs(stm, ctx.params)


def query_dialect_constructs_spark(spark: SparkSession, root: str,
                                   params: CollectionParams | None = None) -> DataFrame:
    """Daily statements using each lakehouse SQL construct."""
    ctx = JobContext.open(spark, root, params)
    stm = ctx.flagged_statements(["start_time", "query_type"])
    return workload.query_dialect_constructs_spark(stm, ctx.params)


def table_read_heat(spark: SparkSession, root: str,
                    params: CollectionParams | None = None) -> DataFrame:
    """Reads per accessed object and day from access history."""
    ctx = JobContext.open(spark, root, params)
    return workload.table_read_heat(ctx.table("access_history"), ctx.params)
