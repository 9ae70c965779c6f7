"""Whole jobs over a source root: collect, assess, land.

Outputs go to a fresh folder under the session's checkpoint root (the shared
folder named by ``spark.checkpoint.dir``); each function returns the job's
summary DataFrame read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import catalog
from estatelens.params import CollectionParams
from estatelens.plans import collection, landing, report
from estatelens.plans.context import JobContext
from estatelens.session import new_run_folder

# Databases and database.schema pairs that the scoped collection may name.
PRIVATE_SCOPE = ("raw00", "Analytics00.core", "lab00", "analytics_00.Core")


def collect_evidence(spark: SparkSession, root: str,
                     params: CollectionParams | None = None) -> DataFrame:
    """Collect every evidence table under one collection id; one coverage row each."""
    out = new_run_folder(spark, "collections")
    coll = collection.collect(spark, root, out, params)
    return coll.runs().select(*collection.RUN_COLUMNS)


def scoped_collection(spark: SparkSession, root: str, params: CollectionParams | None = None,
                      scope: tuple[str, ...] = PRIVATE_SCOPE) -> DataFrame:
    """Collect with a scope as privacy boundary: no table name outside it is stored.

    One row per evidence: whether the scope restricts it, and its rows.
    """
    coll = collection.collect(spark, root, new_run_folder(spark, "collections"), params, scope=catalog.Scope.parse(scope))
    return coll.runs().select("evidence", F.col("scope").isNotNull().alias("scoped"), "rows_written")


def build_report(spark: SparkSession, root: str,
                 params: CollectionParams | None = None) -> DataFrame:
    """Collect, then build every report fact and stamp the report version last."""
    out = new_run_folder(spark, "collections")
    coll = collection.collect(spark, root, out, params)
    return report.build_report(spark, root, coll, params)


def land_query_history(spark: SparkSession, root: str,
                       params: CollectionParams | None = None) -> DataFrame:
    """Land statement history: quarantine bad rows, upsert by query_id."""
    ctx = JobContext.open(spark, root, params)
    out = new_run_folder(spark, "landing")
    landed = landing.land_statements(spark, ctx.table("query_history"), f"{out}/query_history",
                                     f"{out}/quarantine/query_history", f"{out}/staging")
    return landed.select(*landing.LANDED_STATEMENT_COLUMNS)


def land_billing_usage(spark: SparkSession, root: str,
                       params: CollectionParams | None = None) -> DataFrame:
    """Land usage records idempotently and return net daily usage."""
    ctx = JobContext.open(spark, root, params)
    out = new_run_folder(spark, "landing")
    landed = landing.land_usage(spark, ctx.table("billing_usage"), f"{out}/billing_usage",
                                f"{out}/staging")
    return landing.net_daily_usage(landed)

