"""Coverage views of a collection run over a source root.

The collection manifest here includes evidence whose sources a deployment may
not expose (load history, login history, storage metrics, grants): their
runs come out 'unavailable', which is exactly what the coverage views exist
to show. Each call collects anew, so new data in the folder always shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import coverage
from estatelens.params import CollectionParams
from estatelens.plans import collection
from estatelens.plans.context import JobContext
from estatelens.plans.optional_evidence import EXTENDED_MANIFEST, VISIBILITY_BOUND
from estatelens.session import new_run_folder


def collection_runs(spark: SparkSession, root: str,
                    params: CollectionParams | None = None) -> DataFrame:
    """Coverage rows of a collection over the extended manifest."""
    p = JobContext.open(spark, root, params).params
    out = new_run_folder(spark, "collections")
    runs = collection.collect(spark, root, out, p, manifest=EXTENDED_MANIFEST).runs()
    editions = spark.createDataFrame([(e.name, e.min_edition) for e in EXTENDED_MANIFEST],
                                     "evidence string, min_edition string")
    return runs.join(F.broadcast(editions), "evidence", "left")


def attempts(spark: SparkSession, root: str, params: CollectionParams | None = None) -> DataFrame:
    """One attempt per (evidence, source strategy), in the order they are tried."""
    runs = collection_runs(spark, root, params)
    return collection.attempts_of(spark, runs, EXTENDED_MANIFEST)


def resolve_runs(spark: SparkSession, root: str,
                 params: CollectionParams | None = None) -> DataFrame:
    """Coverage rows resolved from ordered source attempts."""
    return coverage.resolve_runs(attempts(spark, root, params))


def gaps(spark: SparkSession, root: str, params: CollectionParams | None = None) -> DataFrame:
    """Evidence whose run is partial, unavailable, failed or interrupted."""
    return coverage.gaps(collection_runs(spark, root, params)).select(
        "evidence", "status", "error_detail", "retryable")


def coverage_listing(spark: SparkSession, root: str,
                     params: CollectionParams | None = None) -> DataFrame:
    """Runs ordered by status with role-visible and not-scoped marks."""
    bound = spark.createDataFrame(VISIBILITY_BOUND, "evidence string, source_label string")
    return coverage.coverage_listing(collection_runs(spark, root, params), bound)


def coverage_strip(spark: SparkSession, root: str,
                   params: CollectionParams | None = None) -> DataFrame:
    """Each run in exactly one coverage bucket."""
    return coverage.coverage_strip(collection_runs(spark, root, params))


def panel_extract_runs(spark: SparkSession, root: str,
                       params: CollectionParams | None = None) -> DataFrame:
    """Coverage runs for the dashboard, error text cut to 300 characters."""
    return coverage.panel_extract_runs(collection_runs(spark, root, params))
