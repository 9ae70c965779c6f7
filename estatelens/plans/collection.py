"""The collection job: sources in, evidence tables and coverage rows out.

Layout under the output root::

    raw/<evidence>/collection_id=<id>/...       evidence rows of one collection
    meta/extract_runs/collection_id=<id>/evidence=<name>/   one coverage row
    meta/collections/collection_id=<id>/        identity, window, start/finish
    staging/<id>/<run>/                         statements deduplicated once, and evidence read
                                                by database (removed when the run finishes)

Statement evidence (ten tables) all read one deduplicated, projected copy of
the statement history written once per collection: the shuffle on query_id
happens once, and statement text is reduced to construct flags before it.
Every evidence write replaces only its own collection partition, so a rerun
or a resume never doubles rows. A source that cannot be read gives an
``unavailable`` coverage row, never an empty table read as zero. A source that is
delivered by database gives ``partial`` evidence when some databases cannot be read.
"""

from __future__ import annotations

import concurrent.futures
import dataclasses
import datetime as dt
import functools
import operator
import traceback
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, LongType, StringType, StructField, StructType, TimestampType,
)

from estatelens.functions.columns import conform
from estatelens.functions.dedupe import final_statements, final_statements_within
from estatelens.operators import catalog, concurrency, state, usage, workload
from estatelens.operators.workload import with_construct_flags
from estatelens.params import CollectionParams
from estatelens.plans.context import STATEMENT_COLUMNS, JobContext
from estatelens.session import remove_own_folder, stored
from estatelens.sources import SourceUnavailable

RUN_SCHEMA = StructType([
    StructField("collection_id", StringType()), StructField("evidence", StringType()),
    StructField("status", StringType()), StructField("rows_written", LongType()),
    StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
    StructField("source_used", StringType()), StructField("visibility_bound", BooleanType()),
    StructField("error_detail", StringType()), StructField("retryable", BooleanType()),
    StructField("finished_at", TimestampType()), StructField("scope", StringType()),
])
# Both ends of a lineage event: its full name, catalog and schema columns.
LINEAGE_ENDS = [tuple(f"{end}_table_{part}" for part in ("full_name", "catalog", "schema")) for end in ("source", "target")]
RUN_COLUMNS = ["collection_id", "evidence", "status", "rows_written", "window_start", "window_end"]


@dataclasses.dataclass(frozen=True)
class Evidence:
    """One evidence table: the sources it reads, its window and how to build it."""

    name: str
    sources: tuple[str, ...]
    build: Callable[["Builder"], DataFrame]
    window: str | None = "history"  # None: a snapshot, not windowed
    window_end: str = "anchor"  # or "watermark"
    min_edition: str | None = None  # edition below which the source stays empty
    min_profile: str = "standard"
    scope_cols: tuple[str, ...] = ()  # (database column[, schema column]) of the output
    scope_events: bool = False  # its source events are restricted before they are aggregated
    by_database: bool = False  # no row draws on two databases, so its source may come one database at a time

    @property
    def scoped(self) -> bool:
        return bool(self.scope_cols) or self.scope_events


class Builder:
    """Shared inputs of one collection (the deduplicated statements are made once)."""

    scope = catalog.Scope()

    def __init__(self, ctx: JobContext, staging: str, landed_statements: str | None = None,
                 scope: catalog.Scope | None = None):
        self.ctx = ctx
        self.scope = scope or catalog.Scope()
        self.params = ctx.params
        self.staging = staging
        self.landed_statements = landed_statements
        self._statements: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return self.ctx.table(name)

    @property
    def lineage(self) -> DataFrame:
        """Lineage events whose named ends are all in scope."""
        return catalog.scope_filter_edges(self.table("table_lineage"), self.scope.lower(), LINEAGE_ENDS)

    @property
    def statements(self) -> DataFrame:
        """Final statements of the window with construct flags, written once and read back.

        From a landed statement table (already final states, flags kept) only
        the window's date partitions are read: partition pruning instead of a
        scan and shuffle of the whole history.
        """
        if self._statements is None and self.landed_statements:
            lo = self.params.start_date_lit
            hi = F.lit(self.params.anchor.date().isoformat()).cast("date")
            self._statements = (self.ctx.spark.read.parquet(self.landed_statements)
                                .filter((F.col("start_date") >= lo) & (F.col("start_date") <= hi)
                                        & F.col("query_id").isNotNull())
                                .drop("start_date"))
        if self._statements is None:
            path = f"{self.staging}/final_statements"
            qh = self.ctx.table("query_history").select(*STATEMENT_COLUMNS, "query_text")
            (final_statements_within(with_construct_flags(qh), self.params.in_window(F.col("start_time")))
             .write.mode("overwrite").parquet(path))
            self._statements = self.ctx.spark.read.parquet(path)
        return self._statements


class PartBuilder(Builder):
    """Inputs of an evidence that reads one database of its source."""

    def __init__(self, whole: Builder, source: str, database: str):
        super().__init__(whole.ctx, whole.staging, whole.landed_statements, whole.scope)
        self.source, self.database = source, database

    def table(self, name: str) -> DataFrame:
        return self.ctx.source.part(name, self.database) if name == self.source else self.ctx.table(name)


def _reason(exc: Exception) -> str:
    return "".join(traceback.format_exception_only(type(exc), exc)).strip()


def build_by_database(e: Evidence, builder: Builder, databases: Sequence[str], parallel: int) -> tuple[DataFrame, str, str | None]:
    """The evidence of every database that can be read, its status, and why others could not.

    Each database is built and written on its own, so one that fails while it is read
    costs only its own rows. Databases outside the scope are not read at all.
    """
    def attempt(i: int, database: str) -> DataFrame | Exception:
        try:
            return stored(e.build(PartBuilder(builder, e.sources[0], database)), f"{builder.staging}/{e.name}/{i}")
        except Exception as exc:  # one database must not sink the others
            return exc

    with concurrent.futures.ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        parts = dict(zip(databases, pool.map(attempt, range(len(databases)), databases)))
    rows, failed, status = catalog.walk_union(parts, e.scope_cols[0])
    why = "; ".join(f"{d}: {_reason(parts[d]).splitlines()[0]}" for d in failed)
    if rows is None:
        raise RuntimeError(f"no database could be read: {why}")
    return rows, status, f"not read: {why}" if failed else None


class EmptyBuilder(Builder):
    """Inputs with the declared source schemas and no rows.

    Building an evidence from it gives that evidence's exact schema with zero
    rows: how a fact stays fixed-shape when its evidence is absent.
    """

    def __init__(self, spark: SparkSession, params: CollectionParams):
        self.spark = spark
        self.params = params
        self._statements = None

    def table(self, name: str) -> DataFrame:
        from estatelens.sources import SOURCE_SCHEMAS
        return self.spark.createDataFrame([], SOURCE_SCHEMAS[name])

    @property
    def statements(self) -> DataFrame:
        qh = self.table("query_history").select(*STATEMENT_COLUMNS, "query_text")
        return final_statements(with_construct_flags(qh))


def empty_evidence(spark: SparkSession, name: str, params: CollectionParams) -> DataFrame:
    from estatelens.plans.optional_evidence import EXTENDED_MANIFEST
    spec = {e.name: e for e in EXTENDED_MANIFEST}[name]
    return spec.build(EmptyBuilder(spark, params))


def _stm(b: Builder) -> DataFrame:
    return b.statements


MANIFEST: list[Evidence] = [
    Evidence("query_workload_rollup", ("query_history",),
             lambda b: workload.query_workload_rollup(_stm(b), b.params)),
    Evidence("query_workload_rollup_compute", ("query_history",),
             lambda b: workload.query_workload_rollup_compute(_stm(b), b.params)),
    Evidence("query_concurrency", ("query_history",),
             lambda b: concurrency.query_concurrency(_stm(b), b.params), window_end="watermark"),
    Evidence("query_concurrency_peak", ("query_history",),
             lambda b: concurrency.query_concurrency_peak(_stm(b), b.params)),
    Evidence("query_tag_fingerprints", ("query_history",),
             lambda b: workload.query_tag_fingerprints(_stm(b), b.params)),
    Evidence("client_app_fingerprints", ("query_history", "user_sessions"),
             lambda b: workload.client_app_fingerprints(_stm(b), b.table("user_sessions"), b.params)),
    Evidence("client_app_fingerprints_inline", ("query_history",),
             lambda b: workload.client_app_fingerprints_inline(_stm(b), b.params)),
    Evidence("query_shapes", ("query_history",),
             lambda b: workload.query_shapes(_stm(b), b.params)),
    Evidence("query_dialect_constructs", ("query_history",),
             lambda b: workload.query_dialect_constructs(_stm(b), b.params)),
    Evidence("query_dialect_constructs_spark", ("query_history",),
             lambda b: workload.query_dialect_constructs_spark(_stm(b), b.params)),
    Evidence("table_read_heat", ("access_history",),
             lambda b: workload.table_read_heat(b.table("access_history"), b.params),
             min_edition="ENTERPRISE", scope_cols=("object_database", "object_schema")),
    Evidence("billing_usage_daily", ("billing_usage", "list_prices"),
             lambda b: usage.billing_usage_daily(b.table("billing_usage"), b.table("list_prices"),
                                                 b.params)),
    Evidence("warehouse_metering_window", ("warehouse_metering",),
             lambda b: usage.warehouse_metering_window(b.table("warehouse_metering"), b.params)),
    Evidence("copy_history_daily", ("copy_history",),
             lambda b: usage.copy_history_daily(b.table("copy_history"), b.params),
             scope_cols=("table_catalog", "table_schema"), by_database=True),
    Evidence("job_run_rollup", ("job_run_timeline",),
             lambda b: usage.job_run_rollup(b.table("job_run_timeline"), b.params)),
    Evidence("service_usage", ("audit_log",),
             lambda b: usage.service_usage(b.table("audit_log"), b.params)),
    Evidence("table_lineage_rollup", ("table_lineage",),
             lambda b: usage.table_lineage_rollup(b.lineage, b.params), scope_events=True),
    Evidence("latest_jobs", ("job_changes",),
             lambda b: state.latest_jobs(b.table("job_changes")), window=None),
    Evidence("job_tasks", ("job_changes",),
             lambda b: state.job_tasks(state.live_job_documents(b.table("job_changes"))),
             window=None),
    Evidence("catalog_snapshot", ("catalog_tables",),
             lambda b: catalog.catalog_snapshot(b.table("catalog_tables")), window=None,
             min_profile="lite", scope_cols=("table_catalog", "table_schema"), by_database=True),
]


def manifest_names(manifest: Sequence[Evidence] = MANIFEST) -> list[str]:
    return [e.name for e in manifest]


def attempts_of(spark: SparkSession, runs: DataFrame, manifest: Sequence[Evidence]) -> DataFrame:
    """The source attempts behind recorded runs: one per evidence, in manifest order."""
    specs = spark.createDataFrame(
        [(e.name, i, ",".join(e.sources), e.min_profile) for i, e in enumerate(manifest)],
        "evidence string, manifest_order int, source_label string, min_profile string")
    outcome = (F.when(F.col("status") == "complete", "success")
                .when(F.col("status") == "partial", "partial")
                .when(F.col("status") == "failed", "failed")
                .otherwise("unavailable"))
    return (specs.join(runs, "evidence", "left")
            .select("evidence", F.lit(1).alias("attempt_order"), "source_label",
                    outcome.alias("outcome"), F.col("rows_written").alias("rows"),
                    F.col("error_detail").alias("error"), "min_profile"))


def _window(e: Evidence, p: CollectionParams) -> tuple[dt.datetime | None, dt.datetime | None]:
    if e.window is None:
        return None, None
    return p.window_start, (p.watermark if e.window_end == "watermark" else p.window_end)


class Collection:
    """Evidence tables and coverage rows of one collection under ``out_root``."""

    def __init__(self, spark: SparkSession, out_root: str, collection_id: str):
        self.spark = spark
        self.out = out_root.rstrip("/")
        self.id = collection_id

    def raw_path(self, evidence: str) -> str:
        return f"{self.out}/raw/{evidence}"

    def runs_path(self) -> str:
        return f"{self.out}/meta/extract_runs"

    def evidence(self, name: str) -> DataFrame:
        """Rows of one evidence table for this collection (partition-pruned read).

        Read with the evidence's own schema, so an evidence that landed zero
        rows reads as an empty table of the right shape.
        """
        schema = empty_evidence(self.spark, name, CollectionParams()).schema
        schema = StructType(schema.fields + [StructField("collection_id", StringType())])
        df = self.spark.read.schema(schema).parquet(self.raw_path(name))
        has_values = functools.reduce(operator.or_, [F.col(c).isNotNull() for c in df.columns if c != "collection_id"])
        return df.filter((F.col("collection_id") == self.id) & has_values).drop("collection_id")

    def clear_evidence(self, e: Evidence, params: CollectionParams) -> None:
        """Replace rows of an earlier attempt by a row of nulls, which ``evidence`` skips."""
        from estatelens.sources.reader import EstateSource
        if EstateSource(self.spark, self.out).exists_path(f"{self.raw_path(e.name)}/collection_id={self.id}"):
            blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in e.build(EmptyBuilder(self.spark, params)).schema]
            (self.spark.range(1).select(*blank, F.lit(self.id).alias("collection_id"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("collection_id").parquet(self.raw_path(e.name)))

    def runs(self) -> DataFrame:
        from estatelens.sources.reader import EstateSource
        if not EstateSource(self.spark, self.out).exists_path(self.runs_path()):
            return self.spark.createDataFrame([], RUN_SCHEMA)
        df = self.spark.read.parquet(self.runs_path())
        return conform(df.filter(F.col("collection_id") == self.id), RUN_SCHEMA)

    def _write_run(self, row: dict) -> None:
        df = self.spark.createDataFrame([tuple(row[f] for f in RUN_SCHEMA.fieldNames())], RUN_SCHEMA)
        (df.coalesce(1).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy("collection_id", "evidence").parquet(self.runs_path()))

    def _write_collection(self, params: CollectionParams, started: dt.datetime,
                          finished: dt.datetime | None) -> None:
        from estatelens import __version__
        row = [(self.id, __version__, "standard", params.history_days, params.anchor,
                params.window_start, started, finished)]
        schema = ("collection_id string, tool_version string, profile string, history_days int, "
                  "anchor timestamp, window_start timestamp, started_at timestamp, "
                  "finished_at timestamp")
        (self.spark.createDataFrame(row, schema).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("collection_id")
         .parquet(f"{self.out}/meta/collections"))


def collect(spark: SparkSession, root: str, out_root: str,
            params: CollectionParams | None = None, collection_id: str | None = None,
            manifest: Sequence[Evidence] = MANIFEST, resume: bool = False,
            parallel: int = 8, landed_statements: str | None = None,
            scope: catalog.Scope | None = None, profile: str = "standard") -> Collection:
    """Run every evidence of ``manifest`` and record one coverage row each.

    With ``resume`` and an existing ``collection_id``, evidence that already
    has a complete coverage row is skipped; the rest is rebuilt and its
    partition replaced. Rows of an earlier attempt are dropped first, so none stay if the new one fails.
    ``landed_statements`` names a table kept by ``landing.land_statements``;
    statement evidence then reads only its window's partitions.

    ``profile`` ('lite' or 'standard'): evidence needing more is recorded as
    not_requested. ``scope`` restricts evidence that names databases (and
    schemas) or tables; other evidence covers the whole deployment and its
    coverage row says so.
    """
    ctx = JobContext.open(spark, root, params)
    coll = Collection(spark, out_root, collection_id or str(uuid.uuid4()))
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    coll._write_collection(ctx.params, started, None)
    done = set()
    if resume:
        done = {r["evidence"] for r in coll.runs().filter(F.col("status") == "complete")
                .select("evidence").collect()}
    scope = scope or catalog.Scope()
    builder = Builder(ctx, f"{coll.out}/staging/{coll.id}/{uuid.uuid4().hex}", landed_statements, scope)
    todo = [e for e in manifest if e.name not in done]
    if any("query_history" in e.sources for e in todo) and (
            landed_statements or ctx.source.exists("query_history")):
        builder.statements  # deduplicate once, before the evidence jobs share it

    profiles = ["lite", "standard"]

    def run_one(e: Evidence) -> None:
        lo, hi = _window(e, ctx.params)
        run = dict(collection_id=coll.id, evidence=e.name, window_start=lo, window_end=hi,
                   source_used=",".join(e.sources), visibility_bound=False, error_detail=None,
                   retryable=False, rows_written=0, scope=str(scope) if e.scoped and not scope.empty else None)
        coll.clear_evidence(e, ctx.params)  # whatever becomes of this attempt, no older rows stay readable
        if profiles.index(e.min_profile) > profiles.index(profile):
            run.update(status="not_requested", finished_at=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
            coll._write_run(run)
            return
        try:
            # A landed statement table stands in for the raw statement history.
            databases = ctx.source.parts(e.sources[0]) if e.by_database and not ctx.source.exists(e.sources[0]) else []
            missing = [s for s in e.sources if not databases
                       and not (s == "query_history" and landed_statements) and not ctx.source.exists(s)]
            if missing:
                raise SourceUnavailable(",".join(missing))
            obs = Observation(f"rows_{e.name}_{uuid.uuid4().hex[:8]}")
            status = "complete"
            if databases:
                inside = [d for d in databases if scope.empty or scope.names(d)]
                df, status, run["error_detail"] = build_by_database(e, builder, inside, parallel)
                run["retryable"] = status == "partial"
            else:
                df = e.build(builder)
            if e.scope_cols:
                df = catalog.scope_filter(df, scope, *e.scope_cols)
            elif not e.scoped and not scope.empty:
                run["error_detail"] = f"{catalog.DEPLOYMENT_WIDE}: no database to scope by"
            df = df.withColumn("collection_id", F.lit(coll.id))
            (df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite")
               .option("partitionOverwriteMode", "dynamic").partitionBy("collection_id")
               .parquet(coll.raw_path(e.name)))
            run.update(status=status, rows_written=int(obs.get["n"]))
        except SourceUnavailable as exc:
            run.update(status="unavailable", error_detail=f"source not readable: {exc}")
        except Exception as exc:  # one evidence must not sink the others
            run.update(status="failed", error_detail=_reason(exc), retryable=True)
        run["finished_at"] = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        coll._write_run(run)

    # Evidence jobs are independent; a few driver threads keep the executors
    # busy while small jobs start and finish (Spark schedules concurrent jobs).
    with concurrent.futures.ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for f in [pool.submit(run_one, e) for e in todo]:
            f.result()
    # Deduplicated statements and parts by database were this run's own scratch; every evidence is written.
    remove_own_folder(spark, builder.staging)
    coll._write_collection(ctx.params, started,
                           dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return coll
