"""The assessment job: landed evidence and coverage in, report facts out.

Facts are written into a fresh build folder; the version row naming that
folder is written last, after every fact succeeded. A reader follows the
version row, so a half-written build, or facts an earlier version left in an
older build, are never read as the current report.
"""

from __future__ import annotations

import concurrent.futures
import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import facts, signals
from estatelens.operators.coverage_status import Coverage
from estatelens.params import CollectionParams
from estatelens.plans.collection import Collection, empty_evidence
from estatelens.plans.context import JobContext

REPORT_VERSION = 2
FACTS = [
    "sizing", "spend_profile", "spend_profile_billing", "spend_by_layer", "ingestion_inventory",
    "ingestion_from_lineage", "concurrency_profile", "concurrency_profile_named",
    "tool_fingerprints", "tool_fingerprints_inline", "query_shapes_fact", "workload_rollup_fact",
    "workload_rollup_compute_fact", "dialect_constructs", "dialect_constructs_spark",
    "feature_inventory",
]
# Evidence each probed signal family reads.
PROBE_EVIDENCE = {
    "table_layout": "catalog_snapshot", "job_tasks": "job_tasks", "jobs": "latest_jobs",
    "lineage": "table_lineage_rollup", "dbu_usage": "billing_usage_daily",
    "workspace_services_used": "service_usage", "query_workload": "query_workload_rollup_compute",
}


class _Evidence:
    """Landed evidence of a collection; absent evidence reads as an empty frame of its shape."""

    def __init__(self, spark: SparkSession, coll: Collection, runs: DataFrame,
                 params: CollectionParams):
        self.spark, self.coll, self.params = spark, coll, params
        self.ok = {r["evidence"] for r in runs.filter(F.col("status").isin("complete", "partial"))
                   .select("evidence").collect()}

    def __call__(self, name: str) -> DataFrame:
        if name in self.ok:
            return self.coll.evidence(name)
        return empty_evidence(self.spark, name, self.params)


def fact_frames(spark: SparkSession, root: str, coll: Collection,
                params: CollectionParams) -> dict[str, DataFrame]:
    """Every fact of the report as a DataFrame (nothing written yet)."""
    ctx = JobContext.open(spark, root, params)
    runs = coll.runs()
    cov = Coverage.from_runs(runs, default=None)
    ev = _Evidence(spark, coll, runs, params)
    metering = ctx.table_or_empty("warehouse_metering")

    out: dict[str, DataFrame] = {}

    def put(name, builder, *names):
        fact = builder(*[ev(n) for n in names])
        # Without evidence a fact is empty: a total of zero would read as an observation.
        out[name] = fact if ev.ok.intersection(names) else fact.filter(F.lit(False))

    snap_cov = Coverage({"tables": cov.status("catalog_snapshot", "unavailable")}, None)
    put("sizing", lambda s: facts.sizing(s.withColumn("deleted", F.lit(None).cast("timestamp")),
                                         snap_cov), "catalog_snapshot")
    met_cov = Coverage({"warehouse_metering_history": cov.status("warehouse_metering_window")})
    put("spend_profile", lambda m: facts.spend_profile(m, met_cov), "warehouse_metering_window")
    put("spend_profile_billing", lambda b: facts.spend_profile_billing(b, metering, cov),
        "billing_usage_daily")
    put("spend_by_layer", lambda b, r: facts.spend_by_layer(b, r, cov),
        "billing_usage_daily", "query_workload_rollup_compute")
    cp_cov = Coverage({"copy_history": cov.status("copy_history_daily")})
    put("ingestion_inventory", lambda d: facts.ingestion_inventory(d, params, cp_cov),
        "copy_history_daily")
    put("ingestion_from_lineage", facts.ingestion_from_lineage, "table_lineage_rollup")
    put("concurrency_profile", lambda c: facts.concurrency_profile(c, cov), "query_concurrency")
    put("concurrency_profile_named", lambda p: facts.concurrency_profile_named(p, metering, cov),
        "query_concurrency_peak")
    put("tool_fingerprints", lambda a, t: facts.tool_fingerprints(a, t, params, cov),
        "client_app_fingerprints", "query_tag_fingerprints")
    put("tool_fingerprints_inline", facts.tool_fingerprints_inline, "client_app_fingerprints_inline")
    put("query_shapes_fact", lambda s: facts.query_shapes_fact(s, cov), "query_shapes")
    put("workload_rollup_fact", lambda r: facts.workload_rollup_fact(r, cov), "query_workload_rollup")
    put("workload_rollup_compute_fact",
        lambda r: facts.workload_rollup_compute_fact(r, metering, cov), "query_workload_rollup_compute")
    put("dialect_constructs", lambda d: facts.dialect_constructs(d, cov), "query_dialect_constructs")
    put("dialect_constructs_spark", lambda d: facts.dialect_constructs_spark(d, cov),
        "query_dialect_constructs_spark")
    out["feature_inventory"] = feature_inventory_from(spark, ev, runs)
    return out


def feature_inventory_from(spark: SparkSession, ev: _Evidence, runs: DataFrame) -> DataFrame:
    """Probe every signal whose evidence landed; the rest read as unknown by coverage."""
    snap = ev("catalog_snapshot").withColumn("deleted", F.lit(None).cast("timestamp"))
    tasks, jobs = ev("job_tasks"), ev("latest_jobs")
    families = [(signals.live_user_tables(snap), signals.table_layout_signals()),
                (signals.tasks_with_job_names(tasks, jobs), signals.job_task_signals()),
                (jobs, signals.job_signals()),
                (ev("table_lineage_rollup"), signals.lineage_signals())]
    probed = signals.probe_many(spark, families).unionByName(signals.usage_value_probes(
        spark, ev("billing_usage_daily"), ev("service_usage"), ev("query_workload_rollup_compute")))
    probed = probed.withColumn("probe_failed", F.lit(False))
    sources = []
    for fam, sigs in (("table_layout", signals.table_layout_signals()),
                      ("job_tasks", signals.job_task_signals()), ("jobs", signals.job_signals()),
                      ("lineage", signals.lineage_signals())):
        sources += [(s.name, s.category, PROBE_EVIDENCE[fam]) for s in sigs]
    sources += [(n, c, PROBE_EVIDENCE[n]) for n, c in signals.VALUE_PROBES]
    src = spark.createDataFrame(sources, "signal string, category string, evidence string")
    return signals.feature_inventory(
        probed, runs.select("evidence", "status", "visibility_bound"), src)


def build_report(spark: SparkSession, root: str, coll: Collection,
                 params: CollectionParams | None = None, parallel: int = 8) -> DataFrame:
    """Write every fact, then the version row; return (fact, n_rows, n_unknown).

    Facts are independent, so a few driver threads write them concurrently;
    the version row is written only after every one of them succeeded.
    """
    params = params or CollectionParams.from_session(spark)
    build_id = uuid.uuid4().hex
    base = f"{coll.out}/report/build={build_id}"

    def write(item):
        name, df = item
        obs = Observation(f"fact_{name}_{build_id[:8]}")
        aggs = [F.count(F.lit(1)).alias("n")]
        if name == "feature_inventory":
            aggs.append(F.count(F.when(F.col("status") == "unknown", 1)).alias("u"))
        df.observe(obs, *aggs).write.mode("overwrite").parquet(f"{base}/{name}")
        got = obs.get
        return name, int(got["n"]), int(got["u"]) if "u" in got else None

    frames = fact_frames(spark, root, coll, params)
    with concurrent.futures.ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(write, frames.items()))
    stamp = spark.createDataFrame(
        [(build_id, REPORT_VERSION, coll.id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "build_id string, report_version int, collection_id string, written_at timestamp")
    stamp.coalesce(1).write.mode("append").parquet(f"{coll.out}/report/_versions")
    return spark.createDataFrame(rows, "fact string, n_rows bigint, n_unknown bigint")


def current_report(spark: SparkSession, out_root: str) -> str:
    """Folder of the newest completely written report build."""
    v = (spark.read.parquet(f"{out_root.rstrip('/')}/report/_versions")
              .orderBy(F.col("written_at").desc()).limit(1).collect())
    if not v:
        raise FileNotFoundError("no complete report build")
    return f"{out_root.rstrip('/')}/report/build={v[0]['build_id']}"

