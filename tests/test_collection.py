"""Collection and report jobs: coverage rows, resume, unavailable sources, fixed shapes."""

import os
import shutil
from estatelens.params import CollectionParams
from estatelens.plans import collection, report
from estatelens.plans.optional_evidence import EXTENDED_MANIFEST


def test_absent_sources_are_unavailable_and_facts_keep_their_shape(spark, small_root, scratch):
    root = f"{scratch}/sources"
    os.makedirs(root)
    for name in os.listdir(small_root):
        if name.endswith(".parquet") and name not in ("warehouse_metering.parquet", "copy_history.parquet"):
            src = os.path.join(small_root, name)
            (shutil.copytree if os.path.isdir(src) else shutil.copy)(src, os.path.join(root, name))
    coll = collection.collect(spark, root, f"{scratch}/out", manifest=EXTENDED_MANIFEST)
    runs = {r["evidence"]: r["status"] for r in coll.runs().collect()}
    assert runs["copy_history_daily"] == "unavailable"
    assert runs["login_history"] == "unavailable"
    assert runs["query_shapes"] == "complete"
    facts = report.fact_frames(spark, root, coll, CollectionParams())
    inv = facts["ingestion_inventory"]
    assert inv.count() == 0 and "files_per_observed_day" in inv.columns
    assert facts["spend_profile"].count() == 0
    # Without metering, billed warehouses keep their ids as names.
    assert facts["spend_profile_billing"].filter("warehouse_name is null").count() == 0
    assert facts["dialect_constructs"].count() == 8


def test_collection_from_landed_statements_equals_raw(spark, small_root, scratch):
    from estatelens.plans import landing
    from estatelens.sources import EstateSource

    qh = EstateSource(spark, small_root).table("query_history")
    landing.land_statements(spark, qh, f"{scratch}/landed", f"{scratch}/q", f"{scratch}/s")
    raw = collection.collect(spark, small_root, f"{scratch}/a")
    landed = collection.collect(spark, small_root, f"{scratch}/b", landed_statements=f"{scratch}/landed")
    for name in ("query_workload_rollup", "query_concurrency", "query_shapes", "query_dialect_constructs",
                 "client_app_fingerprints", "query_concurrency_peak"):
        a = sorted(map(str, raw.evidence(name).collect()))
        b = sorted(map(str, landed.evidence(name).collect()))
        assert a == b, name


def test_scope_and_profile(spark, small_root, scratch):
    from estatelens.operators import catalog, coverage

    scope = catalog.Scope.parse(["analytics00"])
    coll = collection.collect(spark, small_root, scratch, scope=scope, profile="lite")
    runs = {r["evidence"]: r for r in coll.runs().collect()}
    assert runs["query_shapes"]["status"] == "not_requested"
    assert runs["catalog_snapshot"]["status"] == "complete"
    assert {r["table_catalog"] for r in coll.evidence("catalog_snapshot").collect()} <= {"ANALYTICS00"}
    full = collection.collect(spark, small_root, f"{scratch}/x", scope=scope,
                              manifest=[e for e in collection.MANIFEST if e.name in ("job_run_rollup", "copy_history_daily")])
    listing = {r["evidence"]: r["not_scoped"] for r in coverage.coverage_listing(full.runs()).collect()}
    assert listing == {"job_run_rollup": True, "copy_history_daily": False}


def test_scoped_lineage_names_no_table_outside(spark, small_root, scratch):
    from estatelens.operators import catalog

    lineage = [e for e in collection.MANIFEST if e.name == "table_lineage_rollup"]
    every = collection.collect(spark, small_root, f"{scratch}/all", manifest=lineage).evidence("table_lineage_rollup").collect()
    database = next(r["target_table_full_name"] for r in every if r["target_table_full_name"]).split(".")[0]

    def inside(row):
        names = [n for n in (row["source_table_full_name"], row["target_table_full_name"]) if n is not None]
        return all(n.split(".")[0].upper() == database.upper() for n in names)

    scoped = collection.collect(spark, small_root, f"{scratch}/some", manifest=lineage, scope=catalog.Scope.parse([database]))
    kept = scoped.evidence("table_lineage_rollup").collect()
    assert 0 < len(kept) < len(every)
    assert sorted(map(str, kept)) == sorted(str(r) for r in every if inside(r))


def test_edges_and_workspaces_filters(spark):
    from estatelens.operators import catalog, lakehouse

    edges = spark.createDataFrame(
        [("a.s.t", "A", "S", "b.s.u", "B", "S"), (None, None, None, "A.S.t2", "A", "S"), ("a", "A", "X", None, None, None)],
        "src string, src_db string, src_schema string, tgt string, tgt_db string, tgt_schema string")
    scope = catalog.Scope.parse(["A.S", "B"])
    kept = catalog.scope_filter_edges(edges, scope, [("src", "src_db", "src_schema"), ("tgt", "tgt_db", "tgt_schema")])
    assert sorted(str(r["tgt"]) for r in kept.collect()) == ["A.S.t2", "b.s.u"]
    usage = spark.createDataFrame([(1,), (2,), (None,)], "workspace_id bigint")
    assert sorted(str(r[0]) for r in lakehouse.workspace_filter(usage, [1]).collect()) == ["1", "None"]


def test_landed_statements_stand_in_for_raw_history(spark, small_root, scratch):
    import os
    import shutil

    from estatelens.plans import landing
    from estatelens.sources import EstateSource

    qh = EstateSource(spark, small_root).table("query_history")
    landing.land_statements(spark, qh, f"{scratch}/landed", f"{scratch}/q", f"{scratch}/s")
    root = f"{scratch}/sources"
    os.makedirs(root)
    for name in ("user_sessions.parquet", "access_history.parquet"):
        shutil.copy(os.path.join(small_root, name), os.path.join(root, name))
    manifest = [e for e in collection.MANIFEST if e.name in ("query_workload_rollup", "client_app_fingerprints")]
    coll = collection.collect(spark, root, f"{scratch}/out", manifest=manifest,
                              landed_statements=f"{scratch}/landed")
    assert {r["evidence"]: r["status"] for r in coll.runs().collect()} == \
        {"query_workload_rollup": "complete", "client_app_fingerprints": "complete"}


def test_no_stored_name_lies_outside_the_scope(spark, mid_root, scratch):
    """Reads every written file of the scoped evidence, and counts the kept lineage events by hand."""
    from estatelens.operators import catalog
    from estatelens.sources import EstateSource

    databases, pairs = {"RAW00", "LAB00"}, {("ANALYTICS00", "CORE")}
    coll = collection.collect(spark, mid_root, scratch, scope=catalog.Scope.parse(["raw00", "Analytics00.core", "lab00"]),
                              manifest=[e for e in collection.MANIFEST if e.scoped or e.name == "latest_jobs"])
    for name, ends in {"catalog_snapshot": [("table_catalog", "table_schema")], "copy_history_daily": [("table_catalog", "table_schema")],
                       "table_read_heat": [("object_database", "object_schema")]}.items():
        rows = spark.read.parquet(f"{scratch}/raw/{name}").collect()
        assert rows and all(r[d] in databases or (r[d], r[s]) in pairs for r in rows for d, s in ends), name

    def inside(database, schema):
        return database is not None and (database.upper() in databases or (database.upper(), (schema or "").upper()) in pairs) \
            and database == database.lower()

    kept = {(e["source_table_full_name"], e["target_table_full_name"])
            for e in EstateSource(spark, mid_root).table("table_lineage").collect()
            if (e["source_table_full_name"] is None or inside(e["source_table_catalog"], e["source_table_schema"]))
            and (e["target_table_full_name"] is None or inside(e["target_table_catalog"], e["target_table_schema"]))}
    stored = {(r["source_table_full_name"], r["target_table_full_name"]) for r in spark.read.parquet(f"{scratch}/raw/table_lineage_rollup").collect()}
    assert stored and stored <= kept
    runs = {r["evidence"]: r["scope"] for r in coll.runs().collect()}
    assert runs.pop("latest_jobs") is None and set(runs.values()) == {"ANALYTICS00.CORE, LAB00, RAW00"}


def test_a_rerun_without_its_source_leaves_no_old_rows(spark, small_root, scratch):
    import os

    manifest = [e for e in collection.MANIFEST if e.name == "copy_history_daily"]
    first = collection.collect(spark, small_root, scratch, manifest=manifest)
    assert first.evidence("copy_history_daily").count() > 0
    os.makedirs(f"{scratch}/no_sources")
    again = collection.collect(spark, f"{scratch}/no_sources", scratch, manifest=manifest, collection_id=first.id)
    assert [r["status"] for r in again.runs().collect()] == ["unavailable"]
    assert again.evidence("copy_history_daily").count() == 0


def test_a_database_that_cannot_be_read_costs_only_its_own_rows(spark, small_root, scratch):
    from estatelens.operators import catalog
    from estatelens.sources import EstateSource

    tables = EstateSource(spark, small_root).table("catalog_tables")
    databases = sorted(r[0] for r in tables.select("table_catalog").distinct().collect())
    for d in databases:
        tables.filter(tables.table_catalog == d).write.parquet(f"{scratch}/sources/catalog_tables/{d}.parquet")
    manifest = [e for e in collection.MANIFEST if e.by_database]

    def collected(out, **options):
        coll = collection.collect(spark, f"{scratch}/sources", f"{scratch}/{out}", manifest=manifest, **options)
        runs = {r["evidence"]: r for r in coll.runs().collect()}
        assert runs["copy_history_daily"]["status"] == "unavailable"
        return runs["catalog_snapshot"], sorted(map(str, coll.evidence("catalog_snapshot").collect())), coll.id

    whole = collection.collect(spark, small_root, f"{scratch}/whole", manifest=manifest).evidence("catalog_snapshot").collect()
    run, rows, _ = collected("all")
    assert run["status"] == "complete" and rows == sorted(map(str, whole))

    for name in os.listdir(f"{scratch}/sources/catalog_tables/{databases[0]}.parquet"):  # unreadable on purpose
        with open(f"{scratch}/sources/catalog_tables/{databases[0]}.parquet/{name}", "wb") as f:
            f.write(b"unreadable")
    run, rows, first = collected("some")
    assert (run["status"], run["retryable"], run["rows_written"]) == ("partial", True, len(rows))
    assert databases[0] in run["error_detail"] and databases[1] not in run["error_detail"]
    assert rows == sorted(str(r) for r in whole if r["table_catalog"] != databases[0])
    assert not os.path.exists(f"{scratch}/some/staging/{first}") or not os.listdir(f"{scratch}/some/staging/{first}")
    run, rows, _ = collected("scoped", scope=catalog.Scope.parse([databases[1]]))
    assert run["status"] == "complete" and rows == sorted(str(r) for r in whole if r["table_catalog"] == databases[1])
    # In the folder of the first whole collection: its rows must not stand in for the failed run's.
    run, rows, _ = collected("all", scope=catalog.Scope.parse([databases[0]]))
    assert run["status"] == "failed" and rows == []
