"""Operators over platform histories, on small rows built here (names are made up)."""

import datetime as dt

from estatelens.operators import lakehouse, platform_usage as pu
from estatelens.params import CollectionParams
from estatelens.sources.schemas import OPTIONAL_SCHEMAS

P = CollectionParams(anchor=dt.datetime(2026, 11, 1), history_days=30)
T = dt.datetime(2026, 10, 10, 8, 30)
OLD = dt.datetime(2026, 9, 1)


def df(spark, name, rows):
    return spark.createDataFrame(rows, OPTIONAL_SCHEMAS[name])


def test_history_rollups(spark):
    tasks = df(spark, "task_history", [("D", "S", "t", "SUCCEEDED", T, T), ("D", "S", "t", "FAILED", T, T),
                                       ("D", "S", "t", "SKIPPED", T, None), ("D", "S", "t", "SUCCEEDED", OLD, OLD)])
    r = pu.task_history_daily(tasks, P).first()
    assert (r["n_runs"], r["n_succeeded"], r["n_failed"]) == (3, 1, 1)
    refresh = df(spark, "dynamic_table_refresh_history",
                 [("D", "S", "d", "SUCCEEDED", T), ("D", "S", "d", "UPSTREAM_FAILED", T), ("D", "S", "d", "FAILED", T)])
    r = pu.dynamic_refresh_daily(refresh, P).first()
    assert (r["n_refreshes"], r["n_succeeded"], r["n_failed"]) == (3, 1, 2)
    logins = df(spark, "login_history", [(T, "u", "JDBC", "3.1", "YES"), (T, "u", "JDBC", "3.1", "NO"),
                                         (OLD, "u", "JDBC", "3.1", "YES")])
    r = pu.login_history(logins, P).first()
    assert (r["n_logins"], r["n_successful"]) == (2, 1)


def test_ninety_day_feature_histories(spark):
    d95 = P.anchor - dt.timedelta(days=95)
    ai = df(spark, "ai_functions_usage_history", [("COMPLETE", "m1", 1.5, T), ("COMPLETE", "m1", 0.5, OLD),
                                                   ("COMPLETE", None, 1.0, d95)])
    got = {(r["function_name"], r["model_name"]): (r["n_queries"], r["total_credits"])
           for r in pu.ai_function_usage(ai, P).collect()}
    assert got == {("COMPLETE", "m1"): (2, 2.0)}
    so = df(spark, "search_optimization_history", [("D", "S", "t", 2.0, T), ("D", "S", "t", 1.0, T)])
    assert pu.search_optimization_usage(so, P).first()["n_operations"] == 2
    sc = df(spark, "streaming_client_history", [("c", T, 10), ("c", T, None)])
    r = pu.streaming_client_usage(sc, P).first()
    assert (r["n_events"], r["total_blob_bytes"]) == (2, 10)


def test_storage_grants_flows_maintenance(spark):
    stage = df(spark, "stage_storage_usage_history", [(dt.date(2026, 1, 5), 10.0), (dt.date(2025, 10, 1), 1.0)])
    db = df(spark, "database_storage_usage_history", [(dt.date(2026, 6, 1), "D", 1.0, 2.0, None)])
    out = pu.storage_history(stage, db, P)
    assert out["stage_storage_usage_history"].count() == 1 and out["database_storage_usage_history"].count() == 1
    grants = df(spark, "grants_to_roles", [("R", "TABLE", "SELECT", "T1", "D", T, None),
                                           ("R", "TABLE", "INSERT", "T1", "D", T, None),
                                           ("R", "TABLE", "SELECT", "T2", "E", T, T)])
    r = pu.grants_by_role(grants).first()
    assert (r["n_grants"], r["n_privileges"], r["n_objects"], r["n_databases"]) == (2, 2, 1, 1)
    priv = {k: df(spark, "catalog_privileges", rows) for k, rows in
            {"catalog": [("a", "g1", "USE", "c"), ("a", "g2", "USE", "c")],
             "table": [("a", "g1", "SELECT", "t")]}.items()}
    got = {(r["securable_kind"], r["privilege_type"]): (r["n_grants"], r["n_grantees"])
           for r in pu.grants_by_securable(priv).collect()}
    assert got == {("catalog", "USE"): (2, 2), ("table", "SELECT"): (1, 1)}
    upd = df(spark, "pipeline_update_timeline",
             [(1, "p", "u1", T, T + dt.timedelta(seconds=30), "t", "FULL", None),
              (1, "p", "u1", T, T + dt.timedelta(seconds=30), "t", "FULL", None),
              (1, "p", "u1", T + dt.timedelta(hours=1), T + dt.timedelta(hours=1, seconds=10), "t", "FULL", "COMPLETED"),
              (1, "p", "u2", T, T + dt.timedelta(seconds=5), "t", "FULL", "FAILED")])
    r = pu.flow_update_rollup(upd, P).first()
    assert (r["n_updates"], r["n_succeeded"], r["n_failed"], r["sum_update_seconds"]) == (2, 1, 1, 45)
    ops = df(spark, "maintenance_history", [(1, "c", "s", "t", "COMPACTION", "OK", T, T, "DBU", None),
                                            (1, "c", "s", "t", "COMPACTION", "OK", T, T, "DBU", None)])
    r = pu.maintenance_rollup(ops, P).first()
    assert (r["n_operations"], r["n_tables"]) == (2, 1)


def test_latest_platform_objects(spark):
    later = T + dt.timedelta(days=1)
    clusters = df(spark, "cluster_changes", [(1, "c1", "a", "UI", "15", "n", 1, 2, T, None),
                                             (1, "c1", "a", "UI", "15", "n", 1, 2, later, later),
                                             (1, "c2", "b", "JOB", "15", "n", 1, 2, T, None)])
    assert [r["cluster_id"] for r in lakehouse.latest_clusters(clusters).collect()] == ["c2"]
    wh = df(spark, "warehouse_changes", [(1, "w", "old", "PRO", "c", "S", 1, 2, 10, T, None),
                                         (1, "w", "new", "PRO", "c", "M", 1, 2, 10, later, None)])
    assert lakehouse.latest_warehouses(wh).first()["warehouse_name"] == "new"
    flows = df(spark, "pipeline_changes", [(1, "p", "ETL", "f", (True, False, True, False, "PRO", "c"), T, None)])
    r = lakehouse.latest_flows(flows).first()
    assert r["continuous"] is True and r["pipeline_name"] == "f"
    se = df(spark, "served_entity_changes", [(1, "e", "ep", "MODEL", "m", "1", None, T),
                                             (1, "e", "ep", "MODEL", "m", "2", None, later)])
    assert lakehouse.latest_served_entities(se).first()["entity_version"] == "2"


def test_table_details_sizes_and_hive(spark):
    records = df(spark, "table_detail_records", [
        ("c", "s", "t1", "MANAGED", "delta", "s3://b/t1", 10, 2, ["p"], [], ["deletionVectors", "appendOnly"],
         {"delta.enableDeletionVectors": "true", "delta.universalFormat.enabledFormats": "iceberg"}, None),
        ("c", "s", "t2", "MANAGED", None, None, None, None, None, None, None, None, "x" * 600),
    ])
    d = {r["table_name"]: r for r in lakehouse.table_details(records).collect()}
    assert d["t1"]["table_features"] == "appendOnly,deletionVectors" and d["t1"]["dv_enabled"]
    assert d["t1"]["cdf_enabled"] is False and d["t1"]["uniform_formats"] == "iceberg"
    assert d["t2"]["format"] is None and len(d["t2"]["detail_error"]) == 500
    tables = spark.createDataFrame(
        [("c", "s", "t1", "MANAGED", "DELTA", None), ("c", "s", "t2", "MANAGED", "DELTA", None),
         ("c", "s", "v", "VIEW", None, None), ("c", "s", "x", "EXTERNAL", "DELTA", "abfss://x/y"),
         ("c", "s", "f", "FOREIGN", None, None), ("c", "s", "p", "EXTERNAL", "PARQUET", "gs://b/p"),
         ("system", "s", "q", "MANAGED", "DELTA", None), ("c", "s", "__materialization_q", "MANAGED", "DELTA", None)],
        "table_catalog string, table_schema string, table_name string, table_type string, "
        "data_source_format string, storage_path string")
    details = lakehouse.table_details(records)
    sizing = {r["table_name"]: r for r in lakehouse.sizing_details(tables, details).collect()}
    assert sizing["t1"]["active_bytes"] == 10 and sizing["t1"]["time_travel_bytes"] is None
    assert sizing["q"]["is_system"] and "v" not in sizing
    listing = df(spark, "hive_table_listing", [("s", "a", False, None), ("s", "tmp", True, None),
                                               ("bad", None, None, "denied"), ("s", "b", False, None)])
    rows = lakehouse.hive_tables(listing, cap=1).collect()
    assert {(r["table_schema"], r["table_name"], r["truncated"]) for r in rows} == \
        {("s", "a", True), ("bad", None, None)}


def test_warnings_and_pipes(spark):
    masks = df(spark, "column_masks", [("c", "s", "t", "ssn", "mask_fn")])
    spaces = df(spark, "workspaces", [("a", 2, "two", None, "RUNNING", None), ("a", 1, None, None, "RUNNING", None)])
    w = {r["warning"]: r for r in lakehouse.collection_warnings(None, masks, spaces).collect()}
    assert w["column_mask"]["columns"] == "ssn" and w["workspace_scope"]["workspaces"] == "? (1), two (2)"
    usage = df(spark, "pipe_usage_history", [(1, "D.S.P", T, T, 1.0, 10, 1), (2, "D.S.Q", T, T, 1.0, 5, 1),
                                             (3, None, T, T, 1.0, 5, 1)])
    pipes = df(spark, "pipes", [(1, "D", "S", "P", "true", None)])
    got = {r["pipe_name"]: r["source_kind"] for r in pu.pipe_usage_daily(usage, pipes, P).collect()}
    assert got == {"D.S.P": "snowpipe", "D.S.Q": "unclassified"}
