"""Plan shape: columns pruned at the scan, filters pushed, windows partitioned."""

import datetime as dt

from estatelens.operators import catalog, facts, workload
from estatelens.params import CollectionParams
from estatelens.plans import source_jobs, workload_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statement_text_never_read_by_rollups(spark, small_root):
    plan = _plan(workload_jobs.query_workload_rollup(spark, small_root))
    assert "query_text" not in plan and "query_tag" not in plan


def test_text_read_once_and_reduced_before_the_shuffle(spark, small_root):
    plan = _plan(workload_jobs.query_dialect_constructs(spark, small_root))
    for exchange in plan.split("Exchange")[1:]:
        head = exchange.split("\n")[0]
        assert "query_text" not in head


def test_window_filters_reach_the_scan(spark, small_root):
    plan = _plan(source_jobs.copy_history_daily(spark, small_root))
    assert "PushedFilters: [IsNotNull(last_load_time), GreaterThanOrEqual(last_load_time" in plan
    plan = _plan(source_jobs.service_usage(spark, small_root))
    assert "GreaterThanOrEqual(event_date" in plan


def test_statement_window_reaches_the_scan(spark, small_root):
    for job in (workload_jobs.query_workload_rollup, workload_jobs.query_dialect_constructs):
        scans = [s for s in _plan(job(spark, small_root)).split("FileScan parquet")[1:]]
        full = [s for s in scans if "GreaterThanOrEqual(start_time" not in s]
        assert len(scans) == 2 and len(full) == 1
        # Rows outside the window are read for their state only, never for text or measures.
        assert "ReadSchema: struct<query_id:string,execution_status:string,start_time:timestamp,end_time:timestamp>" in full[0]


def test_concurrency_windows_are_partitioned(spark, small_root):
    plan = _plan(workload_jobs.query_concurrency(spark, small_root))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows and all("[wh#" in w or "[query_id#" in w for w in windows), windows


def test_reads_are_shuffled_once_before_they_are_reduced(spark, small_root):
    plan = _plan(workload_jobs.table_read_heat(spark, small_root))
    dealt = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(dealt) == 2 and "user_name" not in dealt[0] and "user_name" in dealt[1], dealt


def test_read_heat_of_odd_access_records(spark):
    def at(day, hour):
        return dt.datetime(2026, 10, day, hour, tzinfo=dt.timezone.utc)

    a, b, bare = '{"objectDomain":"Table","objectName":"D.S.A"}', '{"objectDomain":"View","objectName":"b"}', '{"objectName":"D.S.A"}'
    records = [("q1", "ann", at(5, 1), f"[{a},{a},{b}]"), ("q1", "ann", at(5, 1), f"[{a},{a},{b}]"), ("q2", "bob", at(5, 3), f"[{a},{bare}]"),
               ("q3", "ann", at(5, 2), f"[{a}]"), ("q4", "ann", at(6, 0), f"[{a}]"), ("q5", None, at(6, 4), f"[{a}]"), (None, "bob", at(6, 5), f"[{a}]"),
               ("q6", "eve", at(5, 1), None), ("q7", "eve", at(5, 1), "no list"), ("q8", "eve", at(5, 1), '[{"objectDomain":"Table"}]'), ("q9", "eve", at(5, 1), "[]"),
               ("q1", "ann", at(6, 6), f"[{a}]"), ("q0", "eve", dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc), f"[{a}]")]
    access = spark.createDataFrame(records, "query_id string, user_name string, query_start_time timestamp, base_objects_accessed string")
    got = {tuple(r)[:7] + (r.first_read.hour, r.last_read.hour) for r in workload.table_read_heat(access, CollectionParams()).collect()}
    fifth, sixth = dt.date(2026, 10, 5), dt.date(2026, 10, 6)
    assert got == {("D", "S", "D.S.A", "Table", fifth, 4, 2, 1, 3), ("D", "S", "D.S.A", None, fifth, 1, 1, 3, 3),
                   ("b", "", "b", "View", fifth, 1, 1, 1, 1), ("D", "S", "D.S.A", "Table", sixth, 4, 2, 0, 6)}


def test_sizing_sums_storage_per_name_before_joining(spark):
    tables = spark.createDataFrame(
        [(1, "D", "S", "T", "BASE TABLE", 10, 100, 1, None)],
        "table_id bigint, table_catalog string, table_schema string, table_name string, table_type string, "
        "row_count bigint, bytes bigint, retention_time int, deleted timestamp")
    storage = spark.createDataFrame(
        [("D", "S", "T", 5, 1, 1, 0), ("D", "S", "T", 7, 0, 0, 0)],
        "table_catalog string, table_schema string, table_name string, active_bytes bigint, "
        "time_travel_bytes bigint, failsafe_bytes bigint, retained_for_clone_bytes bigint")
    rows = facts.sizing(tables, storage=storage).collect()
    assert len(rows) == 1 and rows[0]["active_bytes"] == 12 and rows[0]["storage_extract_status"] == "complete"


def test_walk_union_and_listing_scope(spark):
    a = spark.createDataFrame([("x",)], "name string")
    b = spark.createDataFrame([("y", 1)], "name string, n int")
    out, failed, status = catalog.walk_union({"A": a, "B": b, "C": PermissionError("denied")})
    assert status == "partial" and failed == ["C"]
    assert sorted((r["database"], r["n"]) for r in out.collect()) == [("A", None), ("B", 1)]
    listing = spark.createDataFrame([(None, "s", "n0"), ("db", "s", "n1"), ("db", None, "n2"), ("other", "s", "n3")],
                                    "database_name string, schema_name string, name string")
    scope = catalog.Scope.parse(["DB.S"])
    kept = {r["name"] for r in catalog.scope_filter_inventory(listing, scope, "database_name", "schema_name").collect()}
    assert kept == {"n0", "n1"}
