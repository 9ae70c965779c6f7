"""Panel helpers: the signed log scale round-trips, pivots sum, layers keep their order."""

from pyspark.sql import functions as F

from estatelens.operators import panels


def test_symlog_round_trip(spark):
    values = [0, 1, -1, 9, 1024, -123456789, 10**15, None]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    out = df.select("v", panels.symlog(F.col("v")).alias("x")).select(
        "v", "x", panels.symlog_inverse(F.col("x")).alias("back")).collect()
    for r in out:
        if r["v"] is None:
            assert r["x"] is None and r["back"] is None
        else:
            assert abs(r["back"] - r["v"]) <= 1e-9 * max(1, abs(r["v"]))


def test_pivot_long_sums_and_keeps_missing_pairs_null(spark):
    df = spark.createDataFrame([("d1", "a", 1.0), ("d1", "a", 2.0), ("d1", "b", 5.0), ("d2", "b", 1.0)],
                               "day string, series string, v double")
    rows = {r["day"]: (r["a"], r["b"]) for r in panels.pivot_long(df, "day", "series", "v", ["a", "b"]).collect()}
    assert rows == {"d1": (3.0, 5.0), "d2": (None, 1.0)}


def test_layer_panel_order_and_floor(spark):
    rows = [("platform", "billed", 1.0, None, "X", "complete"), ("ingestion", "billed", 2.0, 1.0, "DLT", "complete"),
            ("bi_serving", "estimated", 3.0, 2.0, "SQL", "partial"), ("new_layer", "billed", 1.0, None, None, "complete")]
    df = spark.createDataFrame(rows, "layer string, method string, dbus double, list_cost double, "
                                     "products string, extract_status string")
    out = panels.spend_layers_panel(df).collect()
    assert [r["layer"] for r in out] == ["ingestion", "bi_serving", "platform", "new_layer"]
    assert all(r["floor"] for r in out)
    bi = [r for r in out if r["layer"] == "bi_serving"][0]
    assert (bi["billed"], bi["estimated"], bi["dbus"], bi["has_cost"]) == (0.0, 3.0, 3.0, True)


def test_empty_filters_change_nothing(spark, small_root):
    from estatelens.plans import panel_jobs

    rows = panel_jobs.dashboard_filtered(spark, small_root, filters=panels.Filters(include_system=True)).collect()
    for panel, value in {"queued_overload": "queued_ms", "spend_layers": "dbus", "workload_points": "n_queries"}.items():
        whole = getattr(panel_jobs, panel)(spark, small_root).collect()
        assert sorted(r.value for r in rows if r.panel == panel) == sorted(float(r[value]) for r in whole)


def test_header_shows_the_latest_collection(spark, small_root):
    from estatelens.plans import panel_jobs
    from estatelens.sources import EstateSource

    latest = max(EstateSource(spark, small_root).table("collection_extractors").collect(), key=lambda r: r.started_at)
    header = panel_jobs.panel_collection(spark, small_root).collect()
    assert [(r.tool_version, r.profile, r.started_at) for r in header] == [(latest.tool_version, latest.profile, latest.started_at)]
