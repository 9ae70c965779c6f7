"""Coverage rules: resolving attempts, gaps, buckets, interrupted runs."""

from estatelens.operators import coverage

ATTEMPT = "evidence string, attempt_order int, source_label string, outcome string, rows bigint, error string, min_profile string"


def test_resolve_runs_rules(spark):
    rows = [
        ("fell_through", 1, "global", "unavailable", 0, "no view", "lite"),
        ("fell_through", 2, "walk", "success", 7, None, "lite"),
        ("stops_on_failure", 1, "global", "failed", 0, "boom", "lite"),
        ("stops_on_failure", 2, "walk", "success", 9, None, "lite"),
        ("nothing_readable", 1, "global", "unavailable", 0, "no view", "standard"),
        ("above_profile", 1, "global", "success", 5, None, "standard"),
        ("above_profile", 2, "walk", "success", 4, None, "lite"),
    ]
    runs = {r["evidence"]: r for r in coverage.resolve_runs(spark.createDataFrame(rows, ATTEMPT), "lite").collect()}
    assert (runs["fell_through"]["status"], runs["fell_through"]["rows_written"]) == ("complete", 7)
    assert "global" in runs["fell_through"]["note"]
    assert runs["stops_on_failure"]["status"] == "failed" and runs["stops_on_failure"]["retryable"]
    assert runs["nothing_readable"]["status"] == "unavailable"
    assert (runs["above_profile"]["source_used"], runs["above_profile"]["rows_written"]) == ("walk", 4)
    assert "skipped above profile" in runs["above_profile"]["note"]


RUNS = "evidence string, status string, rows_written bigint, min_edition string, source_used string, error_detail string"


def test_strip_puts_each_run_in_one_bucket(spark):
    rows = [("table_read_heat", "complete", 0, "ENTERPRISE", "a", None),
            ("masking_policies", "complete", 0, "ENTERPRISE", "a", None),
            ("login_history", "unavailable", 0, None, "a", "x"),
            ("tags", "failed", 0, None, "a", "y"),
            ("query_shapes", "complete", 10, None, "a", None),
            ("x", "not_requested", 0, None, "a", None),
            ("y", "weird", 0, None, "a", None)]
    got = {r["evidence"]: r["bucket"] for r in coverage.coverage_strip(spark.createDataFrame(rows, RUNS)).collect()}
    assert got == {"table_read_heat": "edition_limited", "masking_policies": "complete",
                   "login_history": "unavailable", "tags": "failed", "query_shapes": "complete",
                   "x": "not_requested", "y": "other"}


def test_listing_order_gaps_and_repair(spark):
    rows = [("z", "weird", 0, None, "s", None), ("b", "complete", 1, None, "s", None), ("a", "partial", 1, None, "s", "p"),
            ("c", "failed", 0, None, "s", "e" * 400), ("d", "unavailable", 0, None, "s", "u")]
    runs = spark.createDataFrame(rows, RUNS)
    order = [r["evidence"] for r in coverage.coverage_listing(runs).collect()]
    assert order == ["c", "d", "a", "b", "z"]
    assert {r["evidence"] for r in coverage.gaps(runs).collect()} == {"a", "c", "d"}
    panel = {r["evidence"]: r["error_detail"] for r in coverage.panel_extract_runs(runs).collect()}
    assert len(panel["c"]) == 300
    repaired = coverage.interrupt_repair(spark, ["a", "b", "c", "d", "e", "z"], runs).collect()
    assert [(r["evidence"], r["status"]) for r in repaired] == [("e", "interrupted")]
    assert {r["evidence"] for r in coverage.resume_worklist(spark, ["a", "b", "c", "d", "e"], runs).collect()} \
        == {"a", "c", "d", "e"}
