"""Free text never leaves an evidence operator; excluded classes never reach a share."""

from estatelens.operators import privacy
from estatelens.params import CollectionParams
from estatelens.plans import share_jobs
from estatelens.plans.collection import MANIFEST, empty_evidence

FREE_TEXT = {"query_text", "query_tag", "settings", "description", "comment", "first_error_message",
             "file_name", "request_params", "source_ip_address", "user_agent", "email",
             "base_objects_accessed", "notebook_path", "job_parameters"}


def test_evidence_outputs_carry_no_free_text(spark):
    for e in MANIFEST:
        cols = set(empty_evidence(spark, e.name, CollectionParams()).columns)
        assert not cols & FREE_TEXT, (e.name, cols & FREE_TEXT)


def test_endings_and_full_names_decide_the_class(spark):
    columns = ["warehouse_name", "clustering_key", "user_name", "error_detail", "metering_extract_status", "sku_name",
               "query_text", "mystery"]
    inventory = spark.createDataFrame([("t", c) for c in columns], "table string, column string")
    classified = privacy.classify_columns(inventory)
    assert {r["column"]: (r["class"], r["kind"]) for r in classified.collect()} == {
        "warehouse_name": ("object_name", "disclosed"), "clustering_key": ("object_name", "disclosed"),
        "user_name": ("user_identity", "disclosed"), "error_detail": ("comment", "disclosed"),
        "metering_extract_status": ("label", "label"), "sku_name": ("label", "label"),
        "query_text": ("query_text", "excluded"), "mystery": (None, "unclassified")}
    assert {r["class"]: (r["n_columns"], r["n_tables"]) for r in privacy.disclosure_summary(classified).collect()} == {
        "object_name": (2, 1), "user_identity": (1, 1), "comment": (1, 1)}


def test_every_evidence_column_has_a_class(spark):
    tables = {e.name: empty_evidence(spark, e.name, CollectionParams()).schema for e in MANIFEST}
    unknown = privacy.classify_columns(privacy.column_inventory(spark, tables)).filter("kind = 'unclassified'")
    assert unknown.collect() == []


def test_copy_leaves_out_excluded_and_unclassified_columns(spark, scratch):
    # Made-up rows: a source body, a nested column without a class, and columns that may travel.
    jobs = spark.createDataFrame([("load", "{}", ("x",), 3)], "job_name string, settings string, odd struct<a: string>, n int")
    manifest = share_jobs.copy_reduced(spark, {"raw.jobs": jobs}, f"{scratch}/shared").first()
    assert spark.read.parquet(f"{scratch}/shared/raw/jobs").columns == ["job_name", "n"]
    assert (manifest["n_rows"], manifest["excluded_columns"], manifest["unclassified_columns"],
            manifest["disclosed_columns"]) == (1, ["settings"], ["odd"], ["job_name"])
