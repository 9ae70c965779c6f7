"""How lakehouse tables can be read in place: one row per decision, made up for the test."""

from estatelens.operators import lakehouse
from estatelens.sources.schemas import LAKEHOUSE_TABLES


def test_first_decision_that_holds(spark):
    def detail(fmt=None, location=None, **properties):
        return (fmt, location, 1, 10, None, None, None, {k.replace("_", "."): v for k, v in properties.items()})

    iceberg = {"delta_universalFormat_enabledFormats": "Iceberg"}
    cases = [  # name, type, format, path, detail, error, (read_path, storage_scheme)
        ("view", "VIEW", None, None, None, None, ("rebuild", None)),
        ("stream", "STREAMING_TABLE", "DELTA", "S3://b/x", detail("delta"), None, ("rebuild", "s3")),
        ("foreign", "FOREIGN", None, None, detail("delta"), None, ("at_source", None)),
        ("ice", "EXTERNAL", "iceberg", "gs://b/x", None, None, ("iceberg_catalog", "gs")),
        ("uniform", "MANAGED", "DELTA", None, detail("delta", "abfss://c@a/x", **iceberg), None, ("iceberg_catalog", "abfss")),
        ("external", "EXTERNAL_SHALLOW_CLONE", None, "s3://b/x", detail("delta", ""), None, ("delta_files", "s3")),
        ("unseen", "MANAGED", "DELTA", "s3://b/x", None, None, ("not_known", "s3")),
        ("broken", "MANAGED", "DELTA", "s3://b/x", None, "denied", ("not_known", "s3")),
        ("managed", "MANAGED", "delta", "s3://b/x", detail("delta"), None, ("publish_or_copy", "s3")),
        ("csv", "MANAGED", "CSV", "/local", detail("csv"), None, ("plain_files", None)),
        ("avro", None, "AVRO", None, None, None, ("copy", None)),
        ("__materialization_1", "MANAGED", "DELTA", None, None, None, None)]
    rows = spark.createDataFrame([("c", "s", n, t, f, p, None, None, None, None, d, e) for n, t, f, p, d, e, _ in cases], LAKEHOUSE_TABLES)
    got = {r.table_name: (r.read_path, r.storage_scheme) for r in lakehouse.readable_in_place(rows).collect()}
    assert got == {c[0]: c[-1] for c in cases if c[-1]}
