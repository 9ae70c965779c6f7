"""The sharing job: a reduced copy of coverage, report and evidence, with a manifest.

Columns that must not be shared are never selected, so Spark does not even read
them. The copy goes to a new folder; nothing is deleted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import privacy
from estatelens.params import CollectionParams
from estatelens.plans import collection, report
from estatelens.plans.context import JobContext
from estatelens.session import new_run_folder


def _collected_tables(spark: SparkSession, root: str, params: CollectionParams | None) -> dict[str, DataFrame]:
    """Coverage, report facts and all evidence that could be collected from ``root``."""
    params = JobContext.open(spark, root, params).params
    out = new_run_folder(spark, "collections")
    coll = collection.collect(spark, root, out, params)
    report.build_report(spark, root, coll, params)
    facts = report.current_report(spark, out)
    runs = coll.runs()
    landed = {r["evidence"] for r in runs.filter(F.col("status").isin("complete", "partial")).select("evidence").collect()}
    return ({"meta.extract_runs": runs}
            | {f"report.{fact}": spark.read.parquet(f"{facts}/{fact}") for fact in report.FACTS}
            | {f"raw.{name}": coll.evidence(name) for name in collection.manifest_names() if name in landed})


def _classified(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    return privacy.classify_columns(privacy.column_inventory(spark, {t: df.schema for t, df in tables.items()}))


def copy_reduced(spark: SparkSession, tables: Mapping[str, DataFrame], dest: str) -> DataFrame:
    """Write each table without excluded and unclassified columns; one manifest row per table."""
    columns = defaultdict(lambda: defaultdict(list))
    classes = defaultdict(set)
    for r in _classified(spark, tables).collect():
        columns[r["table"]][r["kind"]].append(r["column"])
        if r["kind"] == "disclosed":
            classes[r["table"]].add(r["class"])
    rows = []
    for name, df in tables.items():
        of_kind = columns[name]
        seen = Observation(f"share_{name.replace('.', '_')}")
        (df.drop(*of_kind["excluded"], *of_kind["unclassified"]).observe(seen, F.count(F.lit(1)).alias("n"))
           .write.parquet(f"{dest}/{name.replace('.', '/')}"))
        rows.append((name, int(seen.get["n"]), of_kind["excluded"], of_kind["disclosed"], sorted(classes[name]),
                     of_kind["unclassified"]))
    return spark.createDataFrame(
        rows, "table string, n_rows bigint, excluded_columns array<string>, "
              "disclosed_columns array<string>, disclosed_classes array<string>, "
              "unclassified_columns array<string>")


def share_copy(spark: SparkSession, root: str, params: CollectionParams | None = None) -> DataFrame:
    """Copy coverage, report and reduced evidence; one manifest row per table."""
    return copy_reduced(spark, _collected_tables(spark, root, params), new_run_folder(spark, "shared"))


def classify_columns(spark: SparkSession, root: str,
                     params: CollectionParams | None = None) -> DataFrame:
    """Class of every text column of the coverage, report and evidence tables."""
    return _classified(spark, _collected_tables(spark, root, params))


def disclosure_summary(spark: SparkSession, root: str,
                       params: CollectionParams | None = None) -> DataFrame:
    """Columns and tables per disclosed class in the shared copy."""
    return privacy.disclosure_summary(classify_columns(spark, root, params))
