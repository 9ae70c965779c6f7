"""Lakehouse catalog: latest platform objects, table details, read paths, warnings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.dedupe import latest_by
from estatelens.operators.catalog import LAKEHOUSE, capped, is_hidden, is_system

DETAIL_ERROR_CHARS = 500
HIVE_LISTING_CAP = 10_000
SAMPLED_TABLES = 20  # names shown per feature


def latest_warehouses(changes: DataFrame) -> DataFrame:
    """Newest change row per (workspace, SQL warehouse)."""
    return latest_by(changes, ["workspace_id", "warehouse_id"], [F.col("change_time").desc()])


def latest_clusters(changes: DataFrame) -> DataFrame:
    """Newest row per cluster, then deleted clusters dropped.

    The order matters: a deleted newest row hides older live rows.
    """
    newest = latest_by(changes, ["workspace_id", "cluster_id"], [F.col("change_time").desc()])
    return newest.filter(F.col("delete_time").isNull())


def latest_flows(changes: DataFrame) -> DataFrame:
    """Newest row per managed data flow, its settings lifted to columns."""
    newest = latest_by(changes, ["workspace_id", "pipeline_id"], [F.col("change_time").desc()])
    return newest.select("workspace_id", "pipeline_id", "pipeline_type", F.col("name").alias("pipeline_name"),
                         "settings.*", "change_time", "delete_time")


def latest_served_entities(changes: DataFrame) -> DataFrame:
    """Newest row per model-serving entity."""
    return latest_by(changes, ["workspace_id", "served_entity_id"], [F.col("change_time").desc()])


def workspaces(spaces: DataFrame, ids: Sequence[int] | None = None) -> DataFrame:
    """Covered workspaces; ``None`` covers all."""
    return spaces if ids is None else spaces.filter(F.col("workspace_id").isin(*ids))


def workspace_filter(df: DataFrame, ids: Sequence[int] | None, column: str = "workspace_id") -> DataFrame:
    """Rows of the chosen workspaces, or with no workspace (account-level usage)."""
    if ids is None:
        return df
    return df.filter(F.col(column).isin(*ids) | F.col(column).isNull())


def _joined(c: Column, sort: bool = False) -> Column:
    arr = F.array_sort(c) if sort else c
    return F.nullif(F.array_join(F.coalesce(arr, F.array().cast("array<string>")), ","), F.lit(""))


def table_details(records: DataFrame) -> DataFrame:
    """Flatten table-detail records: formats, features, properties, flags.

    A failed lookup keeps only the names and the first 500 characters of the
    error. Flags are false (not NULL) when the property is absent.
    """
    props = F.col("properties")
    ok = F.col("error").isNull()

    def prop(key: str) -> Column:
        return F.try_element_at(props, F.lit(key))

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    return records.select(
        "table_catalog", "table_schema", "table_name",
        when_ok(F.col("format")).alias("format"),
        when_ok(F.nullif(F.col("location"), F.lit(""))).alias("location"),
        when_ok(F.col("num_files")).alias("num_files"),
        when_ok(F.col("size_in_bytes")).alias("size_in_bytes"),
        when_ok(_joined(F.col("partition_columns"))).alias("partition_columns"),
        when_ok(_joined(F.col("clustering_columns"))).alias("clustering_columns"),
        when_ok(_joined(F.col("table_features"), sort=True)).alias("table_features"),
        when_ok(F.nullif(prop("delta.universalFormat.enabledFormats"), F.lit(""))).alias("uniform_formats"),
        when_ok(F.lower(F.coalesce(prop("delta.enableChangeDataFeed"), F.lit(""))) == "true").alias("cdf_enabled"),
        when_ok(F.lower(F.coalesce(prop("delta.enableDeletionVectors"), F.lit(""))) == "true").alias("dv_enabled"),
        when_ok(F.nullif(prop("delta.columnMapping.mode"), F.lit(""))).alias("column_mapping_mode"),
        F.substring(F.col("error"), 1, DETAIL_ERROR_CHARS).alias("detail_error"),
    )


def lakehouse_system(catalog: Column, name: Column) -> Column:
    return is_system(catalog, LAKEHOUSE) | is_hidden(name, LAKEHOUSE)


def sizing_details(tables: DataFrame, details: DataFrame, tables_status: str = "complete",
                   details_status: str = "complete") -> DataFrame:
    """Per-table sizing from detail records; byte classes other than active are unknown."""
    keys = ["table_catalog", "table_schema", "table_name"]
    d = details.select(*keys, "size_in_bytes", "num_files", "format",
                       F.col("detail_error").isNull().alias("detail_ok"))
    unknown = F.lit(None).cast("bigint")
    return (tables.filter(~F.col("table_type").isin("VIEW"))
            .join(d, keys, "left")
            .select(*keys, "table_type", F.col("size_in_bytes").alias("bytes"), "num_files",
                    F.col("size_in_bytes").alias("active_bytes"), unknown.alias("time_travel_bytes"),
                    unknown.alias("failsafe_bytes"), unknown.alias("retained_for_clone_bytes"),
                    lakehouse_system(F.col("table_catalog"), F.col("table_name")).alias("is_system"),
                    F.lit(tables_status).alias("tables_extract_status"),
                    F.lit(details_status).alias("details_extract_status")))


# Fixed warning texts per policy kind.
POLICY_WARNINGS = {
    "row_filter": "this table hides rows from some readers, so a copy made by one of them is incomplete",
    "column_mask": "this table masks values for some readers, so a copy made by one of them holds masked values",
}


def collection_warnings(row_filters: DataFrame | None, column_masks: DataFrame | None,
                        spaces: DataFrame | None) -> DataFrame:
    """Row-filter and column-mask warnings plus one workspace-scope line."""
    parts = []
    for kind, df in (("row_filter", row_filters), ("column_mask", column_masks)):
        if df is not None:
            parts.append(df.select(F.lit(kind).alias("warning"), "table_catalog", "table_schema",
                                   "table_name", "policy_function",
                                   F.col("column_name").alias("columns"),
                                   F.lit(POLICY_WARNINGS[kind]).alias("detail"),
                                   F.lit(None).cast("string").alias("workspaces")))
    if spaces is not None:
        label = F.concat(F.coalesce("workspace_name", F.lit("?")), F.lit(" ("),
                         F.coalesce(F.col("workspace_id").cast("string"), F.lit("?")), F.lit(")"))
        line = (spaces.agg(F.count(F.lit(1)).alias("n"),
                           F.array_join(F.transform(F.array_sort(F.collect_list(
                               F.struct("workspace_id", label.alias("l")))), lambda s: s["l"]), ", ")
                           .alias("workspaces"))
                .filter(F.col("n") > 0)
                .select(F.lit("workspace_scope").alias("warning"),
                        *[F.lit(None).cast("string").alias(c) for c in
                          ("table_catalog", "table_schema", "table_name", "policy_function", "columns")],
                        F.concat(F.lit("spend, queries and jobs cover "), F.col("n").cast("string"),
                                 F.lit(" workspace(s).")).alias("detail"),
                        "workspaces"))
        parts.append(line)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hive_tables(listing: DataFrame, cap: int = HIVE_LISTING_CAP) -> DataFrame:
    """Legacy metastore tables per schema; failing schemas are one error row each.

    Temporary tables are dropped; error rows do not count against the cap.
    """
    errors = listing.filter(F.col("error").isNotNull()).select(
        "table_schema", F.lit(None).cast("string").alias("table_name"),
        F.substring("error", 1, DETAIL_ERROR_CHARS).alias("error"),
        F.lit(None).cast("boolean").alias("truncated"))
    tables = listing.filter(F.col("error").isNull() & ~F.coalesce(F.col("is_temporary"), F.lit(False)))
    kept = capped(tables.select("table_schema", "table_name"),
                  [F.col("table_schema").asc(), F.col("table_name").asc()], cap)
    return kept.select("table_schema", "table_name", F.lit(None).cast("string").alias("error"),
                       "truncated").unionByName(errors)


def detail_records(tables: DataFrame) -> DataFrame:
    """The detail lookups of a lakehouse listing, as ``table_details`` reads them; tables never looked up give none."""
    return tables.filter(F.col("detail").isNotNull() | F.col("detail_error").isNotNull()).select(
        "table_catalog", "table_schema", "table_name", "table_type", "detail.*", F.col("detail_error").alias("error"))


def _with_details(tables: DataFrame) -> DataFrame:
    """User tables of a lakehouse listing with their flattened details, from the same row."""
    listed = tables.filter(~lakehouse_system(F.col("table_catalog"), F.col("table_name")))
    record = listed.select("*", "detail.*", F.col("detail_error").alias("error"))
    flat = table_details(record.withColumn("table_catalog", F.struct(
        "table_catalog", "table_schema", "table_type", "data_source_format", "storage_path",
        (F.col("detail").isNotNull() & F.col("detail_error").isNull()).alias("looked_up"))))
    return flat.select("table_catalog.*", *[c for c in flat.columns if c not in ("table_catalog", "table_schema")])


def _has_iceberg(c: Column) -> Column:
    return F.contains(F.lower(F.coalesce(c, F.lit(""))), F.lit("iceberg"))


def read_decisions() -> list[tuple[str, Column, str | None]]:
    """(how a table can be read, when, what to mind), the first that holds; ``kind`` is the upper-cased format."""
    kind, type_ = F.col("kind"), F.col("table_type")
    return [
        ("rebuild", type_.isin("VIEW", "MATERIALIZED_VIEW", "STREAMING_TABLE"), "holds no data of its own: run its definition at the target"),
        ("at_source", type_ == "FOREIGN", "the data lives in another system: connect to that one"),
        ("iceberg_catalog", (kind == "ICEBERG") | _has_iceberg(F.col("uniform_formats")), None),
        ("delta_files", (kind == "DELTA") & type_.startswith("EXTERNAL"), None),
        ("not_known", (kind == "DELTA") & ~F.col("looked_up"), "its details were not read, so Iceberg metadata may or may not exist"),
        ("publish_or_copy", kind == "DELTA", "managed files without Iceberg metadata: publish it, or copy the table"),
        ("plain_files", kind.isin("PARQUET", "CSV", "JSON"), None),
        ("copy", F.lit(True), "no common reader for this format"),
    ]


def readable_in_place(tables: DataFrame) -> DataFrame:
    """Per user table of a lakehouse: whether another engine can read it where it lies, over which storage, and what to mind.

    The ordered decisions compile into one expression over the listing's own rows: one scan, no join.
    """
    rows = _with_details(tables).withColumn("kind", F.upper(F.coalesce("data_source_format", "format", F.lit(""))))
    scheme = F.nullif(F.lower(F.regexp_extract(F.coalesce("location", "storage_path", F.lit("")), r"^([A-Za-z][A-Za-z0-9+.-]*)://", 1)), F.lit(""))
    decision = None
    for name, holds, note in read_decisions():
        choice = F.struct(F.lit(name).alias("read_path"), F.lit(note).cast("string").alias("note"))
        holds = F.coalesce(holds, F.lit(False))
        decision = F.when(holds, choice) if decision is None else decision.when(holds, choice)
    return rows.select("table_catalog", "table_schema", "table_name", "table_type", F.col("kind").alias("format"),
                       scheme.alias("storage_scheme"), decision.alias("decision")).select("*", "decision.*").drop("decision")


def lakehouse_table_signals(tables: DataFrame, samples: int = SAMPLED_TABLES) -> DataFrame:
    """How many user tables use each lakehouse feature, with the first names; features without a table give 0.

    All features are tested in one scan. Each task keeps its own first names per feature before the
    shuffle, so a feature that every table uses costs no more than a rare one.
    """
    rows = _with_details(tables)
    type_, kind = F.coalesce("table_type", F.lit("")), F.upper(F.coalesce("data_source_format", F.lit("")))
    features = F.coalesce("table_features", F.lit(""))
    tests = {
        "managed_iceberg_tables": kind == "ICEBERG",
        "uniform_iceberg_tables": _has_iceberg(F.col("uniform_formats")),
        "external_tables": type_ == "EXTERNAL",
        "non_delta_formats": type_.isin("MANAGED", "EXTERNAL") & ~kind.isin("DELTA", "ICEBERG"),
        "shallow_clones": type_.endswith("SHALLOW_CLONE"),
        "materialized_views": type_ == "MATERIALIZED_VIEW",
        "streaming_tables": type_ == "STREAMING_TABLE",
        "foreign_tables": type_ == "FOREIGN",
        "partitioned_tables": F.col("partition_columns").isNotNull(),
        "liquid_clustering": F.col("clustering_columns").isNotNull(),
        "deletion_vectors": F.col("dv_enabled") | F.contains(features, F.lit("deletionVectors")),
        "change_data_feed": F.col("cdf_enabled") | F.contains(features, F.lit("changeDataFeed")),
        "column_mapping": F.lower("column_mapping_mode") != "none",
        "table_detail_errors": F.col("detail_error").isNotNull(),
        "identity_columns": F.contains(features, F.lit("identityColumns")),
        "generated_columns": F.contains(features, F.lit("generatedColumns")),
    }
    name = F.concat_ws(".", "table_catalog", "table_schema", "table_name").alias("name")
    matched = rows.select(name, F.explode(F.filter(F.array(*[F.when(holds, F.lit(signal)) for signal, holds in tests.items()]),
                                                   lambda s: s.isNotNull())).alias("signal"))
    per_name = matched.groupBy("signal", "name").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("signal").orderBy("name"))
    first = (per_name.withColumn("place", place).filter(F.col("place") <= samples)
             .groupBy("signal").agg(F.array_sort(F.collect_list("name")).alias("sample_objects")))
    counts = per_name.groupBy("signal").agg(F.sum("n").alias("n"))
    all_signals = tables.sparkSession.createDataFrame([(s,) for s in tests], "signal string")
    return (all_signals.join(counts, "signal", "left").join(first, "signal", "left")
            .select("signal", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
                    F.coalesce("sample_objects", F.array().cast("array<string>")).alias("sample_objects")))
