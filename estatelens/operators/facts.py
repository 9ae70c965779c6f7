"""Report facts: fixed-shape tables built from evidence, with coverage status.

Each fact takes evidence DataFrames (outputs of the evidence operators) and a
:class:`Coverage`. Dimension lookups (warehouse names) are reduced to one row
per key before joining; adaptive execution broadcasts them when their measured
size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators.catalog import is_system
from estatelens.operators.constructs import lakehouse_names, warehouse_names
from estatelens.operators.coverage_status import ALL_COMPLETE, Coverage
from estatelens.params import CollectionParams

# Platform products by layer; any other product is 'platform'.
PRODUCT_LAYERS = {
    "ingestion": ("DLT", "LAKEFLOW_CONNECT"),
    "transformation": ("JOBS",),
    "bi_serving": ("SQL",),
    "interactive": ("ALL_PURPOSE", "INTERACTIVE", "NOTEBOOKS"),
    "ml_ai": ("MODEL_SERVING", "VECTOR_SEARCH", "AI_FUNCTIONS", "AI_GATEWAY", "AI_RUNTIME",
              "GENIE", "FOUNDATION_MODEL_TRAINING", "AGENT_EVALUATION", "AGENT_BRICKS",
              "SUPERVISOR_AGENT", "ONLINE_TABLES", "FEATURE_STORE"),
}
OTHER_LAYER = "platform"
# Statement types that write; their share of a SQL warehouse's elapsed time
# moves that share of its DBUs from BI serving to transformation.
WRITE_STATEMENTS = ("INSERT", "MERGE", "UPDATE", "DELETE", "COPY", "CREATE",
                    "CREATE_TABLE_AS_SELECT", "REPLACE", "REFRESH", "TRUNCATE")
SERVERLESS_PRODUCTS = ("JOBS", "INTERACTIVE", "ALL_PURPOSE")
SYSTEM_LINEAGE_CATALOGS = ("system", "samples", "hive_metastore", "__databricks_internal")


def _with_status(df: DataFrame, name: str, status: Column) -> DataFrame:
    return df.withColumn(name, status)


def warehouse_names_by_id(metering: DataFrame) -> DataFrame:
    """(warehouse_id, metered_name): the smallest name metering gives an id.

    One row per warehouse. Not hinted: adaptive execution measures it at run
    time and broadcasts it only when it is actually under the broadcast
    threshold, without a separate job to count it first.
    """
    return (metering.filter(F.col("warehouse_id").isNotNull())
                    .groupBy("warehouse_id").agg(F.min("warehouse_name").alias("metered_name")))


STORAGE_CLASSES = ["active_bytes", "time_travel_bytes", "failsafe_bytes", "retained_for_clone_bytes"]


def sizing(tables: DataFrame, coverage: Coverage = ALL_COMPLETE,
           storage: DataFrame | None = None) -> DataFrame:
    """Per-table rows, bytes, retention, and storage byte classes when measured.

    Without storage evidence the byte classes are NULL (unknown, never 0).
    Storage metrics are keyed by table id but joined by name, and one name
    can have several ids (dropped and recreated tables): they are summed per
    name first, so the join cannot fan out.
    """
    t = tables.filter(F.col("deleted").isNull()
                      & F.col("table_type").isin("BASE TABLE", "MATERIALIZED VIEW"))
    keys = ["table_catalog", "table_schema", "table_name"]
    if storage is not None:
        per_name = storage.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in STORAGE_CLASSES])
        t = t.join(per_name, keys, "left")
        classes = [F.col(c) for c in STORAGE_CLASSES]
        storage_status = coverage.lit("table_storage_metrics")
    else:
        classes = [F.lit(None).cast("bigint").alias(c) for c in STORAGE_CLASSES]
        storage_status = coverage.lit("table_storage_metrics", missing="unavailable")
    return t.select(
        "table_id", *keys, "table_type", "row_count", "bytes", *classes,
        "retention_time", is_system(F.col("table_catalog")).alias("is_system"),
        coverage.lit("tables").alias("tables_extract_status"),
        storage_status.alias("storage_extract_status"),
    )


def spend_profile(metering_window: DataFrame, coverage: Coverage = ALL_COMPLETE) -> DataFrame:
    """Daily credits per warehouse: total, compute, cloud services."""
    return (
        metering_window.groupBy("warehouse_name", F.to_date("start_time").alias("usage_date"))
        .agg(F.sum("credits_used").alias("credits_used"),
             F.sum("credits_used_compute").alias("credits_used_compute"),
             F.sum("credits_used_cloud_services").alias("credits_used_cloud_services"))
        .withColumn("metering_extract_status", coverage.lit("warehouse_metering_history"))
    )


def _dbu_rows(billing_daily: DataFrame) -> DataFrame:
    return billing_daily.filter(F.upper(F.coalesce("usage_unit", F.lit("DBU"))) == "DBU")


def spend_profile_billing(billing_daily: DataFrame, metering: DataFrame,
                          coverage: Coverage = ALL_COMPLETE) -> DataFrame:
    """Daily DBUs and list cost per resolved warehouse or product name."""
    names = warehouse_names_by_id(metering)
    b = _dbu_rows(billing_daily).join(names, "warehouse_id", "left")
    product = F.col("billing_origin_product")
    name = F.coalesce(
        F.col("metered_name"), F.col("warehouse_id"),
        F.when(F.col("is_serverless") & product.isin(*SERVERLESS_PRODUCTS),
               F.lit("serverless compute")),
        F.lower(product))
    dbus = F.sum("usage_quantity").cast("double")
    return (
        b.groupBy(name.alias("warehouse_name"), "usage_date")
        .agg(dbus.alias("credits_used"), dbus.alias("credits_used_compute"),
             F.lit(0.0).alias("credits_used_cloud_services"),
             F.sum("list_cost").cast("double").alias("list_cost"),
             F.min(product).alias("billing_origin_product"))
        .withColumn("metering_extract_status", coverage.lit("billing_usage_daily"))
    )


def product_layer(product: Column) -> Column:
    expr = None
    for layer, products in PRODUCT_LAYERS.items():
        cond = product.isin(*products)
        expr = F.when(cond, layer) if expr is None else expr.when(cond, layer)
    return expr.otherwise(OTHER_LAYER)


def write_shares(rollup_compute: DataFrame) -> DataFrame:
    """(warehouse_id, usage_date, share) of elapsed time spent in write statements."""
    writes = F.upper(F.col("query_type")).isin(*WRITE_STATEMENTS)
    per_day = (rollup_compute.filter(F.col("warehouse_id").isNotNull())
               .groupBy("warehouse_id", "usage_date")
               .agg(F.sum(F.when(writes, F.col("sum_elapsed_ms")).otherwise(0)).alias("w"),
                    F.sum("sum_elapsed_ms").alias("total")))
    share = F.col("w").cast("double") / F.col("total").cast("double")
    return (per_day.filter(F.col("total") > 0)
                   .select("warehouse_id", "usage_date", share.alias("share"))
                   .filter(F.col("share") > 0))


def spend_by_layer(billing_daily: DataFrame, rollup_compute: DataFrame,
                   coverage: Coverage = ALL_COMPLETE) -> DataFrame:
    """Daily DBUs and cost per layer and product; SQL DBUs split by write-time share.

    A SQL warehouse-day with write share s keeps (1 - s) of its DBUs in BI
    serving and moves s to transformation, both marked 'estimated'; rows with
    no share stay 'billed'. Shares come only from a complete rollup. Each
    usage row becomes one or two rows through ``explode`` (one pass, no
    second scan), and the split preserves totals.
    """
    product = F.upper(F.coalesce("billing_origin_product", F.lit("UNKNOWN")))
    b = _dbu_rows(billing_daily).select(
        "usage_date", "warehouse_id", product.alias("product"),
        F.col("usage_quantity").cast("double").alias("q"),
        F.col("list_cost").cast("double").alias("c"))
    if coverage.status("query_workload_rollup_compute") == "complete":
        # One row per warehouse-day; adaptive execution broadcasts it when small.
        b = b.join(write_shares(rollup_compute), ["warehouse_id", "usage_date"], "left")
    else:
        b = b.withColumn("share", F.lit(None).cast("double"))
    layer = product_layer(F.col("product"))
    split = (F.col("product") == "SQL") & F.col("share").isNotNull()
    s = F.col("share")
    tf_q, tf_c = F.col("q") * s, F.col("c") * s
    parts = F.when(split, F.array(
        F.struct(layer.alias("layer"), F.lit("estimated").alias("method"),
                 (F.col("q") - tf_q).alias("q"), (F.col("c") - tf_c).alias("c"),
                 (s < 1).alias("keep")),
        F.struct(F.lit("transformation").alias("layer"), F.lit("estimated").alias("method"),
                 tf_q.alias("q"), tf_c.alias("c"), F.lit(True).alias("keep")),
    )).otherwise(F.array(
        F.struct(layer.alias("layer"), F.lit("billed").alias("method"), F.col("q").alias("q"),
                 F.col("c").alias("c"), F.lit(True).alias("keep"))))
    rows = (b.select("usage_date", "product", F.explode(parts).alias("p"))
             .filter(F.col("p.keep")))
    return (rows.groupBy("usage_date", F.col("p.layer").alias("layer"),
                         F.col("product").alias("billing_origin_product"),
                         F.col("p.method").alias("method"))
                .agg(F.sum("p.q").alias("dbus"), F.sum("p.c").alias("list_cost")))


def ingestion_inventory(copy_daily: DataFrame, params: CollectionParams,
                        coverage: Coverage = ALL_COMPLETE) -> DataFrame:
    """Per target table and load method: active days, files, rows, bytes, first/last."""
    loaded = copy_daily.filter(F.col("load_status") == "loaded")
    keys = ["table_catalog", "table_schema", "table_name", "load_method"]
    return (
        loaded.groupBy(*keys)
        .agg(F.countDistinct("load_date").alias("n_days_with_writes"),
             F.sum("n_files").alias("n_files"),
             F.sum("rows_loaded").alias("rows_loaded"),
             F.sum("bytes_loaded").alias("bytes_loaded"),
             F.min("first_load_time").alias("first_load_time"),
             F.max("last_load_time").alias("last_load_time"))
        .select(*keys, "n_days_with_writes", "n_files", "rows_loaded", "bytes_loaded",
                (F.col("n_files").cast("double")
                 / F.greatest(F.lit(1), F.col("n_days_with_writes")).cast("double"))
                .alias("files_per_observed_day"),
                "first_load_time", "last_load_time",
                params.start_lit.alias("window_start"), params.end_lit.alias("window_end"),
                coverage.lit("copy_history").alias("extract_status"))
    )


def ingestion_from_lineage(lineage_rollup: DataFrame) -> DataFrame:
    """Tables written according to lineage, per writing entity type; volumes unknown."""
    target = F.col("target_table_full_name")
    l = lineage_rollup.filter(
        target.isNotNull()
        & ~F.split_part(target, F.lit("."), F.lit(1)).isin(*SYSTEM_LINEAGE_CATALOGS))
    unknown = F.lit(None).cast("bigint")
    return (
        l.groupBy(target.alias("target_table_full_name"),
                  F.coalesce("entity_type", F.lit("unattributed")).alias("entity_type"))
        .agg(F.max("n_active_days").alias("n_active_days"),
             F.sum("n_events").alias("n_events"),
             F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
        .select("target_table_full_name", "entity_type",
                *[F.split_part(target, F.lit("."), F.lit(i)).alias(n)
                  for i, n in ((1, "table_catalog"), (2, "table_schema"), (3, "table_name"))],
                "n_active_days", "n_events", "first_seen", "last_seen",
                unknown.alias("n_files"), unknown.alias("rows_loaded"),
                unknown.alias("bytes_loaded"))
    )


def concurrency_profile(concurrency: DataFrame, coverage: Coverage = ALL_COMPLETE) -> DataFrame:
    return concurrency.select(
        "warehouse_name", "hour_start", F.col("peak").alias("peak_concurrent_queries"),
        F.col("avg").alias("avg_concurrent_queries"), "busy_seconds",
        coverage.lit("query_concurrency").alias("extract_status"))


def concurrency_profile_named(peaks: DataFrame, metering: DataFrame,
                              coverage: Coverage = ALL_COMPLETE) -> DataFrame:
    names = warehouse_names_by_id(metering)
    return peaks.join(names, "warehouse_id", "left").select(
        "warehouse_id", F.coalesce("metered_name", "warehouse_id").alias("warehouse_name"),
        "hour_start", F.col("peak").alias("peak_concurrent_queries"), "n_started",
        F.lit(None).cast("double").alias("avg_concurrent_queries"),
        F.lit(None).cast("double").alias("busy_seconds"),
        coverage.lit("query_concurrency_peak").alias("extract_status"))


def _tool_aggs() -> list[Column]:
    return [F.sum("n_queries").alias("n_events"),
            F.max("n_distinct_users").alias("n_distinct_users"),
            F.sum("sum_elapsed_ms").alias("sum_elapsed_ms"),
            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]


def tool_fingerprints(client_apps: DataFrame, tags: DataFrame, params: CollectionParams,
                      coverage: Coverage = ALL_COMPLETE) -> DataFrame:
    """Tools from client software (high confidence) and query tags (medium).

    Distinct users are the busiest day's count: a floor, since daily
    distinct counts do not add up.
    """
    apps = client_apps.select(
        F.coalesce("client_application_id", F.lit("(unknown client)")).alias("tool"),
        F.lit("client_application").alias("detection_method"),
        F.lit("high").alias("confidence"),
        "n_queries", "n_distinct_users", "sum_elapsed_ms", "first_seen", "last_seen")
    tagged = tags.select(
        F.col("query_tag_tool").alias("tool"), F.lit("query_tag").alias("detection_method"),
        F.lit("medium").alias("confidence"),
        "n_queries", "n_distinct_users", "sum_elapsed_ms", "first_seen", "last_seen")
    status = {"client_application": coverage.lit("client_app_fingerprints"),
              "query_tag": coverage.lit("query_tag_fingerprints")}
    return (
        apps.unionByName(tagged)
        .groupBy("tool", "detection_method", "confidence").agg(*_tool_aggs())
        .select("tool", "detection_method", "confidence", "n_events", "n_distinct_users",
                "sum_elapsed_ms", "first_seen", "last_seen",
                params.start_lit.alias("window_start"), params.end_lit.alias("window_end"),
                F.when(F.col("detection_method") == "query_tag", status["query_tag"])
                 .otherwise(status["client_application"]).alias("extract_status"))
    )


def tool_fingerprints_inline(client_inline: DataFrame) -> DataFrame:
    """Tools from the statements' own client columns, with a fallback label."""
    app, drv, ct = F.col("client_application"), F.col("client_driver"), F.col("compute_type")
    tool = F.coalesce(app, F.split_part(drv, F.lit(","), F.lit(1)),
                      F.concat(F.lower(ct), F.lit(" (no client tag)")))
    method = (F.when(app.isNotNull(), "query_history.client_application")
               .when(drv.isNotNull(), "query_history.client_driver")
               .otherwise("query_history.compute_type"))
    confidence = F.when(app.isNotNull(), "high").otherwise("medium")
    return (client_inline.groupBy(tool.alias("tool"), method.alias("detection_method"),
                                  confidence.alias("confidence"))
            .agg(*_tool_aggs()))


def _long_counts(daily: DataFrame, names: list[str]) -> DataFrame:
    """Sum each n_<name> column over days and turn the one row into one row per name."""
    totals = daily.agg(*[F.coalesce(F.sum(f"n_{n}"), F.lit(0)).cast("bigint").alias(n)
                         for n in names])
    return totals.unpivot([], names, "construct", "n_queries_matched")


def dialect_constructs(daily: DataFrame, coverage: Coverage = ALL_COMPLETE) -> DataFrame:
    """One row per warehouse construct over the window, with the scanned total."""
    names = warehouse_names()
    totals = daily.agg(
        *[F.coalesce(F.sum(f"n_{n}"), F.lit(0)).cast("bigint").alias(n) for n in names],
        F.coalesce(F.sum("n_queries_scanned"), F.lit(0)).cast("bigint").alias("_scanned"))
    return (totals.unpivot(["_scanned"], names, "construct", "n_queries_matched")
            .select("construct", "n_queries_matched",
                    F.col("_scanned").alias("n_queries_scanned"),
                    coverage.lit("query_dialect_constructs").alias("extract_status")))


def dialect_constructs_spark(daily: DataFrame, coverage: Coverage = ALL_COMPLETE) -> DataFrame:
    """One row per lakehouse construct over the window."""
    return _long_counts(daily, lakehouse_names()).withColumn(
        "dialect_extract_status", coverage.lit("query_dialect_constructs_spark"))


def workload_rollup_fact(rollup: DataFrame, coverage: Coverage = ALL_COMPLETE) -> DataFrame:
    return rollup.withColumn("extract_status", coverage.lit("query_workload_rollup"))


def workload_rollup_compute_fact(rollup_compute: DataFrame, metering: DataFrame,
                                 coverage: Coverage = ALL_COMPLETE) -> DataFrame:
    """Compute-keyed rollup in the shared workload shape, with a resolved name."""
    names = warehouse_names_by_id(metering)
    r = rollup_compute.join(names, "warehouse_id", "left")
    ct = F.col("compute_type")
    name = F.coalesce("metered_name", "warehouse_id",
                      F.when(ct == "SERVERLESS", F.lit("serverless")), ct, F.lit("unknown"))
    null_long = F.lit(None).cast("bigint")
    return (
        r.groupBy(name.alias("warehouse_name"),
                  F.coalesce("query_type", F.lit("OTHER")).alias("query_type"), "usage_date")
        .agg(F.sum("n_queries").alias("n_queries"), F.sum("n_succeeded").alias("n_succeeded"),
             F.sum("sum_elapsed_ms").alias("sum_elapsed_ms"),
             F.max("p95_elapsed_ms").alias("p95_elapsed_ms"),
             F.sum("sum_bytes_scanned").alias("sum_bytes_scanned"),
             F.sum("n_spilled").alias("n_spilled_local"),
             F.sum("sum_bytes_spilled_local").alias("sum_bytes_spilled_local"),
             F.sum("sum_queued_overload_ms").alias("sum_queued_overload_ms"))
        .select("warehouse_name", "query_type", "usage_date", "n_queries", "n_succeeded",
                "sum_elapsed_ms", "p95_elapsed_ms", "sum_bytes_scanned", "n_spilled_local",
                null_long.alias("n_spilled_remote"), "sum_bytes_spilled_local",
                null_long.alias("sum_bytes_spilled_remote"), "sum_queued_overload_ms",
                coverage.lit("query_workload_rollup_compute").alias("extract_status"))
    )


def query_shapes_fact(shapes: DataFrame, coverage: Coverage = ALL_COMPLETE) -> DataFrame:
    return shapes.withColumn("extract_status", coverage.lit("query_shapes"))


def workload_profile(concurrency: DataFrame, metering_window: DataFrame,
                     coverage: Coverage = ALL_COMPLETE) -> DataFrame:
    """Warehouse-hour load next to that hour's credits; credits unknown without metering."""
    credits = (metering_window
               .groupBy("warehouse_name", F.date_trunc("hour", "start_time").alias("hour_start"))
               .agg(F.sum("credits_used").alias("credits_used")))
    metering_status = coverage.status("warehouse_metering_history")
    out = concurrency.join(credits, ["warehouse_name", "hour_start"], "left")
    return out.select(
        "warehouse_name", "hour_start",
        F.col("peak").alias("peak_concurrent_queries"),
        F.col("avg").alias("avg_concurrent_queries"), "busy_seconds",
        (F.col("credits_used") if metering_status == "complete"
         else F.lit(None).cast("double")).alias("credits_used"),
        coverage.lit("query_concurrency").alias("load_extract_status"),
        F.lit(metering_status).cast("string").alias("metering_extract_status"))
