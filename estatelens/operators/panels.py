"""Dashboard queries as DataFrames over report facts.

Every panel takes the dashboard's filter state as Column predicates
(warehouses, inclusive date bounds, database, system rows hidden by default),
so the same functions serve any filter a user picks.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNATTRIBUTED = "(unattributed)"
# Above this many days the concurrency chart switches from hours to days.
HOUR_GRAIN_MAX_DAYS = 62
STORAGE_SCHEMAS_SHOWN = 18
TOP_TOOLS_SHOWN = 14
# Layers in chart order; unknown layers follow.
LAYER_ORDER = ["ingestion", "transformation", "bi_serving", "interactive", "ml_ai", "platform"]
# Statement types by query class; anything else is 'ddl / admin'.
QUERY_CLASSES = [
    ("file operation", ("PUT_FILES", "LIST_FILES", "REMOVE_FILES", "GET_FILES")),
    ("transformation", ("CREATE_TABLE_AS_SELECT", "MERGE", "INSERT", "UPDATE", "DELETE", "COPY",
                        "UNLOAD", "TRUNCATE_TABLE", "MULTI_TABLE_INSERT")),
    ("read", ("SELECT", "EXPLAIN", "WITH")),
    ("metadata / session", ("SHOW", "DESCRIBE", "USE", "ALTER_SESSION", "COMMIT",
                            "BEGIN_TRANSACTION", "ROLLBACK", "GET_RESULT", "SET", "UNSET")),
]
OTHER_CLASS = "ddl / admin"


@dataclasses.dataclass(frozen=True)
class Filters:
    """Dashboard filter state; the defaults show everything but system rows."""

    warehouses: tuple[str, ...] = ()
    start: dt.date | None = None
    end: dt.date | None = None
    database: str | None = None
    include_system: bool = False

    def warehouse(self, c: Column) -> Column:
        return c.isin(*self.warehouses) if self.warehouses else F.lit(True)

    def dates(self, c: Column) -> Column:
        cond = F.lit(True)
        if self.start:
            cond = cond & (c >= F.lit(self.start.isoformat()).cast("date"))
        if self.end:
            cond = cond & (c <= F.lit(self.end.isoformat()).cast("date"))
        return cond

    def db(self, c: Column) -> Column:
        if self.database is None:
            return F.lit(True)
        if self.database == UNATTRIBUTED:
            return c.isNull()
        return c == self.database

    def system(self, is_system: Column) -> Column:
        return F.lit(True) if self.include_system else ~F.coalesce(is_system, F.lit(False))


DEFAULT = Filters()


def day_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def panel_window(spend: DataFrame, workload: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """First and last active day and the inclusive length."""
    days = (spend.filter(f.warehouse(F.col("warehouse_name")) & f.dates(F.col("usage_date")))
                 .select("usage_date")
                 .unionAll(workload.filter(f.warehouse(F.col("warehouse_name"))
                                           & f.dates(F.col("usage_date"))).select("usage_date")))
    agg = days.agg(F.min("usage_date").alias("lo"), F.max("usage_date").alias("hi"))
    return agg.select(day_text(F.col("lo")).alias("window_start"),
                      day_text(F.col("hi")).alias("window_end"),
                      (F.datediff("hi", "lo") + 1).cast("bigint").alias("window_days"))


def panel_warehouses(spend: DataFrame, workload: DataFrame, concurrency: DataFrame) -> DataFrame:
    """Warehouses named by any fact, with credits where spend knows them."""
    names = (spend.select("warehouse_name", F.col("credits_used").alias("credits"),
                          F.lit(1).alias("has_spend"))
             .unionByName(workload.select("warehouse_name", F.lit(None).cast("double").alias("credits"),
                                          F.lit(0).alias("has_spend")))
             .unionByName(concurrency.select("warehouse_name",
                                             F.lit(None).cast("double").alias("credits"),
                                             F.lit(0).alias("has_spend")))
             .filter(F.col("warehouse_name").isNotNull()))
    return (names.groupBy("warehouse_name")
            .agg(F.sum("credits").alias("credits"))
            .orderBy(F.col("credits").desc_nulls_last(), F.col("warehouse_name").asc()))


def _sizing_rows(sizing: DataFrame, f: Filters) -> DataFrame:
    return sizing.filter(f.system(F.col("is_system")) & f.db(F.col("table_catalog")))


def panel_databases(sizing: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    name = F.coalesce("table_catalog", F.lit(UNATTRIBUTED))
    return (_sizing_rows(sizing, f).groupBy(name.alias("table_catalog"))
            .agg(F.sum("active_bytes").alias("active_bytes"))
            .orderBy(F.col("active_bytes").desc_nulls_last(), F.col("table_catalog").asc()))


BYTE_CLASSES = [("active", "active_bytes"), ("time_travel", "time_travel_bytes"),
                ("failsafe", "failsafe_bytes"), ("retained_for_clone", "retained_for_clone_bytes")]


def _storage(rows: DataFrame, name: Column) -> DataFrame:
    total = sum((F.coalesce(F.col(c), F.lit(0)) for _, c in BYTE_CLASSES), F.lit(0))
    return rows.groupBy(name.alias("name")).agg(
        *[F.sum(c).alias(out) for out, c in BYTE_CLASSES],
        F.sum(total).cast("bigint").alias("total"), F.count(F.lit(1)).alias("tables"))


def storage_by_database(sizing: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    return (_storage(_sizing_rows(sizing, f), F.coalesce("table_catalog", F.lit(UNATTRIBUTED)))
            .orderBy(F.col("total").desc_nulls_last(), F.col("name").asc()))


def storage_by_schema(sizing: DataFrame, f: Filters = DEFAULT,
                      shown: int = STORAGE_SCHEMAS_SHOWN) -> DataFrame:
    name = F.concat(F.coalesce("table_catalog", F.lit(UNATTRIBUTED)), F.lit("."),
                    F.coalesce("table_schema", F.lit(UNATTRIBUTED)))
    return (_storage(_sizing_rows(sizing, f), name)
            .orderBy(F.col("total").desc_nulls_last(), F.col("name").asc()).limit(shown))


def spend_daily(spend: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Always all days: this is the chart on which a user picks the dates."""
    s = spend.filter(f.warehouse(F.col("warehouse_name")))
    return (s.groupBy(day_text(F.col("usage_date")).alias("day"), "warehouse_name")
            .agg(F.sum("credits_used").alias("credits"))
            .orderBy(F.col("day").asc(), F.col("warehouse_name").asc_nulls_last()))


def _joined_distinct(c: str) -> Column:
    return F.array_join(F.array_sort(F.collect_set(c)), ", ")


def spend_layers(layers: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """DBUs and cost per (layer, method) with the products and statuses behind them."""
    l = layers.filter(f.dates(F.col("usage_date")))
    if "extract_status" not in l.columns:
        l = l.withColumn("extract_status", F.lit("complete"))
    return (l.groupBy("layer", "method")
            .agg(F.sum("dbus").alias("dbus"), F.sum("list_cost").alias("list_cost"),
                 _joined_distinct("billing_origin_product").alias("products"),
                 _joined_distinct("extract_status").alias("extract_status"))
            .orderBy("layer", "method"))


def query_class(query_type: Column) -> Column:
    expr = None
    for label, types in QUERY_CLASSES:
        cond = query_type.isin(*types)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_CLASS)


def workload_points(workload: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    w = workload.filter(f.warehouse(F.col("warehouse_name")) & f.dates(F.col("usage_date")))
    return (w.groupBy("warehouse_name", "query_type", query_class(F.col("query_type")).alias("query_class"))
            .agg(F.sum("n_queries").alias("n_queries"), F.sum("sum_elapsed_ms").alias("elapsed_ms"),
                 F.sum("sum_bytes_scanned").alias("bytes_scanned"),
                 F.sum("n_spilled_remote").alias("n_spilled_remote"),
                 F.sum("sum_queued_overload_ms").alias("queued_ms"))
            .filter(F.col("n_queries") > 0))


def symlog(c: Column) -> Column:
    """sign(v) * log10(1 + |v|): a log scale that keeps zero and sign."""
    v = c.cast("double")
    return F.signum(v) * F.log10(F.lit(1.0) + F.abs(v))


def symlog_inverse(c: Column) -> Column:
    return F.signum(c) * (F.pow(F.lit(10.0), F.abs(c)) - F.lit(1.0))


def workload_symlog(points: DataFrame) -> DataFrame:
    return points.select("warehouse_name", "query_type", symlog(F.col("bytes_scanned")).alias("x"),
                         symlog(F.col("elapsed_ms")).alias("y"), "n_queries")


def concurrency_series(concurrency: DataFrame, window_days: int, f: Filters = DEFAULT) -> DataFrame:
    c = concurrency.filter(f.warehouse(F.col("warehouse_name"))
                           & f.dates(F.to_date("hour_start")))
    fmt = "yyyy-MM-dd HH:00" if window_days <= HOUR_GRAIN_MAX_DAYS else "yyyy-MM-dd"
    return (c.groupBy(F.date_format("hour_start", fmt).alias("t"), "warehouse_name")
            .agg(F.max("peak_concurrent_queries").alias("peak"),
                 F.avg("avg_concurrent_queries").alias("avg_c")))


def queued_overload(workload: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    w = workload.filter(f.warehouse(F.col("warehouse_name")) & f.dates(F.col("usage_date")))
    return (w.groupBy(day_text(F.col("usage_date")).alias("day"), "warehouse_name")
            .agg(F.sum("sum_queued_overload_ms").alias("queued_ms"))
            .orderBy(F.col("day").asc(), F.col("warehouse_name").asc_nulls_last()))


def dialect_rate(constructs: DataFrame) -> DataFrame:
    rate = (F.col("n_queries_matched").cast("double")
            / F.nullif(F.col("n_queries_scanned"), F.lit(0)).cast("double"))
    return (constructs.select("construct", "n_queries_matched", "n_queries_scanned",
                              rate.alias("match_rate"))
            .orderBy(F.col("match_rate").desc_nulls_last(), F.col("construct").asc()))


def feature_listing(inventory: DataFrame) -> DataFrame:
    return (inventory.select("category", F.col("signal").alias("feature"),
                             F.col("status").alias("observation_status"), "count", "lower_bound",
                             "unknown_reason",
                             F.array_join("sample_objects", ", ").alias("sample_objects"))
            .orderBy("category", "feature"))


def ingestion_by_database(inventory: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    i = inventory.filter(f.db(F.col("table_catalog")))
    return (i.groupBy(F.coalesce("table_catalog", F.lit(UNATTRIBUTED)).alias("name"), "load_method")
            .agg(F.sum("bytes_loaded").alias("bytes_loaded"), F.sum("n_files").alias("files"),
                 F.sum("rows_loaded").alias("rows_loaded"), F.count(F.lit(1)).alias("tables"))
            .orderBy("name", "load_method"))


def ingestion_panel(by_database: DataFrame) -> DataFrame:
    """Per database: loaded bytes by method, or tables written when no bytes are known."""
    w_all = Window.partitionBy()
    w_name = Window.partitionBy("name")
    use_bytes = F.max((F.col("bytes_loaded") > 0).cast("int")).over(w_all) == 1
    value = F.when(use_bytes, F.col("bytes_loaded")).otherwise(F.col("tables")).cast("bigint")
    d = by_database.select("name", "load_method", value.alias("value"), "files", "rows_loaded")
    return (d.select("name", "load_method", "value",
                     F.sum("files").over(w_name).alias("files"),
                     F.sum("rows_loaded").over(w_name).alias("rows_loaded"),
                     F.sum("value").over(w_name).alias("_total"))
            .orderBy(F.col("_total").desc_nulls_last(), "name", "load_method")
            .drop("_total"))


def top_tools(tools: DataFrame, shown: int = TOP_TOOLS_SHOWN) -> DataFrame:
    return (tools.orderBy(F.col("n_events").desc_nulls_last(), F.col("tool").asc(),
                          F.col("detection_method").asc())
            .limit(shown)
            .select("tool", "detection_method", "confidence", "n_events", "n_distinct_users",
                    "sum_elapsed_ms"))


def spend_layers_panel(layers_rows: DataFrame) -> DataFrame:
    """Billed and estimated DBUs per layer in chart order, with a coverage floor flag."""
    pos = F.array_position(F.array(*[F.lit(x) for x in LAYER_ORDER]), F.col("layer"))
    order = F.when(pos > 0, pos).otherwise(F.lit(len(LAYER_ORDER) + 1))
    per = (layers_rows.groupBy("layer")
           .agg(F.coalesce(F.sum(F.when(F.col("method") == "billed", F.col("dbus"))), F.lit(0.0)).alias("billed"),
                F.coalesce(F.sum(F.when(F.col("method") == "estimated", F.col("dbus"))), F.lit(0.0)).alias("estimated"),
                F.sum(F.coalesce("list_cost", F.lit(0.0))).alias("cost"),
                F.max(F.col("list_cost").isNotNull()).alias("has_cost"),
                F.array_remove(F.array_sort(F.array_distinct(F.flatten(F.collect_list(
                    F.split(F.coalesce(F.col("products"), F.lit("")), ", "))))), "").alias("_p"),
                F.max((F.col("extract_status") != "complete").cast("int")).alias("_incomplete"),
                F.min(order).alias("_order")))
    floor = F.max("_incomplete").over(Window.partitionBy()) == 1
    return (per.select("layer", "billed", "estimated", (F.col("billed") + F.col("estimated")).alias("dbus"),
                       "cost", "has_cost", F.array_join("_p", ", ").alias("products"),
                       floor.alias("floor"), "_order")
            .orderBy("_order", "layer").drop("_order"))


def pivot_long(df: DataFrame, key: str, series: str, value: str,
               series_values: Sequence[str] | None = None) -> DataFrame:
    """Long (key, series, value) rows to one row per key, one summed column per series."""
    g = df.groupBy(key)
    p = g.pivot(series, list(series_values)) if series_values is not None else g.pivot(series)
    return p.agg(F.sum(value)).orderBy(key)


def dashboard(spend: DataFrame, workload: DataFrame, concurrency: DataFrame, layers: DataFrame, sizing: DataFrame,
              ingestion: DataFrame, window_days: int, f: Filters = DEFAULT) -> DataFrame:
    """The main panels under one filter state, as (panel, name, series, value).

    The filters restrict the facts' rows; each panel then follows its own rules, and one that has no
    rows left gives none.
    """
    shown = {
        "spend_daily": (spend_daily(spend, f), "day", F.col("warehouse_name"), "credits"),
        "queued_overload": (queued_overload(workload, f), "day", F.col("warehouse_name"), "queued_ms"),
        "concurrency_series": (concurrency_series(concurrency, window_days, f), "t", F.col("warehouse_name"), "peak"),
        "workload_points": (workload_points(workload, f), "warehouse_name", F.col("query_type"), "n_queries"),
        "spend_layers": (spend_layers(layers, f), "layer", F.col("method"), "dbus"),
        "storage_by_database": (storage_by_database(sizing, f), "name", F.lit("tables"), "tables"),
        "ingestion_by_database": (ingestion_by_database(ingestion, f), "name", F.col("load_method"), "bytes_loaded"),
    }
    rows = [df.select(F.lit(panel).alias("panel"), F.col(name).alias("name"), series.alias("series"), F.col(value).cast("double").alias("value"))
            for panel, (df, name, series, value) in shown.items()]
    return functools.reduce(DataFrame.unionByName, rows)
