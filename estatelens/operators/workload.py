"""Statement-history aggregates: workload, fingerprints, shapes, dialect, read heat.

Inputs are *final statements* (one row per query_id, see
``functions.dedupe.final_statements``). Every operator filters to the
collection window first and aggregates with partial (map-side) aggregation,
so a warehouse holding a large share of all statements costs one pre-reduced
row per task, not a hot shuffle partition. Free text (statement text, tags)
is reduced to labels or flags inside the operator and never leaves it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.columns import count_if, not_true, utc_date
from estatelens.functions.dedupe import latest_by
from estatelens.functions.percentiles import exact_percentiles
from estatelens.operators.constructs import (
    LAKEHOUSE_CONSTRUCTS, LAKEHOUSE_TYPE_CONSTRUCTS, PREFILTERS, WAREHOUSE_CONSTRUCTS,
    construct_flag,
)
from estatelens.params import CollectionParams

# Relative accuracy of approximate percentiles: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000

# Tools recognised in free-text query tags: (label, substrings), first match
# wins, case-insensitive; anything else tagged is 'other_tagged'.
TAG_TOOL_RULES = [
    ("dbt", ("dbt",)),
    ("tableau", ("tableau",)),
    ("looker", ("looker",)),
    ("sigma", ("sigma",)),
    ("metabase", ("metabase",)),
    ("power_bi", ("power bi", "powerbi")),
    ("hex", ("hex",)),
    ("fivetran", ("fivetran",)),
    ("airbyte", ("airbyte",)),
    ("airflow", ("airflow",)),
    ("dagster", ("dagster",)),
]
OTHER_TAGGED = "other_tagged"

# Number of heaviest statement shapes kept by query_shapes.
SHAPES_KEPT = 5000
UNHASHED = "(unhashed)"
REMAINDER = "(remainder)"


def approx_pct(c: str, p: float) -> Column:
    """A value of the group within n/accuracy ranks of the nearest rank, as double."""
    return F.percentile_approx(F.col(c), F.lit(p), F.lit(PERCENTILE_ACCURACY)).cast("double")


def in_window(df: DataFrame, params: CollectionParams, ts: str = "start_time") -> DataFrame:
    return df.filter(params.in_window(F.col(ts)))


def user_statements(df: DataFrame) -> DataFrame:
    """Drop statements the client issued on its own (NULL counts as user)."""
    return df.filter(not_true("is_client_generated_statement"))


def query_workload_rollup(statements: DataFrame, params: CollectionParams) -> DataFrame:
    """Daily workload per warehouse name and statement type."""
    s = user_statements(in_window(statements, params))
    return (
        s.groupBy("warehouse_name", "query_type", utc_date("start_time").alias("usage_date"))
        .agg(
            F.count(F.lit(1)).alias("n_queries"),
            count_if(F.col("execution_status") == "SUCCESS").alias("n_succeeded"),
            F.sum("total_elapsed_time").alias("sum_elapsed_ms"),
            approx_pct("total_elapsed_time", 0.95).alias("p95_elapsed_ms"),
            F.sum("bytes_scanned").alias("sum_bytes_scanned"),
            approx_pct("bytes_scanned", 0.5).alias("p50_bytes_scanned"),
            approx_pct("bytes_scanned", 0.95).alias("p95_bytes_scanned"),
            count_if(F.col("bytes_spilled_to_local_storage") > 0).alias("n_spilled_local"),
            count_if(F.col("bytes_spilled_to_remote_storage") > 0).alias("n_spilled_remote"),
            F.sum("bytes_spilled_to_local_storage").alias("sum_bytes_spilled_local"),
            F.sum("bytes_spilled_to_remote_storage").alias("sum_bytes_spilled_remote"),
            F.sum("queued_overload_time").alias("sum_queued_overload_ms"),
        )
    )


def exact_workload_rollup(statements: DataFrame, params: CollectionParams) -> DataFrame:
    """The daily workload with exact percentiles, for groups too large for approximate ones to settle a dispute."""
    keys = ["warehouse_name", "query_type", "usage_date"]
    rollup = query_workload_rollup(statements, params)
    s = user_statements(in_window(statements, params)).withColumn("usage_date", utc_date("start_time"))
    exact = exact_percentiles(s, keys, {"p95_elapsed_ms": ("total_elapsed_time", 0.95), "p50_bytes_scanned": ("bytes_scanned", 0.5),
                                        "p95_bytes_scanned": ("bytes_scanned", 0.95)})
    same = [rollup[k].eqNullSafe(exact[k]) for k in keys]
    return rollup.join(exact, same, "left").select(*[exact[c] if c in exact.columns and c not in keys else rollup[c]
                                                     for c in rollup.columns])


def query_workload_rollup_compute(statements: DataFrame, params: CollectionParams) -> DataFrame:
    """Daily workload per compute type, warehouse id and statement type."""
    s = in_window(statements, params)
    return (
        s.groupBy("compute_type", "warehouse_id", "query_type",
                  utc_date("start_time").alias("usage_date"))
        .agg(
            F.count(F.lit(1)).alias("n_queries"),
            count_if(F.col("execution_status") == "SUCCESS").alias("n_succeeded"),
            count_if(F.col("from_result_cache")).alias("n_from_cache"),
            F.sum("total_elapsed_time").alias("sum_elapsed_ms"),
            approx_pct("total_elapsed_time", 0.95).alias("p95_elapsed_ms"),
            F.sum("bytes_scanned").alias("sum_bytes_scanned"),
            approx_pct("bytes_scanned", 0.95).alias("p95_bytes_scanned"),
            F.sum("bytes_written").alias("sum_bytes_written"),
            F.sum("rows_produced").alias("sum_rows_produced"),
            count_if(F.col("bytes_spilled_to_local_storage") > 0).alias("n_spilled"),
            F.sum("bytes_spilled_to_local_storage").alias("sum_bytes_spilled_local"),
            F.sum("queued_overload_time").alias("sum_queued_overload_ms"),
            F.sum("queued_provisioning_time").alias("sum_queued_provisioning_ms"),
        )
    )


def tag_tool(tag: Column) -> Column:
    """Tool label of a query tag by the ordered substring rules."""
    low = F.lower(tag)
    expr = None
    for label, needles in TAG_TOOL_RULES:
        cond = None
        for needle in needles:
            c = low.contains(needle)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_TAGGED)


def _fingerprint_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_queries"),
        F.countDistinct("user_name").alias("n_distinct_users"),
        F.sum("total_elapsed_time").alias("sum_elapsed_ms"),
        F.sum("bytes_scanned").alias("sum_bytes_scanned"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
    ]


def query_tag_fingerprints(statements: DataFrame, params: CollectionParams) -> DataFrame:
    """Tools inferred from query tags per warehouse and day; the tag never leaves."""
    s = user_statements(in_window(statements, params))
    s = s.filter(F.col("query_tag").isNotNull() & (F.col("query_tag") != ""))
    return (
        s.groupBy(tag_tool(F.col("query_tag")).alias("query_tag_tool"), "warehouse_name",
                  utc_date("start_time").alias("usage_date"))
        .agg(*_fingerprint_aggs())
    )


def client_app_fingerprints(statements: DataFrame, sessions: DataFrame,
                            params: CollectionParams) -> DataFrame:
    """Client software per warehouse and day, by each statement's session.

    Statements are first reduced per (session, warehouse, day, user): a very
    busy session becomes a handful of rows before the join, so the join on
    session_id carries no hot key. Users stay a key, so distinct users are
    still exact after the join.
    """
    s = user_statements(in_window(statements, params))
    per_session = (
        s.groupBy("session_id", "warehouse_name", utc_date("start_time").alias("usage_date"),
                  "user_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("total_elapsed_time").alias("elapsed"),
            F.sum("bytes_scanned").alias("scanned"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )
    apps = sessions.select("session_id", "client_application_id")
    joined = per_session.join(apps, "session_id", "left")
    return (
        joined.groupBy("client_application_id", "warehouse_name", "usage_date")
        .agg(
            F.sum("n").alias("n_queries"),
            F.countDistinct("user_name").alias("n_distinct_users"),
            F.sum("elapsed").alias("sum_elapsed_ms"),
            F.sum("scanned").alias("sum_bytes_scanned"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def client_app_fingerprints_inline(statements: DataFrame, params: CollectionParams) -> DataFrame:
    """Client application, driver and compute type per day from the statements."""
    s = in_window(statements, params)
    return (
        s.groupBy("client_application", "client_driver", "compute_type",
                  utc_date("start_time").alias("usage_date"))
        .agg(*_fingerprint_aggs())
    )


SHAPE_KEYS = ["shape_key", "query_parameterized_hash_version", "query_type", "warehouse_name"]


def query_shapes(statements: DataFrame, params: CollectionParams,
                 kept: int = SHAPES_KEPT) -> DataFrame:
    """Heaviest statement shapes; all but the ``kept`` heaviest fold into remainders.

    The top shapes come from a bounded ``orderBy.limit`` (each task keeps its
    own best ``kept``), then a broadcast of those at most ``kept`` keys tags
    every group. No global window over all groups.
    """
    s = user_statements(in_window(statements, params))
    groups = (
        s.groupBy(
            F.coalesce(F.col("query_parameterized_hash"), F.lit(UNHASHED)).alias("shape_key"),
            "query_parameterized_hash_version", "query_type", "warehouse_name",
        )
        .agg(
            F.count(F.lit(1)).alias("n_queries"),
            F.sum("total_elapsed_time").alias("sum_elapsed_ms"),
            F.sum("bytes_scanned").alias("sum_bytes_scanned"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )
    hashed = groups.filter(F.col("shape_key") != UNHASHED)
    top = (
        hashed.orderBy(
            F.col("sum_elapsed_ms").desc_nulls_last(),
            *[F.col(k).asc_nulls_first() for k in SHAPE_KEYS],
        )
        .limit(kept)
        .select(*SHAPE_KEYS, F.lit(True).alias("_top"))
    )
    cond = [hashed[k].eqNullSafe(top[k]) for k in SHAPE_KEYS]
    tagged = hashed.join(F.broadcast(top), cond, "left").select(hashed["*"], top["_top"])
    cols = SHAPE_KEYS[:1] + SHAPE_KEYS[1:] + [
        "n_shapes", "n_queries", "sum_elapsed_ms", "sum_bytes_scanned", "first_seen", "last_seen"]
    kept_rows = (
        tagged.filter(F.col("_top").isNotNull()).drop("_top")
        .unionByName(groups.filter(F.col("shape_key") == UNHASHED))
        .withColumn("n_shapes", F.lit(1).cast("bigint"))
        .select(*cols)
    )
    folded = (
        tagged.filter(F.col("_top").isNull())
        .groupBy("query_type", "warehouse_name")
        .agg(
            F.count(F.lit(1)).alias("n_shapes"),
            F.sum("n_queries").alias("n_queries"),
            F.sum("sum_elapsed_ms").alias("sum_elapsed_ms"),
            F.sum("sum_bytes_scanned").alias("sum_bytes_scanned"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("shape_key", F.lit(REMAINDER))
        .withColumn("query_parameterized_hash_version", F.lit(None).cast("int"))
        .select(*cols)
    )
    return kept_rows.unionByName(folded)


def with_construct_flags(df: DataFrame, text: str = "query_text") -> DataFrame:
    """Replace statement text by one boolean per dialect construct.

    Applied before the query_id shuffle so the (possibly 40 KB) text is
    scanned once where it is read and never travels.
    """
    t, low = F.col(text), F.col("_lower_text")
    flags = [construct_flag(t, rx, ci, low, PREFILTERS.get(name, ())).alias(f"wc_{name}")
             for name, rx, ci in WAREHOUSE_CONSTRUCTS]
    flags += [construct_flag(t, rx, ci, low, PREFILTERS.get(name, ())).alias(f"lc_{name}")
              for name, rx, ci in LAKEHOUSE_CONSTRUCTS]
    flags.append(t.isNotNull().alias("has_text"))
    keep = [c for c in df.columns if c != text]
    return df.withColumn("_lower_text", F.lower(t)).select(*keep, *flags)


def query_dialect_constructs(flagged: DataFrame, params: CollectionParams) -> DataFrame:
    """Daily count of statements using each warehouse-specific construct."""
    s = user_statements(in_window(flagged, params))
    aggs = [F.count(F.lit(1)).alias("n_queries_scanned")]
    aggs += [count_if(F.col(f"wc_{name}")).alias(f"n_{name}") for name, _, _ in WAREHOUSE_CONSTRUCTS]
    return s.groupBy(utc_date("start_time").alias("usage_date")).agg(*aggs)


def query_dialect_constructs_spark(flagged: DataFrame, params: CollectionParams) -> DataFrame:
    """Daily count of statements using each lakehouse SQL construct."""
    s = in_window(flagged, params).filter(F.col("has_text"))
    aggs = [F.count(F.lit(1)).alias("n_queries_scanned")]
    aggs += [count_if(F.col(f"lc_{name}")).alias(f"n_{name}") for name, _, _ in LAKEHOUSE_CONSTRUCTS]
    aggs += [count_if(F.col("query_type").isin(*types)).alias(f"n_{name}")
             for name, types in LAKEHOUSE_TYPE_CONSTRUCTS]
    return s.groupBy(utc_date("start_time").alias("usage_date")).agg(*aggs)


ACCESSED_OBJECTS = "array<struct<objectDomain:string,objectName:string>>"


def accessed_objects(access: DataFrame, params: CollectionParams,
                     column: str = "base_objects_accessed") -> DataFrame:
    """One row per accessed object of each access record in the window.

    Columns: query_id, pos, user_name, query_start_time, object_name,
    object_domain. Unparsable or NULL arrays give no rows.
    """
    a = (access.filter(params.in_window(F.col("query_start_time")))
               .select("query_id", "user_name", "query_start_time",
                       F.from_json(F.col(column), ACCESSED_OBJECTS).alias("objs")))
    return (
        a.select("query_id", "user_name", "query_start_time",
                 F.posexplode("objs").alias("pos", "o"))
        .select("query_id", "pos", "user_name", "query_start_time",
                F.col("o.objectName").alias("object_name"),
                F.col("o.objectDomain").alias("object_domain"))
        .filter(F.col("object_name").isNotNull())
    )


def table_read_heat(access: DataFrame, params: CollectionParams) -> DataFrame:
    """Reads per accessed object and day: reads, distinct readers, first/last read.

    Repeated deliveries of an access record are identical, so each exploded
    element is keyed by (query_id, position) and counted once. One shuffle puts
    together what a user read of an object on a day, and one sort there finds
    repeats and each reader's first read. A hot object spreads over its readers.
    """
    keys = ["object_name", "object_domain", "read_date"]
    read_date = utc_date("query_start_time")
    objs = (accessed_objects(access, params)
            .repartition("object_name", "object_domain", read_date, "user_name")
            .withColumn("read_date", read_date))
    once = latest_by(objs, [*keys, "user_name", "query_id", "pos"], [F.col("query_start_time").asc()])
    by_reader = Window.partitionBy(*keys, "user_name").orderBy("query_id", "pos")
    first_of_reader = (F.col("nth_read") == 1) & F.col("user_name").isNotNull()
    return (
        once.withColumn("nth_read", F.row_number().over(by_reader))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_reads"),
            count_if(first_of_reader).alias("n_distinct_readers"),
            F.min("query_start_time").alias("first_read"),
            F.max("query_start_time").alias("last_read"),
        )
        .select(
            F.split_part(F.col("object_name"), F.lit("."), F.lit(1)).alias("object_database"),
            F.split_part(F.col("object_name"), F.lit("."), F.lit(2)).alias("object_schema"),
            "object_name", "object_domain", "read_date", "n_reads", "n_distinct_readers",
            "first_read", "last_read",
        )
    )
