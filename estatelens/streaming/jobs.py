"""Streaming maintenance of hourly workload counts and object read heat.

Both streams read their history table as files arrive, in file order, and use
``foreachBatch`` to:

1. upsert the batch into a landed table keyed by its natural key (the final
   state of a statement, or one row per access element), partitioned by
   date; and
2. recompute the result only for the date partitions the batch touched,
   replacing exactly those partitions of the result table.

A late row therefore updates its own (old) hour, and a repeated delivery
replaces rather than adds. Spark's checkpoint records which files were
consumed; if a batch is replayed after a failure, both steps are upserts, so
the tables end the same. Distinct counts, which streaming aggregation cannot
keep, are recomputed from the landed rows of the touched dates.

A batch rewrites every date it touches, so its size is set by bytes: a backlog of
many small files is merged once, not once per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.columns import utc_date
from estatelens.functions.dedupe import final_statements
from estatelens.operators import workload
from estatelens.params import CollectionParams
from estatelens.plans import landing
from estatelens.plans.context import JobContext
from estatelens.session import new_run_folder
from estatelens.sources.schemas import SOURCE_SCHEMAS

HOURLY_WORKLOAD = (
    "warehouse_name string, window_start timestamp, n_queries bigint, n_failed bigint, sum_elapsed_ms bigint, start_date date")
READ_HEAT = (
    "object_name string, object_domain string, read_date date, n_reads bigint, n_distinct_readers bigint, "
    "first_read timestamp, last_read timestamp, start_date date")
STREAM_STATEMENT_COLUMNS = ["query_id", "warehouse_name", "start_time", "end_time",
                            "execution_status", "total_elapsed_time"]
BATCH_BYTES = 1 << 30  # of files, unless a caller states a number of files


def hourly_workload(statements: DataFrame) -> DataFrame:
    """Per (warehouse, hour): distinct statements, failed ones, elapsed ms (final states)."""
    s = final_statements(statements)
    return (s.groupBy("warehouse_name", F.date_trunc("hour", "start_time").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_queries"),
                 F.count(F.when(F.col("execution_status") == "FAIL", 1)).alias("n_failed"),
                 F.sum("total_elapsed_time").alias("sum_elapsed_ms")))


def _read(spark: SparkSession, stream_src: str, schema, files_per_batch: int | None) -> DataFrame:
    """Stream the files of a table: a folder of files, or one file picked from its folder."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if any(ch in stream_src for ch in "*?[{"):
        return reader.parquet(stream_src)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(stream_src)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(stream_src)
    parent, name = stream_src.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_workload_stream(spark: SparkSession, stream_src: str, out: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Consume statement files under ``stream_src`` until none are left; return the result table."""
    landed, result = f"{out}/landed_statements", f"{out}/hourly_workload"
    stream = _read(spark, stream_src, SOURCE_SCHEMAS["query_history"], files_per_batch) \
        .select(*STREAM_STATEMENT_COLUMNS)

    def batch(df: DataFrame, epoch: int) -> None:
        rows = df.withColumn("start_date", F.to_date("start_time"))
        table, dates = landing.merge_batch(spark, rows, landed, "query_id", final_statements, f"{out}/staging/{epoch}")
        touched = landing.on_dates(table, dates)
        fresh = hourly_workload(touched.drop("start_date")).withColumn(
            "start_date", F.to_date("window_start"))
        landing.replace_dates(spark, fresh, dates, result, f"{out}/staging/{epoch}")

    q = (stream.writeStream.foreachBatch(batch)
         .option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return landing.read_landed(spark, result, HOURLY_WORKLOAD, "window_start").drop("start_date")


def run_read_heat_stream(spark: SparkSession, stream_src: str, out: str, params: CollectionParams,
                         files_per_batch: int | None = None) -> DataFrame:
    """Consume access-history files; keep object read heat for the window current."""
    landed, result = f"{out}/landed_reads", f"{out}/read_heat"
    stream = _read(spark, stream_src, SOURCE_SCHEMAS["access_history"], files_per_batch)

    def batch(df: DataFrame, epoch: int) -> None:
        elements = (workload.accessed_objects(df, params)
                    .withColumn("start_date", utc_date("query_start_time"))
                    .withColumn("key", F.concat_ws("#", "query_id", F.col("pos").cast("string"))))
        table, dates = landing.merge_batch(
            spark, elements, landed, "key", lambda d: d.dropDuplicates(["object_name", "object_domain", "start_date", "key"]),
            f"{out}/staging/{epoch}", dates_change=False)
        touched = landing.on_dates(table, dates)
        fresh = (touched.groupBy("object_name", "object_domain", F.col("start_date").alias("read_date"))
                 .agg(F.count(F.lit(1)).alias("n_reads"),
                      F.countDistinct("user_name").alias("n_distinct_readers"),
                      F.min("query_start_time").alias("first_read"),
                      F.max("query_start_time").alias("last_read"))
                 .withColumn("start_date", F.col("read_date")))
        landing.replace_dates(spark, fresh, dates, result, f"{out}/staging/{epoch}")

    q = (stream.writeStream.foreachBatch(batch)
         .option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    heat = landing.read_landed(spark, result, READ_HEAT, "read_date")
    return heat.select(
        F.split_part("object_name", F.lit("."), F.lit(1)).alias("object_database"),
        F.split_part("object_name", F.lit("."), F.lit(2)).alias("object_schema"),
        "object_name", "object_domain", "read_date", "n_reads", "n_distinct_readers",
        "first_read", "last_read")


def streaming_workload_rollup(spark: SparkSession, root: str,
                              params: CollectionParams | None = None) -> DataFrame:
    """Hourly statement counts per warehouse, maintained from the history read as a stream."""
    ctx = JobContext.open(spark, root, params)
    return run_workload_stream(spark, ctx.source.path("query_history"),
                               new_run_folder(spark, "streams"))


def streaming_read_heat(spark: SparkSession, root: str,
                        params: CollectionParams | None = None) -> DataFrame:
    """Object read heat maintained from access history read as a stream."""
    ctx = JobContext.open(spark, root, params)
    return run_read_heat_stream(spark, ctx.source.path("access_history"),
                                new_run_folder(spark, "streams"), ctx.params)
