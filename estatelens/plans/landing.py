"""Incremental landing of raw histories into date-partitioned tables.

A batch is validated (bad rows go to a quarantine table with a reason),
merged with the already-landed rows that share its keys, and written back
with dynamic partition overwrite: only the date partitions the merge touches
are replaced. The merged rows are staged to a new folder first, because a
job cannot overwrite the files it is reading. Landing the same batch again,
or the same rows split into other batches, gives the same table.

Beside each table lies an index from key to date, split by key hash. It names
the dates where a batch's keys landed before, so a batch reads the index parts
of its own keys and the partitions of those dates, however long the history is.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatelens.functions.dedupe import final_statements, latest_by
from estatelens.operators.workload import with_construct_flags
from estatelens.session import remove_own_folder, stored
from estatelens.sources.reader import EstateSource

LANDED_STATEMENT_COLUMNS = [
    "query_id", "start_time", "end_time", "execution_status", "query_type", "warehouse_id",
    "warehouse_name", "compute_type", "session_id", "user_name", "total_elapsed_time",
    "bytes_scanned", "bytes_written", "query_parameterized_hash",
]
PARTITION = "start_date"


# Parts of a key index. Fixed once a table has landed: a key's part is its hash modulo this.
INDEX_PARTS = 256


def on_dates(rows: DataFrame, dates: set[dt.date | None]) -> DataFrame:
    """Rows of the given dates, stated as literals so that only their partitions are read."""
    known = [d for d in dates if d is not None]
    here = F.col(PARTITION).isin(known)
    return rows.filter(here if None not in dates else here | F.col(PARTITION).isNull())


def _dates(rows: DataFrame) -> set[dt.date | None]:
    """Distinct dates, which the calendar bounds whatever the number of rows."""
    return {r[0] for r in rows.select(PARTITION).distinct().collect()}


def replace_dates(spark: SparkSession, rows: DataFrame, dates: set[dt.date | None], path: str, staging_root: str) -> None:
    """Make ``rows`` the whole content of the given dates of the table at ``path``.

    Dynamic overwrite only touches partitions that receive rows. A date left without
    any therefore gets one row of nulls, which ``read_landed`` drops again.
    """
    staged = f"{staging_root}/{uuid.uuid4().hex}"
    fresh = stored(rows, staged)
    emptied = spark.createDataFrame([(d,) for d in dates - _dates(fresh)], f"{PARTITION} date")
    blank = emptied.select(*[F.col(f.name) if f.name == PARTITION else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in rows.schema])
    (fresh.unionByName(blank).hint("rebalance", PARTITION)  # splits a large day over several tasks and files
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path))
    remove_own_folder(spark, staged)  # this call's own staged copy, now committed


def read_landed(spark: SparkSession, path: str, schema: StructType | str, key: str) -> DataFrame:
    """The landed table without placeholder rows; ``schema`` also reads a table that has no files yet."""
    return spark.read.schema(schema).parquet(path).filter(F.col(key).isNotNull())


def index_entries(rows: DataFrame, key: str) -> DataFrame:
    """Where keys are: (key hash, date, index part). Keys that share a hash only cost a date read in vain."""
    key_hash = F.xxhash64(key)
    return rows.select(key_hash.alias("key_hash"), PARTITION,
                       F.pmod(key_hash, F.lit(INDEX_PARTS)).cast("int").alias("part")).distinct()


def _earlier_dates(spark: SparkSession, landed: DataFrame | None, keys: DataFrame, key: str, index_path: str) -> set[dt.date | None]:
    """Dates that hold, or once held, a key of ``keys``; enters ``keys`` into the index.

    Entries are only ever added, and before the table changes: after a crash the index
    may name a date too many, never one too few.
    """
    def add(entries: DataFrame) -> None:
        # A stated number of tasks: the many small files of an index are written side by side.
        entries.repartition(min(INDEX_PARTS, spark.sparkContext.defaultParallelism), "part").write.mode("append").partitionBy("part").parquet(index_path)

    if not EstateSource(spark, "/").exists_path(f"{index_path}/_SUCCESS"):
        if landed is None:
            add(keys)
            return set()
        add(index_entries(landed, key))  # a table that landed before it had an index
    parts = [r[0] for r in keys.select("part").distinct().collect()]
    index = spark.read.schema(keys.schema).parquet(index_path).filter(F.col("part").isin(parts))
    found = index.join(keys.select("key_hash").distinct(), "key_hash", "left_semi").select(*keys.columns)
    dates = _dates(found)
    add(keys.subtract(found))
    return dates


def merge_batch(spark: SparkSession, batch: DataFrame, landed_path: str, key: str,
                pick, staging_root: str, dates_change: bool = True) -> tuple[DataFrame, set[dt.date | None]]:
    """Merge ``batch`` into the table at ``landed_path`` by ``key``.

    Returns the table and the dates the batch changed: its own, and those its keys had
    before. Only these dates are read and replaced. Without ``dates_change``, a key counts
    on each of its dates by itself, and the table needs no index.
    """
    batch = batch.filter(F.col(key).isNotNull())
    merged = pick(batch)
    schema = merged.schema
    exists = EstateSource(spark, "/").exists_path(landed_path)
    landed = read_landed(spark, landed_path, schema, key) if exists else None
    staged = f"{staging_root}/{uuid.uuid4().hex}"
    if dates_change:
        keys = stored(index_entries(batch, key), staged)
        dates = _dates(keys) | _earlier_dates(spark, landed, keys, key, f"{landed_path.rstrip('/')}_keys")
    else:
        dates = _dates(batch)
    if landed is not None:
        old = on_dates(landed, dates)
        merged = pick(old.unionByName(batch.select(*old.columns)))
    replace_dates(spark, merged, dates, landed_path, staging_root)
    remove_own_folder(spark, staged)
    return read_landed(spark, landed_path, schema, key), dates


def land_statements(spark: SparkSession, batch: DataFrame, landed_path: str,
                    quarantine_path: str, staging_root: str) -> DataFrame:
    """Validate and upsert statement rows; the final state of each query_id wins.

    Invalid rows (end before start, negative elapsed time) are appended to
    the quarantine table with a reason and not landed; the same query_id may
    still land from a valid row. Statement text is never landed: it is
    scanned once here for dialect constructs and only the flags are kept,
    with every other column the evidence jobs use. A collection can then read
    just the window's date partitions of the landed table, with no
    deduplication and no text scan of its own.
    """
    from estatelens.functions.columns import conform
    from estatelens.plans.context import STATEMENT_COLUMNS
    from estatelens.sources.schemas import QUERY_HISTORY

    batch = conform(batch, QUERY_HISTORY)
    reason = (F.when(F.col("end_time") < F.col("start_time"), "end_time before start_time")
               .when(F.col("total_elapsed_time") < 0, "negative total_elapsed_time"))
    cols = list(dict.fromkeys(LANDED_STATEMENT_COLUMNS + STATEMENT_COLUMNS))
    checked = with_construct_flags(batch.select(*cols, "query_text", reason.alias("_reason")))
    bad = checked.filter(F.col("_reason").isNotNull())
    bad = (bad.withColumnRenamed("_reason", "reason").withColumn("content", F.xxhash64(*cols))
           .dropDuplicates(["content"]).withColumn("quarantined_at", F.current_timestamp()))
    if EstateSource(spark, "/").exists_path(quarantine_path):  # a row landed again is there already
        known = spark.read.schema(bad.schema).parquet(quarantine_path)
        bad = bad.join(known.select("content"), "content", "left_anti").select(*known.columns)
    bad.write.mode("append").parquet(quarantine_path)
    good = (checked.filter(F.col("_reason").isNull()).drop("_reason")
                   .withColumn(PARTITION, F.to_date("start_time")))
    return merge_batch(spark, good, landed_path, "query_id", final_statements, staging_root)[0]


def land_usage(spark: SparkSession, batch: DataFrame, landed_path: str,
               staging_root: str) -> DataFrame:
    """Upsert usage records by record_id (a record landed twice counts once)."""
    rows = batch.withColumn(PARTITION, F.col("usage_date"))

    def pick(df: DataFrame) -> DataFrame:
        return latest_by(df, ["record_id"], [F.col("ingestion_date").desc_nulls_last(),
                                             F.col("usage_end_time").desc_nulls_last()])

    return merge_batch(spark, rows, landed_path, "record_id", pick, staging_root)[0]


def net_daily_usage(landed_usage: DataFrame) -> DataFrame:
    """Net usage per (day, workspace, SKU, unit): retractions and restatements applied."""
    return (landed_usage.groupBy("usage_date", "workspace_id", "sku_name", "usage_unit")
            .agg(F.sum("usage_quantity").cast("decimal(38,6)").alias("net_quantity"),
                 F.countDistinct("record_id").alias("n_records")))
