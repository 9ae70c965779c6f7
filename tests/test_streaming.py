"""Streams end equal to the batch result: late rows, repeats and a restart included."""

import os

from pyspark.sql import functions as F

from estatelens.operators import workload
from estatelens.params import CollectionParams
from estatelens.sources import EstateSource
from estatelens.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_workload_stream_survives_restart_and_repeats(spark, small_root, scratch):
    qh = EstateSource(spark, small_root).table("query_history")
    src = f"{scratch}/src"
    # Three files in landing order; the last repeats rows of the first (late, repeated deliveries).
    a, b = qh.randomSplit([0.5, 0.5], seed=3)
    a.write.mode("overwrite").parquet(f"{src}/1")
    out = f"{scratch}/out"
    jobs.run_workload_stream(spark, f"{src}/*", out)
    # Restart on the same checkpoint with more files: nothing lost, nothing counted twice.
    for i, part in ((2, b), (3, a.limit(40))):
        part.write.mode("overwrite").parquet(f"{src}/{i}")
    result = jobs.run_workload_stream(spark, f"{src}/*", out)
    assert _rows(result) == _rows(jobs.hourly_workload(qh.select(*jobs.STREAM_STATEMENT_COLUMNS)))


def test_read_heat_stream_equals_batch(spark, small_root, scratch):
    ah = EstateSource(spark, small_root).table("access_history")
    params = CollectionParams()
    src = f"{scratch}/src"
    ah.write.mode("overwrite").parquet(f"{src}/1")
    ah.limit(30).write.mode("overwrite").parquet(f"{src}/2")
    result = jobs.run_read_heat_stream(spark, f"{src}/*", f"{scratch}/out", params)
    assert _rows(result) == _rows(workload.table_read_heat(ah, params))


def test_first_file_with_only_old_reads(spark, small_root, scratch):
    ah = EstateSource(spark, small_root).table("access_history")
    params = CollectionParams()
    src = f"{scratch}/src"
    old = ah.limit(5).withColumn("query_start_time", F.lit("2020-01-01").cast("timestamp"))
    old.write.parquet(f"{src}/1")
    jobs.run_read_heat_stream(spark, f"{src}/*", f"{scratch}/out", params)
    ah.write.parquet(f"{src}/2")
    result = jobs.run_read_heat_stream(spark, f"{src}/*", f"{scratch}/out", params)
    assert _rows(result) == _rows(workload.table_read_heat(ah, params))


def test_a_backlog_of_small_files_is_merged_once(spark, small_root, scratch):
    source = EstateSource(spark, small_root)
    params = CollectionParams()
    for name, run in (("query_history", jobs.run_workload_stream),
                      ("access_history", lambda *a: jobs.run_read_heat_stream(*a, params))):
        source.table(name).repartition(12).write.parquet(f"{scratch}/{name}")
        run(spark, f"{scratch}/{name}", f"{scratch}/{name}_out")
        commits = [f for f in os.listdir(f"{scratch}/{name}_out/checkpoint/commits") if f.isdigit()]
        assert commits == ["0"]


def test_a_read_delivered_again_on_another_day_counts_on_both(spark, small_root, scratch):
    ah = EstateSource(spark, small_root).table("access_history")
    params = CollectionParams()
    again = ah.filter("query_start_time < '2026-10-20'").limit(30).withColumn(
        "query_start_time", F.col("query_start_time") + F.expr("interval 1 day"))
    ah.write.parquet(f"{scratch}/src/1")
    again.write.parquet(f"{scratch}/src/2")
    result = jobs.run_read_heat_stream(spark, f"{scratch}/src/*", f"{scratch}/out", params, 1)
    both = spark.read.schema(ah.schema).parquet(f"{scratch}/src/1", f"{scratch}/src/2")
    assert _rows(result) == _rows(workload.table_read_heat(both, params))
