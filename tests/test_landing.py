"""Landing is idempotent and split-invariant; bad rows go to quarantine."""

import datetime as dt
import pathlib

from estatelens.plans import landing
from estatelens.sources import EstateSource


def _table(df):
    return sorted(tuple(r) for r in df.select(*landing.LANDED_STATEMENT_COLUMNS).collect())


def test_statements_split_and_rerun_give_the_same_table(spark, small_root, scratch):
    qh = EstateSource(spark, small_root).table("query_history")
    once = landing.land_statements(spark, qh, f"{scratch}/a", f"{scratch}/qa", f"{scratch}/sa")
    once_rows = _table(once)
    parts = qh.randomSplit([0.3, 0.3, 0.4], seed=7)
    for p in parts:
        landing.land_statements(spark, p, f"{scratch}/b", f"{scratch}/qb", f"{scratch}/sb")
    split_rows = _table(spark.read.parquet(f"{scratch}/b"))
    landing.land_statements(spark, qh, f"{scratch}/b", f"{scratch}/qb", f"{scratch}/sb")
    again_rows = _table(spark.read.parquet(f"{scratch}/b"))
    assert once_rows == split_rows == again_rows
    assert once.count() == qh.select("query_id").distinct().count()


def test_invalid_statements_are_quarantined(spark, scratch):
    t = dt.datetime(2026, 10, 5, 12)
    cols = landing.LANDED_STATEMENT_COLUMNS
    base = dict(zip(cols, ["q", t, t + dt.timedelta(seconds=5), "SUCCESS", "SELECT", "w", "W", "WAREHOUSE",
                           1, "u", 5000, 1, 0, "h"]))
    bad_time = dict(base, query_id="bad", end_time=t - dt.timedelta(seconds=1))
    bad_ms = dict(base, query_id="neg", total_elapsed_time=-1)
    running = dict(base, execution_status="RUNNING", end_time=None)
    schema = ("query_id string, start_time timestamp, end_time timestamp, execution_status string, "
              "query_type string, warehouse_id string, warehouse_name string, compute_type string, "
              "session_id bigint, user_name string, total_elapsed_time bigint, bytes_scanned bigint, "
              "bytes_written bigint, query_parameterized_hash string")
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in (running, bad_time, bad_ms, base)], schema)
    landed = landing.land_statements(spark, df, f"{scratch}/l", f"{scratch}/q", f"{scratch}/s")
    assert [(r["query_id"], r["execution_status"]) for r in landed.collect()] == [("q", "SUCCESS")]
    reasons = {r["query_id"]: r["reason"] for r in spark.read.parquet(f"{scratch}/q").collect()}
    assert set(reasons) == {"bad", "neg"}


def test_usage_landed_twice_counts_once(spark, small_root, scratch):
    usage = EstateSource(spark, small_root).table("billing_usage")
    landing.land_usage(spark, usage, f"{scratch}/u", f"{scratch}/s")
    want = sorted(tuple(r) for r in landing.net_daily_usage(spark.read.parquet(f"{scratch}/u")).collect())
    landing.land_usage(spark, usage.limit(50), f"{scratch}/u", f"{scratch}/s")
    got = sorted(tuple(r) for r in landing.net_daily_usage(spark.read.parquet(f"{scratch}/u")).collect())
    assert got == want


SCHEMA = "query_id string, start_time timestamp, end_time timestamp, execution_status string, total_elapsed_time bigint"
DAY = dt.datetime(2026, 10, 5, 12)


def _land(spark, rows, path):
    return landing.land_statements(spark, spark.createDataFrame(rows, SCHEMA), f"{path}/t", f"{path}/q", f"{path}/s")


def test_a_changed_start_date_moves_the_statement(spark, scratch):
    late = DAY + dt.timedelta(days=1)
    _land(spark, [("a", DAY, None, "RUNNING", 1)], scratch)
    got = _land(spark, [("a", late, late, "SUCCESS", 2)], scratch)
    assert [(r.query_id, r.start_time) for r in got.collect()] == [("a", late)]


def test_file_urls_merge_like_plain_paths(spark, scratch):
    _land(spark, [("a", DAY, DAY, "SUCCESS", 1)], f"file:{scratch}")
    got = _land(spark, [("b", DAY, DAY, "SUCCESS", 1)], f"file:{scratch}")
    assert sorted(r.query_id for r in got.collect()) == ["a", "b"]


def test_a_bad_batch_landed_twice_is_quarantined_once(spark, scratch):
    bad = [("a", DAY, DAY, "SUCCESS", -1), ("b", DAY, DAY - dt.timedelta(hours=1), "SUCCESS", 1)]
    for _ in range(2):
        assert _land(spark, bad, scratch).count() == 0
    assert spark.read.parquet(f"{scratch}/q").count() == 2


def test_a_batch_reads_only_the_index_parts_and_dates_of_its_keys(spark, scratch):
    days = [DAY + dt.timedelta(days=d) for d in range(4)]
    ids = [f"s{i}" for i in range(40)]
    _land(spark, [(q, days[i % 4], None, "RUNNING", 1) for i, q in enumerate(ids)], scratch)
    # "s0" lies on the first day and is to move to the second; all other files become unreadable.
    part = spark.sql(f"select pmod(xxhash64('s0'), {landing.INDEX_PARTS})").first()[0]
    needed = {f"part={part}", f"start_date={days[0].date()}", f"start_date={days[1].date()}"}
    spoiled = [f for table in ("t", "t_keys") for f in pathlib.Path(scratch, table).glob("*/*.parquet") if f.parent.name not in needed]
    kept = {f: f.read_bytes() for f in spoiled}
    for f in spoiled:
        f.write_bytes(b"unreadable on purpose")
        f.with_name(f".{f.name}.crc").unlink(missing_ok=True)
    _land(spark, [("s0", days[1], days[1], "SUCCESS", 2)], scratch)
    for f, data in kept.items():
        f.write_bytes(data)
    got = {r.query_id: r.start_time for r in landing.read_landed(spark, f"{scratch}/t", f"{SCHEMA}, start_date date", "query_id").collect()}
    assert got == {q: days[i % 4] for i, q in enumerate(ids)} | {"s0": days[1]}


def test_statements_without_a_start_keep_their_place(spark, scratch):
    _land(spark, [("a", None, None, "RUNNING", 1), ("b", None, None, "RUNNING", 1)], scratch)
    _land(spark, [("c", None, None, "RUNNING", 1)], scratch)
    got = _land(spark, [("a", DAY, DAY, "SUCCESS", 1), ("b", DAY, DAY, "SUCCESS", 1), ("c", DAY, DAY, "SUCCESS", 1)], scratch)
    assert sorted((r.query_id, r.start_time) for r in got.collect()) == [(q, DAY) for q in "abc"]


def test_a_table_without_an_index_gets_one(spark, scratch):
    _land(spark, [("a", DAY, None, "RUNNING", 1)], scratch)
    pathlib.Path(scratch, "t_keys").rename(f"{scratch}/set_aside")
    late = DAY + dt.timedelta(days=1)
    got = _land(spark, [("a", late, late, "SUCCESS", 2)], scratch)
    assert [(r.query_id, r.start_time) for r in got.collect()] == [("a", late)]
