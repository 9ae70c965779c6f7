"""Exact concurrency against a brute-force sweep over small, odd statements."""

import datetime as dt

from estatelens.functions.dedupe import final_statements
from estatelens.operators.concurrency import query_concurrency, query_concurrency_peak
from estatelens.params import CollectionParams

P = CollectionParams(anchor=dt.datetime(2026, 1, 2, 0, 0), history_days=1)
W, M = P.window_start, P.watermark
T0 = dt.datetime(2026, 1, 1)


def t(h, m=0, s=0, us=0):
    return T0 + dt.timedelta(hours=h, minutes=m, seconds=s, microseconds=us)


# (query_id, warehouse, start, end, status, client_generated)
ROWS = [
    ("a", "WH", t(0, 10), t(0, 20), "SUCCESS", None),
    ("b", "WH", t(0, 15), t(2, 5), "SUCCESS", False),          # runs across two hour boundaries
    ("c", "WH", t(0, 20), t(0, 30), "SUCCESS", None),          # starts when a ends: no overlap
    ("d", "WH", t(5, 0), None, "RUNNING", None),               # still running: ends at the watermark
    ("e", "WH", t(3, 0, 0, 400), t(3, 0, 0, 900), "SUCCESS", None),  # same millisecond: no time
    ("f", "WH", t(22, 0), t(23, 59), "SUCCESS", True),         # client-generated: ignored
    ("g", "WH", T0 - dt.timedelta(minutes=5), t(0, 30), "SUCCESS", None),  # before the window
    ("h", "OTHER", t(23, 30), t(23, 50), "SUCCESS", None),     # ends after the watermark
    ("i", None, t(1), t(2), "SUCCESS", None),                  # no warehouse
    ("d", "WH", t(5, 0), t(6, 0), "SUCCESS", None),            # d's final state arrives later
    ("j", "WH", t(7, 0), t(6, 0), "SUCCESS", None),            # ends before it starts
]
SCHEMA = ("query_id string, warehouse_name string, start_time timestamp, end_time timestamp, "
          "execution_status string, is_client_generated_statement boolean")


def ms(x):
    return int((x - dt.datetime(1970, 1, 1)).total_seconds() * 1000 // 1) if isinstance(x, dt.datetime) else x


def trunc_ms(x: dt.datetime) -> int:
    return (int((x - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))) // 1000


def brute_force(rows):
    final = {}
    for qid, wh, s, e, st, cg in rows:
        key = (st == "RUNNING", -(trunc_ms(e) if e else -10**18), st)
        if qid not in final or key < final[qid][0]:
            final[qid] = (key, (qid, wh, s, e, st, cg))
    used = [r for _, r in final.values()
            if r[1] is not None and not r[5] and W <= r[2] < M]
    w0, m0 = trunc_ms(W), trunc_ms(M)
    out = {}
    for wh in {r[1] for r in used}:
        iv = []
        for _, _, s, e, _, _ in (r for r in used if r[1] == wh):
            e2 = min(e or M, M)
            if e2 > s:
                iv.append((trunc_ms(s), trunc_ms(e2)))
        h = w0 // 3_600_000
        while h * 3_600_000 < m0:
            lo, hi = max(h * 3_600_000, w0), min((h + 1) * 3_600_000, m0)
            cuts = sorted({lo, hi} | {x for a, b in iv for x in (a, b) if lo < x < hi})
            peak = integral = busy = 0
            for a, b in zip(cuts, cuts[1:]):
                level = sum(1 for s, e in iv if s <= a < e)
                peak = max(peak, level)
                integral += level * (b - a)
                busy += (b - a) if level > 0 else 0
            out[(wh, h)] = (peak, integral / (hi - lo), busy / 1000)
            h += 1
    return out


def test_concurrency_matches_brute_force(spark):
    df = final_statements(spark.createDataFrame(ROWS, SCHEMA))
    got = {(r["warehouse_name"], trunc_ms(r["hour_start"]) // 3_600_000):
           (r["peak"], r["avg"], r["busy_seconds"]) for r in query_concurrency(df, P).collect()}
    want = brute_force(ROWS)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0], k
        assert abs(got[k][1] - want[k][1]) < 1e-9, k
        assert abs(got[k][2] - want[k][2]) < 1e-9, k
    assert got[("WH", trunc_ms(t(0)) // 3_600_000)][0] == 2
    assert got[("WH", trunc_ms(t(23)) // 3_600_000)][0] == 0


def test_peak_counts_carried_statements_and_end_hour(spark):
    rows = [("x", "w1", t(0, 30), t(3, 0), "SUCCESS", None),
            ("y", "w1", t(2, 10), t(2, 20), "SUCCESS", None)]
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("warehouse_name", "warehouse_id")
    got = {r["hour_start"]: (r["peak"], r["n_started"])
           for r in query_concurrency_peak(df, P).collect()}
    assert got == {t(0): (1, 1), t(1): (1, 0), t(2): (2, 1), t(3): (0, 0)}


def test_a_warehouse_whose_statements_all_end_before_they_start_has_no_hours(spark):
    rows = spark.sql("SELECT 'w' AS warehouse_id, timestamp'2026-10-20 09:00:00' AS start_time, timestamp'2026-10-20 04:00:00' AS end_time")
    assert query_concurrency_peak(rows, CollectionParams()).count() == 0
