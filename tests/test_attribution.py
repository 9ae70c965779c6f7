"""Credit shares against a plain second-by-second count."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from estatelens.operators import attribution
from estatelens.params import CollectionParams
from estatelens.plans import migration_jobs

DAY = dt.datetime(2026, 10, 20)
UTC = dt.timezone.utc


def at(minutes):
    return None if minutes is None else (DAY + dt.timedelta(minutes=minutes)).replace(tzinfo=UTC)


def frames(spark, statements, metering):
    """Statements (warehouse, id, user, start, end) and metered spans (warehouse, start, end, credits), times in minutes of the day."""
    ran = spark.createDataFrame([(w, q, u, at(s), at(e)) for w, q, u, s, e in statements],
                                "warehouse_id string, query_id string, user_name string, start_time timestamp, end_time timestamp")
    metered = spark.createDataFrame([(w, at(s), at(e), c) for w, s, e, c in metering],
                                    "warehouse_id string, start_time timestamp, end_time timestamp, credits_used double")
    return ran, metered


def expected(statements, metering):
    """Credits and statement ids per warehouse, day and user, minute by minute."""
    want = defaultdict(lambda: [0.0, set()])
    for w, s, e, c in metering:
        shares = {(u, q): len(set(range(s, e)) & set(range(max(a, -60 * 24 * 18), 10**5 if b is None else b)))
                  for x, q, u, a, b in statements if x == w and w}
        total = sum(shares.values())
        for (u, q), n in shares.items():
            if n:
                cell = want[w, at(s).date(), u]
                cell[0] += (c or 0.0) * n / total
                cell[1] |= {q} if u else set()
        if not total:
            want[w, at(s).date(), None][0] += c
    return {k: (pytest.approx(c), len(ids)) for k, (c, ids) in want.items()}


def attributed(spark, statements, metering):
    return {(r.warehouse_id, r.usage_date, r.user_name): (r.credits, r.n_statements)
            for r in attribution.credit_attribution(*frames(spark, statements, metering), CollectionParams()).collect()}


def test_credits_follow_running_time_and_add_up(spark):
    statements = [  # warehouse, id, user, start and end in minutes
        ("w", "a", "ann", 10, 20), ("w", "b", "bob", 10, 130), ("w", "c", "ann", 50, 70), ("w", "d", None, 61, 62),
        ("w", "e", "eve", 30, 30), ("w", "f", "eve", 40, 35), ("v", "g", "gus", -60 * 24 * 40, None), ("u", "h", "hal", 0, 60), (None, "i", "ida", 0, 60)]
    metering = [("w", 0, 60, 2.0), ("w", 60, 120, 3.0), ("w", 60, 120, 3.0), ("w", 180, 240, 1.0), ("v", 0, 60, 5.0), ("v", 30 * 60, 31 * 60, 7.0),
                ("t", 0, 60, 4.0), ("w", -60 * 24 * 60, -60 * 24 * 60 + 60, 99.0), ("w", 125, 275, 6.0)]
    ran = spark.createDataFrame([(w, q, u, at(s), at(e)) for w, q, u, s, e in statements],
                                "warehouse_id string, query_id string, user_name string, start_time timestamp, end_time timestamp")
    metered = spark.createDataFrame([(w, at(s), at(e), c) for w, s, e, c in metering],
                                    "warehouse_id string, start_time timestamp, end_time timestamp, credits_used double")
    want = defaultdict(lambda: [0.0, set()])
    for w, s, e, c in set(metering[:-2] + metering[-1:]):
        shares = {(u, q): len(set(range(s, e)) & set(range(max(a, -60 * 24 * 30), 10**5 if b is None else b)))
                  for x, q, u, a, b in statements if x == w}
        total = sum(shares.values())
        for (u, q), n in shares.items():
            if n:
                cell = want[w, at(s).date(), u]
                cell[0] += c * n / total
                cell[1] |= {q} if u else set()
        if not total:
            want[w, at(s).date(), None][0] += c
    got = {(r.warehouse_id, r.usage_date, r.user_name): (r.credits, r.n_statements)
           for r in attribution.credit_attribution(ran, metered, CollectionParams()).collect()}
    assert got == {k: (pytest.approx(c), len(ids)) for k, (c, ids) in want.items()}
    assert sum(c for c, _ in got.values()) == pytest.approx(2 + 3 + 1 + 5 + 7 + 4 + 6)


def test_a_statement_counts_once_a_day_over_uneven_spans(spark):
    rng = random.Random(5)
    statements = [(rng.choice("vw"), str(i), rng.choice(["ann", "bob", None]), a := rng.randrange(-600, 3500), a + int(rng.paretovariate(0.5) * 5) % 4000)
                  for i in range(150)]
    # Spans with gaps, spans that overlap, one that is empty, and some that last for hours or past midnight.
    starts = {(w, rng.randrange(-300, 3500)) for w in "vw" for _ in range(40)}
    metering = [(w, s, s + rng.choice([0, 7, 60, 60, 200, 900]), float(i + 1)) for i, (w, s) in enumerate(sorted(starts))]
    assert attributed(spark, statements, metering) == expected(statements, metering)


def test_spans_without_credits_or_warehouse(spark):
    statements = [("w", "a", "ann", 0, 30), ("w", "b", None, 0, 30), (None, "c", "cat", 0, 30), ("w", None, "dan", 10, 20)]
    metering = [("w", 0, 60, None), (None, 0, 60, 2.0)]
    assert attributed(spark, statements, metering) == expected(statements, metering)


def test_statement_history_is_read_once(spark, small_root):
    plan = migration_jobs.credit_attribution(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert sum("query_history.parquet" in line for line in plan.split("\n") if "FileScan" in line) == 1
    assert plan.count("Exchange hashpartitioning(query_id#") == 1
