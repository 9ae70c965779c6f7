"""Usage priced by the list price in force, against a brute-force lookup (made-up SKUs)."""

import datetime as dt
import decimal

from estatelens.operators import usage
from estatelens.params import CollectionParams
from estatelens.sources.schemas import BILLING_USAGE, LIST_PRICES

D = decimal.Decimal
P = CollectionParams(anchor=dt.datetime(2026, 11, 1), history_days=30)


def t(day, hour=0):
    return dt.datetime(2026, 10, day, hour)


PRICES = [  # sku, unit, start, end, price
    ("A", "DBU", t(1), None, "1.0"),          # open range
    ("A", "DBU", t(10), t(20), "2.0"),        # overlaps: the later start wins inside it
    ("A", "DBU", t(15), t(16), "3.0"),        # nested inside the second
    ("B", "DBU", t(12), t(14), "5.0"),        # nothing before day 12 or from day 14
]
USAGE = [  # record, sku, unit, end time, quantity
    ("r1", "A", "DBU", t(5), "1"), ("r2", "A", "DBU", t(10), "1"), ("r3", "A", "DBU", t(15, 12), "1"),
    ("r4", "A", "DBU", t(16), "1"), ("r5", "A", "DBU", t(20), "1"), ("r6", "B", "DBU", t(11), "1"),
    ("r7", "B", "DBU", t(13), "2"), ("r8", "B", "DBU", t(14), "1"), ("r9", "A", None, t(12), "1"),
    ("r10", "A", "DBU", t(20), "-1"),
]


def brute(sku, unit, end):
    best = None
    for s, u, lo, hi, price in PRICES:
        if s == sku and u == unit and unit is not None and lo <= end and (hi is None or end < hi):
            if best is None or lo > best[0]:
                best = (lo, D(price))
    return best[1] if best else None


def test_price_in_force(spark):
    prices = spark.createDataFrame(
        [(lo, hi, "acct", s, "cloud", "USD", u, (D(p), (D(p),))) for s, u, lo, hi, p in PRICES], LIST_PRICES)
    rows = []
    for rid, sku, unit, end, q in USAGE:
        rows.append((rid, "acct", 1, sku, "cloud", end - dt.timedelta(hours=1), end, end.date(), None, unit,
                     D(q), (None, None, None, None, None, None), (None, None, None), "P", "T", "ORIGINAL", None))
    got = usage.billing_usage_daily(spark.createDataFrame(rows, BILLING_USAGE), prices, P).collect()
    want = {}
    for rid, sku, unit, end, q in USAGE:
        key = (end.date(), sku, unit)
        price = brute(sku, unit, end)
        cost = None if price is None else D(q) * price
        qty, total = want.get(key, (D(0), None))
        want[key] = (qty + D(q), total if cost is None else (cost if total is None else total + cost))
    assert {(r["usage_date"], r["sku_name"], r["usage_unit"]): (r["usage_quantity"], r["list_cost"])
            for r in got} == want
