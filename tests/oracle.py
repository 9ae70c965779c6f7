"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is not None, str(type(x)),
                  (round(x, 4) if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_df, con, sql: str, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between the two results; empty when equal."""
    got = rows_of_spark(spark_df)
    cols, want = rows_of_duck(con, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {cols}")
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    if len(got) != len(want):
        problems.append(f"row count: spark {len(got)} vs sql {len(want)}")
    if len(got) == len(want) and all(_same(a, b) for a, b in zip(got, want)):
        return problems
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws]
    missing = [r for r in want if r not in gs]
    unmatched_extra = [r for r in extra if not any(_same(r, m) for m in missing)]
    unmatched_missing = [m for m in missing if not any(_same(r, m) for r in extra)]
    for r in unmatched_extra[:limit]:
        problems.append(f"only spark: {r}")
    for r in unmatched_missing[:limit]:
        problems.append(f"only sql:   {r}")
    if not problems and ordered:
        problems.append("same rows, different order")
    return problems
