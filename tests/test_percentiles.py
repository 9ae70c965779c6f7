"""Exact percentiles against a sorted list."""

import math
import random

from estatelens.functions.percentiles import exact_percentiles
from estatelens.plans import workload_jobs


def _nearest_rank(values, share):
    values = sorted(v for v in values if v is not None)
    return float(values[max(math.ceil(share * len(values)), 1) - 1]) if values else None


def test_groups_of_all_sizes_equal_a_sorted_list(spark):
    rng = random.Random(4)
    rows = [("large", int(rng.lognormvariate(9, 3)), rng.choice([None, 5, 6])) for _ in range(60_000)]
    rows += [(None, rng.randint(-50, 50), i) for i in range(101)]
    rows += [("one", 2**62, 0), ("none", None, None), ("ties", 7, None), ("ties", 7, 1), ("ties", 8, 1)]
    wanted = {"p50": ("a", 0.5), "p95": ("a", 0.95), "low": ("a", 0.0), "top": ("a", 1.0), "other": ("b", 0.5)}
    frame = spark.createDataFrame(rows, "k string, a long, b long")
    got = {r["k"]: tuple(r[c] for c in wanted) for r in exact_percentiles(frame, ["k"], wanted).collect()}
    for group in {r[0] for r in rows}:
        columns = {"a": [r[1] for r in rows if r[0] == group], "b": [r[2] for r in rows if r[0] == group]}
        assert got.pop(group) == tuple(_nearest_rank(columns[c], p) for c, p in wanted.values()), group
    assert not got
    assert exact_percentiles(frame.limit(0), ["k"], wanted).count() == 0


def test_small_groups_have_the_percentiles_of_the_plain_rollup(spark, small_root):
    exact, plain = (sorted(map(str, job(spark, small_root).collect()))
                    for job in (workload_jobs.exact_workload_rollup, workload_jobs.query_workload_rollup))
    assert exact == plain
