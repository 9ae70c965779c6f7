"""Final states of statements, with and without a window of start times."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from estatelens.functions.dedupe import final_statements, final_statements_within

SCHEMA = "query_id string, execution_status string, start_time timestamp, end_time timestamp"
EDGE = dt.datetime(2026, 1, 10)


def test_window_before_deduplication_keeps_the_final_states(spark):
    """Every pair of states of one statement, on either side of the window's start."""
    starts = [EDGE - dt.timedelta(hours=1), EDGE, None]
    ends = [EDGE + dt.timedelta(hours=1), EDGE + dt.timedelta(hours=2), None]
    states = list(itertools.product(["RUNNING", "SUCCESS", "FAIL", None], starts, ends))
    rows = [(f"{i}-{j}", *state) for (i, a), (j, b) in itertools.combinations(enumerate(states), 2)
            if (a[0], a[2]) != (b[0], b[2]) for state in (a, b)]
    rows += [("once", "SUCCESS", EDGE, None), ("twice", "SUCCESS", EDGE, None), ("twice", "SUCCESS", EDGE, None)]
    history = spark.createDataFrame(rows, SCHEMA)
    within = F.col("start_time") >= F.lit(EDGE.isoformat() + "Z").cast("timestamp")
    expected = sorted(map(str, final_statements(history).filter(within).collect()))
    assert len(expected) > 100
    assert sorted(map(str, final_statements_within(history, within).collect())) == expected
