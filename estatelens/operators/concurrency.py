"""Exact concurrency of statements per warehouse and hour.

The level of a warehouse at instant t is the number of its statements
running at t (intervals are [start, end)). A single window over all events
of a warehouse would put a busy warehouse's whole history into one sorted
task, so the step function is built in hour buckets instead:

1. every statement becomes a +1 event at its start and a -1 at its end;
   events at the same instant are netted (ends and starts at one instant do
   not overlap);
2. per (warehouse, minute bucket) the net change and the first event give a
   small table (at most warehouses x minutes with events); a running sum
   over it is the level carried *into* each bucket, and its ``lead`` is the
   next event after the bucket's last one;
3. events are windowed per (warehouse, bucket): level = carry + running sum,
   and each event's segment lasts until the next event. Minute buckets keep
   even a burst of one warehouse's statements spread over many tasks;
4. segments are cut at hour boundaries and aggregated per (warehouse, hour):
   peak, time-weighted level and busy time. A dense hour spine (one
   generated row per warehouse and hour, no join to a generated table)
   supplies idle hours.

Only the bucket table is windowed per warehouse, and it grows with
warehouses x active minutes, never with statements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.columns import not_true
from estatelens.params import CollectionParams

HOUR_MS = 3_600_000
HOUR_US = 3_600_000_000
# Width of the buckets events are windowed in (one minute), per time unit.
BUCKET_MS = 60_000
BUCKET_US = 60_000_000


def _netted_events(intervals: DataFrame, unit: int) -> DataFrame:
    """(wh, b, t, delta): t in epoch units, b its bucket of ``unit``; one row per instant."""
    ev = intervals.select(
        "wh",
        F.explode(F.array(
            F.struct(F.col("s").alias("t"), F.lit(1).alias("d")),
            F.struct(F.col("e").alias("t"), F.lit(-1).alias("d")),
        )).alias("ev"),
    ).select("wh", F.col("ev.t").alias("t"), F.col("ev.d").alias("d"))
    ev = ev.withColumn("b", F.floor(F.col("t") / F.lit(unit)))
    # One shuffle on (warehouse, bucket); netting, the bucket table and the
    # per-bucket window below all reuse this partitioning.
    return (ev.repartition("wh", "b")
              .groupBy("wh", "b", "t").agg(F.sum("d").alias("delta")))


def _segments(netted: DataFrame, final_t: Column | None) -> DataFrame:
    """Level after each event and the instant the next event happens.

    ``final_t`` closes the last segment of each warehouse (NULL: zero length).
    """
    buckets = netted.groupBy("wh", "b").agg(
        F.sum("delta").alias("net"), F.min("t").alias("first_t"))
    wb = Window.partitionBy("wh").orderBy("b")
    buckets = buckets.select(
        "wh", "b",
        F.coalesce(F.sum("net").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("carry"),
        F.lead("first_t").over(wb).alias("next_bucket_t"),
    )
    we = Window.partitionBy("wh", "b").orderBy("t")
    ev = netted.join(buckets, ["wh", "b"])
    nxt = F.coalesce(F.lead("t").over(we), F.col("next_bucket_t"))
    if final_t is not None:
        nxt = F.coalesce(nxt, final_t)
    else:
        nxt = F.coalesce(nxt, F.col("t"))
    return ev.select(
        "wh", "t",
        (F.col("carry") + F.sum("delta").over(
            we.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("level"),
        nxt.alias("next_t"),
    )


def _hour_pieces(segments: DataFrame, unit: int, lo: Column | None, hi: Column | None) -> DataFrame:
    """Cut each segment [t, next_t) at hour boundaries, clipped to [lo, hi)."""
    seg = segments.filter(F.col("next_t") > F.col("t"))
    h0 = F.floor(F.col("t") / F.lit(unit))
    h1 = F.floor((F.col("next_t") - F.lit(1)) / F.lit(unit))
    pieces = seg.select("wh", "t", "next_t", "level",
                        F.explode(F.sequence(h0, h1)).alias("h"))
    start = F.greatest(F.col("t"), F.col("h") * F.lit(unit))
    end = F.least(F.col("next_t"), (F.col("h") + F.lit(1)) * F.lit(unit))
    if lo is not None:
        start = F.greatest(start, lo)
    if hi is not None:
        end = F.least(end, hi)
    return (pieces.select("wh", "h", "level", (end - start).alias("dur"))
                  .filter(F.col("dur") > 0))


def query_concurrency(statements: DataFrame, params: CollectionParams) -> DataFrame:
    """Exact peak, time-weighted average and busy seconds per warehouse-hour.

    Statements with a warehouse name, not client-generated, starting in
    [window start, watermark); a running statement ends at the watermark.
    Instants are whole milliseconds. Hours with observed time but no
    statement running get peak 0; statements that started before the window
    count nothing, so the first hours' peaks are floors.
    """
    w_ms = F.unix_millis(params.start_lit)
    m_ms = F.unix_millis(params.watermark_lit)
    used = (statements
            .filter(F.col("warehouse_name").isNotNull()
                    & not_true("is_client_generated_statement")
                    & (F.col("start_time") >= params.start_lit)
                    & (F.col("start_time") < params.watermark_lit)))
    intervals = used.select(
        F.col("warehouse_name").alias("wh"),
        F.unix_millis("start_time").alias("s"),
        F.unix_millis(F.least(F.coalesce("end_time", params.watermark_lit),
                              params.watermark_lit)).alias("e"),
    ).filter(F.col("e") > F.col("s"))
    segs = _segments(_netted_events(intervals, BUCKET_MS), final_t=m_ms)
    pieces = _hour_pieces(segs, HOUR_MS, w_ms, m_ms)
    per_hour = pieces.groupBy("wh", "h").agg(
        F.max("level").alias("peak"),
        F.sum(F.col("level") * F.col("dur")).alias("level_ms"),
        F.sum(F.when(F.col("level") > 0, F.col("dur")).otherwise(0)).alias("busy_ms"),
    )
    first_h = F.floor(w_ms / F.lit(HOUR_MS))
    last_h = F.floor((m_ms - F.lit(1)) / F.lit(HOUR_MS))
    spine = (used.select(F.col("warehouse_name").alias("wh")).distinct()
                 .select("wh", F.explode(F.sequence(first_h, last_h)).alias("h")))
    observed_ms = (F.least((F.col("h") + 1) * F.lit(HOUR_MS), m_ms)
                   - F.greatest(F.col("h") * F.lit(HOUR_MS), w_ms))
    return (
        spine.join(per_hour, ["wh", "h"], "left")
        .select(
            F.col("wh").alias("warehouse_name"),
            F.timestamp_millis(F.col("h") * F.lit(HOUR_MS)).alias("hour_start"),
            F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak"),
            (F.coalesce("level_ms", F.lit(0)).cast("double") / observed_ms).alias("avg"),
            (F.coalesce("busy_ms", F.lit(0)).cast("double") / F.lit(1000.0)).alias("busy_seconds"),
        )
    )


def query_concurrency_peak(statements: DataFrame, params: CollectionParams) -> DataFrame:
    """Hourly peak of running finished statements per warehouse id, and starts.

    Hours run from the hour of a warehouse's first start to the hour holding
    its last end (an end exactly on the hour still yields that hour).
    Statements running into an hour count there.
    """
    used = (statements
            .filter(F.col("warehouse_id").isNotNull() & F.col("end_time").isNotNull()
                    & params.in_window(F.col("start_time")))
            .select(F.col("warehouse_id").alias("wh"),
                    F.unix_micros("start_time").alias("s"),
                    F.unix_micros("end_time").alias("e")))
    segs = _segments(_netted_events(used.filter(F.col("e") > F.col("s")), BUCKET_US), final_t=None)
    peaks = (_hour_pieces(segs, HOUR_US, None, None)
             .groupBy("wh", "h").agg(F.max("level").alias("peak")))
    hour = F.floor(F.col("s") / F.lit(HOUR_US))
    per_wh = used.groupBy("wh").agg(F.floor(F.min("s") / F.lit(HOUR_US)).alias("lo"),
                                    F.floor(F.max("e") / F.lit(HOUR_US)).alias("hi"))
    # All of a warehouse's ends may lie before its starts; a sequence would then run backwards.
    spine = per_wh.filter("hi >= lo").select("wh", F.explode(F.sequence("lo", "hi")).alias("h"))
    started = used.groupBy("wh", hour.alias("h")).agg(F.count(F.lit(1)).alias("n_started"))
    return (
        spine.join(peaks, ["wh", "h"], "left").join(started, ["wh", "h"], "left")
        .select(
            F.col("wh").alias("warehouse_id"),
            F.timestamp_micros(F.col("h") * F.lit(HOUR_US)).alias("hour_start"),
            F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak"),
            F.coalesce("n_started", F.lit(0)).cast("bigint").alias("n_started"),
        )
    )
