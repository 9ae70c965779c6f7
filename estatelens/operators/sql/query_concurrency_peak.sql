-- Single-window form with zero-change marks at each hour of a warehouse's span.
WITH fs AS ({final_statements}),
used AS (
  SELECT warehouse_id AS wh, epoch_us(start_time) AS s, epoch_us(end_time) AS e
  FROM fs
  WHERE warehouse_id IS NOT NULL AND end_time IS NOT NULL
    AND start_time >= TIMESTAMPTZ '{window_start}+00' AND start_time < TIMESTAMPTZ '{anchor}+00'
),
span AS (SELECT wh, min(s) // 3600000000 AS h0, max(e) // 3600000000 AS h1 FROM used GROUP BY wh),
hours AS (SELECT span.wh, r.h FROM span, range(span.h0, span.h1 + 1) r(h)),
marks AS (
  SELECT wh, t, sum(d) AS d FROM (
    SELECT wh, s AS t, 1 AS d FROM used WHERE e > s
    UNION ALL SELECT wh, e, -1 FROM used WHERE e > s
    UNION ALL SELECT wh, h * 3600000000, 0 FROM hours
  ) GROUP BY wh, t
),
lvl AS (
  SELECT wh, t // 3600000000 AS h,
    sum(d) OVER (PARTITION BY wh ORDER BY t ROWS UNBOUNDED PRECEDING) AS level
  FROM marks
),
peaks AS (SELECT wh, h, max(level) AS peak FROM lvl GROUP BY wh, h),
started AS (SELECT wh, s // 3600000000 AS h, count(*) AS n FROM used GROUP BY ALL)
SELECT hours.wh AS warehouse_id, make_timestamp(hours.h * 3600000000) AS hour_start,
  coalesce(peaks.peak, 0)::BIGINT AS peak, coalesce(started.n, 0)::BIGINT AS n_started
FROM hours
LEFT JOIN peaks ON peaks.wh = hours.wh AND peaks.h = hours.h
LEFT JOIN started ON started.wh = hours.wh AND started.h = hours.h
