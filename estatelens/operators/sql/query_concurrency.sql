-- Single-window form: zero-change marks at every hour start, events netted
-- per instant, one running sum per warehouse.
WITH fs AS ({final_statements}),
bounds AS (
  SELECT epoch_us(TIMESTAMPTZ '{window_start}+00') // 1000 AS w, epoch_us(TIMESTAMPTZ '{watermark}+00') // 1000 AS m
),
used AS (
  SELECT warehouse_name AS wh, epoch_us(start_time) // 1000 AS s,
    epoch_us(least(coalesce(end_time, TIMESTAMPTZ '{watermark}+00'), TIMESTAMPTZ '{watermark}+00')) // 1000 AS e
  FROM fs
  WHERE warehouse_name IS NOT NULL AND NOT coalesce(is_client_generated_statement, false)
    AND start_time >= TIMESTAMPTZ '{window_start}+00' AND start_time < TIMESTAMPTZ '{watermark}+00'
),
hours AS (
  SELECT u.wh, r.h FROM (SELECT DISTINCT wh FROM used) u, bounds b,
    range(b.w // 3600000, (b.m - 1) // 3600000 + 1) r(h)
),
marks AS (
  SELECT wh, t, sum(d) AS d FROM (
    SELECT wh, s AS t, 1 AS d FROM used WHERE e > s
    UNION ALL SELECT wh, e, -1 FROM used WHERE e > s
    UNION ALL SELECT wh, h * 3600000, 0 FROM hours
  ) GROUP BY wh, t
),
lvl AS (
  SELECT wh, t, sum(d) OVER (PARTITION BY wh ORDER BY t ROWS UNBOUNDED PRECEDING) AS level,
    lead(t) OVER (PARTITION BY wh ORDER BY t) AS nt
  FROM marks
),
seg AS (
  SELECT wh, t // 3600000 AS h, level, least(coalesce(nt, b.m), b.m) - t AS dur
  FROM lvl, bounds b WHERE t < b.m
)
SELECT seg.wh AS warehouse_name, make_timestamp(seg.h * 3600000000) AS hour_start,
  max(level)::BIGINT AS peak,
  sum(level * dur)::DOUBLE / (least((seg.h + 1) * 3600000, b.m) - greatest(seg.h * 3600000, b.w)) AS avg,
  coalesce(sum(dur) FILTER (WHERE level > 0), 0)::DOUBLE / 1000 AS busy_seconds
FROM seg, bounds b
GROUP BY seg.wh, seg.h, b.m, b.w
