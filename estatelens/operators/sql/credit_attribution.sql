WITH metered AS (
  SELECT * FROM warehouse_metering WHERE start_time >= TIMESTAMPTZ '{window_start}+00'
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, start_time) = 1
), shares AS (
  SELECT m.warehouse_id, m.start_time, m.credits_used, s.user_name, s.query_id,
    epoch_us(least(m.end_time, coalesce(s.end_time, TIMESTAMPTZ '{anchor}+00'))) - epoch_us(greatest(m.start_time, s.start_time)) AS ran
  FROM metered m LEFT JOIN ({final_statements}) s
    ON s.warehouse_id = m.warehouse_id AND s.start_time < m.end_time AND s.start_time < coalesce(s.end_time, TIMESTAMPTZ '{anchor}+00')
   AND coalesce(s.end_time, TIMESTAMPTZ '{anchor}+00') > m.start_time
), parts AS (
  SELECT *, CASE WHEN query_id IS NULL THEN credits_used
                 ELSE credits_used * (ran / sum(ran) OVER (PARTITION BY warehouse_id, start_time)) END AS part
  FROM shares
)
SELECT warehouse_id, CAST(start_time AS DATE) AS usage_date, user_name, sum(part) AS credits,
  CASE WHEN user_name IS NULL THEN 0 ELSE count(DISTINCT query_id) END AS n_statements
FROM parts GROUP BY warehouse_id, CAST(start_time AS DATE), user_name
