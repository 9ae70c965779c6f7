WITH named AS (
  SELECT job_id, name, delete_time FROM job_changes
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC, workspace_id DESC) = 1
), slices AS (
  SELECT DISTINCT job_id, run_id, period_start_time, period_end_time, result_state
  FROM job_run_timeline WHERE period_start_time >= TIMESTAMPTZ '{window_start}+00'
), runs AS (
  SELECT job_id, count(DISTINCT run_id) AS n_runs,
    count(DISTINCT run_id) FILTER (result_state = 'SUCCEEDED') AS n_succeeded,
    count(DISTINCT run_id) FILTER (result_state IN ('FAILED', 'ERROR', 'TIMED_OUT')) AS n_failed,
    sum(CAST(floor(epoch(period_end_time)) - floor(epoch(period_start_time)) AS BIGINT)) AS run_seconds
  FROM slices GROUP BY job_id
), billed AS (
  SELECT *, usage_metadata.job_id AS job_id FROM billing_usage
  WHERE usage_date >= DATE '{start_date}' AND usage_metadata.job_id IS NOT NULL
), priced AS (
  SELECT b.record_id, p.pricing."default" AS price
  FROM billed b JOIN list_prices p
    ON p.sku_name = b.sku_name AND p.cloud = b.cloud AND p.usage_unit = b.usage_unit
   AND p.price_start_time <= b.usage_end_time AND (p.price_end_time IS NULL OR b.usage_end_time < p.price_end_time)
  QUALIFY row_number() OVER (PARTITION BY b.record_id ORDER BY p.price_start_time DESC, p.currency_code DESC) = 1
), spend AS (
  SELECT b.job_id, sum(b.usage_quantity) AS dbus, sum(b.usage_quantity * p.price) AS list_cost
  FROM billed b LEFT JOIN priced p USING (record_id)
  WHERE b.usage_unit IS NULL OR upper(b.usage_unit) = 'DBU' GROUP BY b.job_id
), targets AS (
  SELECT entity_id, count(DISTINCT target_table_full_name) AS n FROM table_lineage
  WHERE event_date >= DATE '{start_date}' AND entity_type = 'JOB' GROUP BY entity_id
), jobs AS (
  SELECT job_id FROM job_changes UNION SELECT job_id FROM slices UNION SELECT job_id FROM billed
)
SELECT j.job_id, n.name AS job_name, CASE WHEN n.job_id IS NOT NULL THEN n.delete_time IS NOT NULL END AS is_deleted,
  coalesce(r.n_runs, 0) AS n_runs, coalesce(r.n_succeeded, 0) AS n_succeeded, coalesce(r.n_failed, 0) AS n_failed,
  coalesce(r.run_seconds, 0) AS run_seconds, coalesce(s.dbus, 0) AS dbus, s.list_cost,
  coalesce(t.n, 0) AS n_tables_written
FROM jobs j LEFT JOIN named n USING (job_id) LEFT JOIN runs r USING (job_id) LEFT JOIN spend s USING (job_id)
  LEFT JOIN targets t ON t.entity_id = CAST(j.job_id AS VARCHAR)
WHERE j.job_id IS NOT NULL
