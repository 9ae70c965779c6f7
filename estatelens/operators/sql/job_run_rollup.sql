WITH s AS (
  SELECT DISTINCT ON (run_id, period_start_time) * FROM job_run_timeline
  WHERE period_start_time >= TIMESTAMPTZ '{window_start}+00'
)
SELECT job_id, CAST(timezone('UTC', period_start_time) AS DATE) AS usage_date, trigger_type, run_type,
  count(DISTINCT run_id) AS n_runs,
  count(DISTINCT run_id) FILTER (WHERE result_state = 'SUCCEEDED') AS n_succeeded,
  count(DISTINCT run_id) FILTER (WHERE result_state IN ('FAILED', 'ERROR', 'TIMED_OUT')) AS n_failed,
  sum(epoch(date_trunc('second', period_end_time))::BIGINT - epoch(date_trunc('second', period_start_time))::BIGINT)::BIGINT AS sum_run_seconds
FROM s GROUP BY ALL
