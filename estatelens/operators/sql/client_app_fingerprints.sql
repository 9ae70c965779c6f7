WITH fs AS ({final_statements})
SELECT s.client_application_id, q.warehouse_name, CAST(timezone('UTC', q.start_time) AS DATE) AS usage_date,
  count(*) AS n_queries, count(DISTINCT q.user_name) AS n_distinct_users,
  sum(q.total_elapsed_time)::BIGINT AS sum_elapsed_ms, sum(q.bytes_scanned)::BIGINT AS sum_bytes_scanned,
  timezone('UTC', min(q.start_time)) AS first_seen, timezone('UTC', max(q.start_time)) AS last_seen
FROM fs q LEFT JOIN user_sessions s ON s.session_id = q.session_id
WHERE q.start_time >= TIMESTAMPTZ '{window_start}+00' AND q.start_time < TIMESTAMPTZ '{anchor}+00'
  AND NOT coalesce(q.is_client_generated_statement, false)
GROUP BY ALL
