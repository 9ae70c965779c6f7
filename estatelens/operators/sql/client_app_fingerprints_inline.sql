WITH fs AS ({final_statements})
SELECT client_application, client_driver, compute_type, CAST(timezone('UTC', start_time) AS DATE) AS usage_date,
  count(*) AS n_queries, count(DISTINCT user_name) AS n_distinct_users,
  sum(total_elapsed_time)::BIGINT AS sum_elapsed_ms, sum(bytes_scanned)::BIGINT AS sum_bytes_scanned,
  timezone('UTC', min(start_time)) AS first_seen, timezone('UTC', max(start_time)) AS last_seen
FROM fs
WHERE start_time >= TIMESTAMPTZ '{window_start}+00' AND start_time < TIMESTAMPTZ '{anchor}+00'
GROUP BY ALL
