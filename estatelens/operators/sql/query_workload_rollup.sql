WITH fs AS ({final_statements}),
base AS (
  SELECT warehouse_name, query_type, CAST(timezone('UTC', start_time) AS DATE) AS usage_date, *
    EXCLUDE (warehouse_name, query_type)
  FROM fs
  WHERE start_time >= TIMESTAMPTZ '{window_start}+00' AND start_time < TIMESTAMPTZ '{anchor}+00'
    AND NOT coalesce(is_client_generated_statement, false)
),
ranked AS (
  SELECT *, count(*) OVER g AS n,
    row_number() OVER (PARTITION BY warehouse_name, query_type, usage_date ORDER BY total_elapsed_time) AS r_e,
    row_number() OVER (PARTITION BY warehouse_name, query_type, usage_date ORDER BY bytes_scanned) AS r_b
  FROM base WINDOW g AS (PARTITION BY warehouse_name, query_type, usage_date)
)
SELECT warehouse_name, query_type, usage_date,
  count(*) AS n_queries,
  count(*) FILTER (WHERE execution_status = 'SUCCESS') AS n_succeeded,
  sum(total_elapsed_time)::BIGINT AS sum_elapsed_ms,
  max(CASE WHEN r_e = (95 * n + 99) // 100 THEN total_elapsed_time END)::DOUBLE AS p95_elapsed_ms,
  sum(bytes_scanned)::BIGINT AS sum_bytes_scanned,
  max(CASE WHEN r_b = (n + 1) // 2 THEN bytes_scanned END)::DOUBLE AS p50_bytes_scanned,
  max(CASE WHEN r_b = (95 * n + 99) // 100 THEN bytes_scanned END)::DOUBLE AS p95_bytes_scanned,
  count(*) FILTER (WHERE bytes_spilled_to_local_storage > 0) AS n_spilled_local,
  count(*) FILTER (WHERE bytes_spilled_to_remote_storage > 0) AS n_spilled_remote,
  sum(bytes_spilled_to_local_storage)::BIGINT AS sum_bytes_spilled_local,
  sum(bytes_spilled_to_remote_storage)::BIGINT AS sum_bytes_spilled_remote,
  sum(queued_overload_time)::BIGINT AS sum_queued_overload_ms
FROM ranked
GROUP BY warehouse_name, query_type, usage_date
