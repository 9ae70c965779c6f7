WITH fs AS ({final_statements}),
base AS (
  SELECT *, CAST(timezone('UTC', start_time) AS DATE) AS usage_date
  FROM fs
  WHERE start_time >= TIMESTAMPTZ '{window_start}+00' AND start_time < TIMESTAMPTZ '{anchor}+00'
),
ranked AS (
  SELECT *, count(*) OVER g AS n,
    row_number() OVER (PARTITION BY compute_type, warehouse_id, query_type, usage_date ORDER BY total_elapsed_time) AS r_e,
    row_number() OVER (PARTITION BY compute_type, warehouse_id, query_type, usage_date ORDER BY bytes_scanned) AS r_b
  FROM base WINDOW g AS (PARTITION BY compute_type, warehouse_id, query_type, usage_date)
)
SELECT compute_type, warehouse_id, query_type, usage_date,
  count(*) AS n_queries,
  count(*) FILTER (WHERE execution_status = 'SUCCESS') AS n_succeeded,
  count(*) FILTER (WHERE from_result_cache) AS n_from_cache,
  sum(total_elapsed_time)::BIGINT AS sum_elapsed_ms,
  max(CASE WHEN r_e = (95 * n + 99) // 100 THEN total_elapsed_time END)::DOUBLE AS p95_elapsed_ms,
  sum(bytes_scanned)::BIGINT AS sum_bytes_scanned,
  max(CASE WHEN r_b = (95 * n + 99) // 100 THEN bytes_scanned END)::DOUBLE AS p95_bytes_scanned,
  sum(bytes_written)::BIGINT AS sum_bytes_written,
  sum(rows_produced)::BIGINT AS sum_rows_produced,
  count(*) FILTER (WHERE bytes_spilled_to_local_storage > 0) AS n_spilled,
  sum(bytes_spilled_to_local_storage)::BIGINT AS sum_bytes_spilled_local,
  sum(queued_overload_time)::BIGINT AS sum_queued_overload_ms,
  sum(queued_provisioning_time)::BIGINT AS sum_queued_provisioning_ms
FROM ranked
GROUP BY compute_type, warehouse_id, query_type, usage_date
