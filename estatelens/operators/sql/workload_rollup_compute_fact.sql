WITH names AS (SELECT warehouse_id, min(warehouse_name) AS n FROM warehouse_metering WHERE warehouse_id IS NOT NULL GROUP BY 1)
SELECT coalesce(names.n, r.warehouse_id, CASE WHEN r.compute_type = 'SERVERLESS' THEN 'serverless' END,
    r.compute_type, 'unknown') AS warehouse_name,
  coalesce(r.query_type, 'OTHER') AS query_type, r.usage_date,
  sum(n_queries)::BIGINT AS n_queries, sum(n_succeeded)::BIGINT AS n_succeeded,
  sum(sum_elapsed_ms)::BIGINT AS sum_elapsed_ms, max(p95_elapsed_ms) AS p95_elapsed_ms,
  sum(sum_bytes_scanned)::BIGINT AS sum_bytes_scanned, sum(n_spilled)::BIGINT AS n_spilled_local,
  NULL::BIGINT AS n_spilled_remote, sum(sum_bytes_spilled_local)::BIGINT AS sum_bytes_spilled_local,
  NULL::BIGINT AS sum_bytes_spilled_remote, sum(sum_queued_overload_ms)::BIGINT AS sum_queued_overload_ms,
  'complete' AS extract_status
FROM ({sql:query_workload_rollup_compute}) r LEFT JOIN names ON names.warehouse_id = r.warehouse_id
GROUP BY 1, 2, 3
