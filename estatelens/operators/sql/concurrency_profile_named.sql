WITH names AS (SELECT warehouse_id, min(warehouse_name) AS n FROM warehouse_metering WHERE warehouse_id IS NOT NULL GROUP BY 1)
SELECT p.warehouse_id, coalesce(names.n, p.warehouse_id) AS warehouse_name, p.hour_start,
  p.peak AS peak_concurrent_queries, p.n_started, NULL::DOUBLE AS avg_concurrent_queries,
  NULL::DOUBLE AS busy_seconds, 'complete' AS extract_status
FROM ({sql:query_concurrency_peak}) p LEFT JOIN names ON names.warehouse_id = p.warehouse_id
