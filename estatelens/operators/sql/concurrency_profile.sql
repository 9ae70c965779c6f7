SELECT warehouse_name, hour_start, peak AS peak_concurrent_queries, avg AS avg_concurrent_queries,
  busy_seconds, 'complete' AS extract_status
FROM ({sql:query_concurrency})
