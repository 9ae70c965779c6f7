SELECT warehouse_name, query_type, sign(bytes_scanned) * log10(1 + abs(bytes_scanned)) AS x,
  sign(elapsed_ms) * log10(1 + abs(elapsed_ms)) AS y, n_queries
FROM ({sql:workload_points})
