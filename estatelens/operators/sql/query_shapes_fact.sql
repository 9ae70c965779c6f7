SELECT *, 'complete' AS extract_status FROM ({sql:query_shapes})
