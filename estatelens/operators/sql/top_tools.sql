SELECT tool, detection_method, confidence, n_events, n_distinct_users, sum_elapsed_ms
FROM ({sql:tool_fingerprints}) ORDER BY n_events DESC NULLS LAST, tool, detection_method LIMIT 14
