WITH parts AS (
  SELECT coalesce(client_application_id, '(unknown client)') AS tool, 'client_application' AS detection_method,
    'high' AS confidence, n_queries, n_distinct_users, sum_elapsed_ms, first_seen, last_seen
  FROM ({sql:client_app_fingerprints})
  UNION ALL
  SELECT query_tag_tool, 'query_tag', 'medium', n_queries, n_distinct_users, sum_elapsed_ms, first_seen, last_seen
  FROM ({sql:query_tag_fingerprints})
)
SELECT tool, detection_method, confidence, sum(n_queries)::BIGINT AS n_events,
  max(n_distinct_users)::BIGINT AS n_distinct_users, sum(sum_elapsed_ms)::BIGINT AS sum_elapsed_ms,
  min(first_seen) AS first_seen, max(last_seen) AS last_seen,
  TIMESTAMP '{window_start}' AS window_start, TIMESTAMP '{anchor}' AS window_end, 'complete' AS extract_status
FROM parts GROUP BY 1, 2, 3
