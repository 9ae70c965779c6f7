SELECT coalesce(client_application, split_part(client_driver, ',', 1), lower(compute_type) || ' (no client tag)') AS tool,
  CASE WHEN client_application IS NOT NULL THEN 'query_history.client_application'
    WHEN client_driver IS NOT NULL THEN 'query_history.client_driver' ELSE 'query_history.compute_type' END AS detection_method,
  CASE WHEN client_application IS NOT NULL THEN 'high' ELSE 'medium' END AS confidence,
  sum(n_queries)::BIGINT AS n_events, max(n_distinct_users)::BIGINT AS n_distinct_users,
  sum(sum_elapsed_ms)::BIGINT AS sum_elapsed_ms, min(first_seen) AS first_seen, max(last_seen) AS last_seen
FROM ({sql:client_app_fingerprints_inline})
GROUP BY 1, 2, 3
