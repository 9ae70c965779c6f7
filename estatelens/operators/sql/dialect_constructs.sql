WITH d AS ({sql:query_dialect_constructs}),
t AS (
  SELECT coalesce(sum(n_queries_scanned), 0)::BIGINT AS scanned,
    coalesce(sum(n_flatten), 0)::BIGINT AS flatten, coalesce(sum(n_colon_path), 0)::BIGINT AS colon_path,
    coalesce(sum(n_pivot_unpivot), 0)::BIGINT AS pivot_unpivot, coalesce(sum(n_connect_by), 0)::BIGINT AS connect_by,
    coalesce(sum(n_match_recognize), 0)::BIGINT AS match_recognize, coalesce(sum(n_time_travel), 0)::BIGINT AS time_travel,
    coalesce(sum(n_result_scan), 0)::BIGINT AS result_scan, coalesce(sum(n_identifier_fn), 0)::BIGINT AS identifier_fn
  FROM d
)
SELECT construct, n_queries_matched, scanned AS n_queries_scanned, 'complete' AS extract_status
FROM t UNPIVOT (n_queries_matched FOR construct IN (flatten, colon_path, pivot_unpivot, connect_by,
  match_recognize, time_travel, result_scan, identifier_fn))
