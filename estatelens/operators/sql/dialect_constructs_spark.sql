WITH d AS ({sql:query_dialect_constructs_spark}),
t AS (
  SELECT coalesce(sum(n_lateral_view), 0)::BIGINT AS lateral_view, coalesce(sum(n_lambda), 0)::BIGINT AS "lambda",
    coalesce(sum(n_variant_path), 0)::BIGINT AS variant_path, coalesce(sum(n_time_travel), 0)::BIGINT AS time_travel,
    coalesce(sum(n_merge), 0)::BIGINT AS "merge", coalesce(sum(n_pivot_unpivot), 0)::BIGINT AS pivot_unpivot,
    coalesce(sum(n_file_stream_sources), 0)::BIGINT AS file_stream_sources,
    coalesce(sum(n_apply_changes), 0)::BIGINT AS apply_changes,
    coalesce(sum(n_change_feed_reads), 0)::BIGINT AS change_feed_reads,
    coalesce(sum(n_ai_functions), 0)::BIGINT AS ai_functions, coalesce(sum(n_json_functions), 0)::BIGINT AS json_functions,
    coalesce(sum(n_identifier_fn), 0)::BIGINT AS identifier_fn,
    coalesce(sum(n_delta_maintenance), 0)::BIGINT AS delta_maintenance
  FROM d
)
SELECT construct, n_queries_matched, 'complete' AS dialect_extract_status
FROM t UNPIVOT (n_queries_matched FOR construct IN (lateral_view, "lambda", variant_path, time_travel, "merge",
  pivot_unpivot, file_stream_sources, apply_changes, change_feed_reads, ai_functions, json_functions,
  identifier_fn, delta_maintenance))
