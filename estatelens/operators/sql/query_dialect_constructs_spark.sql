WITH fs AS ({final_statements})
SELECT CAST(timezone('UTC', start_time) AS DATE) AS usage_date,
  count(*) AS n_queries_scanned,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\blateral\s+view\b')) AS n_lateral_view,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\b[a-z_][a-z0-9_]*\s*->')) AS n_lambda,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?s)[A-Za-z0-9_`\]]:[A-Za-z_`$]')) AS n_variant_path,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\b(version|timestamp)\s+as\s+of\b')) AS n_time_travel,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\bmerge\s+into\b')) AS n_merge,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\b(un)?pivot\s*\(')) AS n_pivot_unpivot,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\b(read_files|cloud_files|read_kafka|read_kinesis)\s*\(')) AS n_file_stream_sources,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\b(apply\s+changes|auto\s+cdc)\s+into\b')) AS n_apply_changes,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\btable_changes\s*\(')) AS n_change_feed_reads,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\bai_[a-z_]+\s*\(')) AS n_ai_functions,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\b(from_json|to_json|get_json_object|json_tuple|schema_of_json)\s*\(')) AS n_json_functions,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\bidentifier\s*\(')) AS n_identifier_fn,
  count(*) FILTER (WHERE query_type IN ('OPTIMIZE', 'VACUUM')) AS n_delta_maintenance
FROM fs
WHERE start_time >= TIMESTAMPTZ '{window_start}+00' AND start_time < TIMESTAMPTZ '{anchor}+00'
  AND query_text IS NOT NULL
GROUP BY 1
