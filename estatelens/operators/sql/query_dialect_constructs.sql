WITH fs AS ({final_statements})
SELECT CAST(timezone('UTC', start_time) AS DATE) AS usage_date,
  count(*) AS n_queries_scanned,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\bFLATTEN\s*\(')) AS n_flatten,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)[A-Za-z0-9_"\]]:[A-Za-z_"]')) AS n_colon_path,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\b(PIVOT|UNPIVOT)\s*\(')) AS n_pivot_unpivot,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\bCONNECT\s+BY\b')) AS n_connect_by,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\bMATCH_RECOGNIZE\b')) AS n_match_recognize,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\b(AT|BEFORE)\s*\(\s*(OFFSET|TIMESTAMP|STATEMENT)\s*=>')) AS n_time_travel,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\bRESULT_SCAN\s*\(')) AS n_result_scan,
  count(*) FILTER (WHERE regexp_matches(query_text, '(?is)\bIDENTIFIER\s*\(')) AS n_identifier_fn
FROM fs
WHERE start_time >= TIMESTAMPTZ '{window_start}+00' AND start_time < TIMESTAMPTZ '{anchor}+00'
  AND NOT coalesce(is_client_generated_statement, false)
GROUP BY 1
