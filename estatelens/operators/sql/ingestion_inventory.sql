WITH d AS ({sql:copy_history_daily})
SELECT table_catalog, table_schema, table_name, load_method,
  count(DISTINCT load_date) AS n_days_with_writes, sum(n_files)::BIGINT AS n_files,
  sum(rows_loaded)::BIGINT AS rows_loaded, sum(bytes_loaded)::BIGINT AS bytes_loaded,
  sum(n_files)::DOUBLE / greatest(1, count(DISTINCT load_date))::DOUBLE AS files_per_observed_day,
  min(first_load_time) AS first_load_time, max(last_load_time) AS last_load_time,
  TIMESTAMP '{window_start}' AS window_start, TIMESTAMP '{anchor}' AS window_end, 'complete' AS extract_status
FROM d WHERE load_status = 'loaded'
GROUP BY ALL
