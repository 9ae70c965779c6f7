WITH c AS (
  SELECT DISTINCT ON (stage_location, file_name) * FROM copy_history
  WHERE last_load_time >= TIMESTAMPTZ '{window_start}+00'
)
SELECT table_catalog_name AS table_catalog, table_schema_name AS table_schema, table_name,
  CAST(timezone('UTC', last_load_time) AS DATE) AS load_date,
  CASE WHEN pipe_name IS NOT NULL THEN 'snowpipe' ELSE 'copy_into' END AS load_method,
  CASE WHEN status IN ('Loaded', 'Partially loaded') THEN 'loaded' WHEN status = 'Load failed' THEN 'failed'
    ELSE 'skipped' END AS load_status,
  count(*) AS n_files, sum(row_count)::BIGINT AS rows_loaded, sum(file_size)::BIGINT AS bytes_loaded,
  count(*) FILTER (WHERE coalesce(error_count, 0) > 0) AS n_files_with_errors,
  timezone('UTC', min(last_load_time)) AS first_load_time, timezone('UTC', max(last_load_time)) AS last_load_time
FROM c GROUP BY ALL
