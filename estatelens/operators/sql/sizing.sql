SELECT table_id, table_catalog, table_schema, table_name, table_type, row_count, bytes,
  NULL::BIGINT AS active_bytes, NULL::BIGINT AS time_travel_bytes, NULL::BIGINT AS failsafe_bytes,
  NULL::BIGINT AS retained_for_clone_bytes, retention_time,
  (table_catalog = 'SNOWFLAKE' OR starts_with(table_catalog, 'USER$')) AS is_system,
  'complete' AS tables_extract_status, 'unavailable' AS storage_extract_status
FROM catalog_tables
WHERE deleted IS NULL AND table_type IN ('BASE TABLE', 'MATERIALIZED VIEW')
