SELECT table_id, table_catalog, table_schema, table_name, table_owner, table_type, is_transient,
  is_iceberg, is_dynamic, is_hybrid, clustering_key, auto_clustering_on, row_count, bytes,
  retention_time, timezone('UTC', created) AS created, timezone('UTC', last_altered) AS last_altered
FROM catalog_tables
WHERE deleted IS NULL AND table_schema <> 'INFORMATION_SCHEMA'
