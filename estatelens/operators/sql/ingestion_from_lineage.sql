WITH r AS ({sql:table_lineage_rollup})
SELECT target_table_full_name, coalesce(entity_type, 'unattributed') AS entity_type,
  split_part(target_table_full_name, '.', 1) AS table_catalog,
  split_part(target_table_full_name, '.', 2) AS table_schema,
  split_part(target_table_full_name, '.', 3) AS table_name,
  max(n_active_days)::BIGINT AS n_active_days, sum(n_events)::BIGINT AS n_events,
  min(first_seen) AS first_seen, max(last_seen) AS last_seen,
  NULL::BIGINT AS n_files, NULL::BIGINT AS rows_loaded, NULL::BIGINT AS bytes_loaded
FROM r
WHERE target_table_full_name IS NOT NULL
  AND split_part(target_table_full_name, '.', 1) NOT IN ('system', 'samples', 'hive_metastore', '__databricks_internal')
GROUP BY 1, 2
