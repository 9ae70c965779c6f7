SELECT coalesce(table_catalog, '(unattributed)') AS name, load_method, sum(bytes_loaded)::BIGINT AS bytes_loaded,
  sum(n_files)::BIGINT AS files, sum(rows_loaded)::BIGINT AS rows_loaded, count(*) AS tables
FROM ({sql:ingestion_inventory}) GROUP BY 1, 2 ORDER BY name, load_method
