WITH t AS (SELECT * FROM ({sql:catalog_snapshot})
           WHERE table_type = 'BASE TABLE' AND table_catalog <> 'SNOWFLAKE' AND NOT starts_with(table_catalog, 'USER$')),
r AS (SELECT object_name, sum(n_reads)::BIGINT AS n_reads, max(last_read) AS last_read
      FROM ({sql:table_read_heat}) GROUP BY 1),
l AS (SELECT table_catalog, table_schema, table_name, sum(n_files)::BIGINT AS n, max(last_load_time) AS last_load_time
      FROM ({sql:copy_history_daily}) WHERE load_status = 'loaded' GROUP BY 1, 2, 3)
SELECT t.table_id, t.table_catalog, t.table_schema, t.table_name, t.bytes,
  coalesce(r.n_reads, 0)::BIGINT AS n_reads, r.last_read, coalesce(l.n, 0)::BIGINT AS n_files_loaded, l.last_load_time
FROM t
LEFT JOIN r ON r.object_name = t.table_catalog || '.' || t.table_schema || '.' || t.table_name
LEFT JOIN l ON l.table_catalog = t.table_catalog AND l.table_schema = t.table_schema AND l.table_name = t.table_name
