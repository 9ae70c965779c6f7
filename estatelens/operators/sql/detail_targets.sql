WITH picked AS (
  SELECT table_catalog, table_schema, table_name FROM catalog_tables
  WHERE deleted IS NULL AND table_catalog <> 'SNOWFLAKE' AND NOT starts_with(table_catalog, 'USER$')
    AND table_schema <> 'INFORMATION_SCHEMA'
    AND table_type IN ('BASE TABLE', 'EXTERNAL TABLE', 'DYNAMIC TABLE', 'EVENT TABLE')
)
SELECT *, (SELECT count(*) FROM picked) > 2000 AS truncated
FROM picked ORDER BY table_catalog, table_schema, table_name LIMIT 2000
