WITH live AS (SELECT table_id, table_catalog, table_schema, table_name FROM catalog_tables WHERE deleted IS NULL)
SELECT *, (SELECT count(*) FROM live) > 10000 AS truncated
FROM live ORDER BY table_catalog, table_schema, table_name, table_id LIMIT 10000
