SELECT table_id, table_catalog, table_schema, table_name
FROM catalog_tables
WHERE table_catalog = 'ANALYTICS00' OR (table_catalog = 'RAW00' AND table_schema = 'LANDING')
