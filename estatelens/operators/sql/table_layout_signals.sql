WITH t AS (
  SELECT *, table_catalog || '.' || table_schema || '.' || table_name AS label,
    CASE WHEN starts_with(upper(clustering_key), 'LINEAR(') THEN substr(clustering_key, 8, length(clustering_key) - 8)
      ELSE clustering_key END AS k,
    coalesce(retention_time, 1) AS rt
  FROM catalog_tables
  WHERE deleted IS NULL AND table_catalog <> 'SNOWFLAKE' AND NOT starts_with(table_catalog, 'USER$')
),
hits AS (
  SELECT 'transient_tables' AS signal, label FROM t
    WHERE table_type = 'BASE TABLE' AND upper(coalesce(is_transient::VARCHAR, 'NO')) IN ('YES', 'TRUE', 'Y')
  UNION ALL SELECT 'iceberg_tables', label FROM t WHERE upper(coalesce(is_iceberg::VARCHAR, 'NO')) IN ('YES', 'TRUE', 'Y')
  UNION ALL SELECT 'dynamic_tables', label FROM t WHERE upper(coalesce(is_dynamic::VARCHAR, 'NO')) IN ('YES', 'TRUE', 'Y')
  UNION ALL SELECT 'hybrid_tables', label FROM t WHERE upper(coalesce(is_hybrid::VARCHAR, 'NO')) IN ('YES', 'TRUE', 'Y')
  UNION ALL SELECT 'materialized_views', label FROM t WHERE table_type = 'MATERIALIZED VIEW'
  UNION ALL SELECT 'clustered_tables_by_column', label FROM t WHERE clustering_key IS NOT NULL AND NOT contains(k, '(')
  UNION ALL SELECT 'clustered_tables_by_expression', label FROM t WHERE clustering_key IS NOT NULL AND contains(k, '(')
  UNION ALL SELECT 'auto_clustering_enabled', label FROM t WHERE upper(coalesce(auto_clustering_on::VARCHAR, 'NO')) IN ('YES', 'TRUE', 'Y')
  UNION ALL SELECT 'extended_time_travel_8_14d', label FROM t WHERE rt BETWEEN 8 AND 14
  UNION ALL SELECT 'extended_time_travel_gt_14d', label FROM t WHERE rt > 14
),
names AS (SELECT * FROM (VALUES ('transient_tables'), ('iceberg_tables'), ('dynamic_tables'), ('hybrid_tables'),
  ('materialized_views'), ('clustered_tables_by_column'), ('clustered_tables_by_expression'),
  ('auto_clustering_enabled'), ('extended_time_travel_8_14d'), ('extended_time_travel_gt_14d')) v(signal))
SELECT names.signal, count(hits.signal)::BIGINT AS n,
  coalesce(list_slice(list_sort(list_distinct(list(hits.label) FILTER (WHERE hits.label IS NOT NULL))), 1, 20), []::VARCHAR[]) AS sample_objects
FROM names LEFT JOIN hits ON hits.signal = names.signal
GROUP BY names.signal
