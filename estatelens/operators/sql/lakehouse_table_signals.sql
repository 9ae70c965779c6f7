WITH rows AS (
  SELECT *, upper(coalesce(data_source_format, '')) AS f, coalesce(table_type, '') AS t,
    table_catalog || '.' || table_schema || '.' || table_name AS name,
    CASE WHEN detail_error IS NULL THEN detail END AS d
  FROM lakehouse_tables
  WHERE table_catalog NOT IN ('system', 'samples', 'hive_metastore', '__databricks_internal')
    AND NOT starts_with(table_name, '__materialization_') AND NOT starts_with(table_name, 'event_log_')
), flat AS (
  SELECT *, lower(coalesce(d.properties['delta.universalFormat.enabledFormats'], '')) AS uniform,
    array_to_string(d.table_features, ',') AS features, lower(coalesce(d.properties['delta.columnMapping.mode'], '')) AS mapping,
    lower(coalesce(d.properties['delta.enableDeletionVectors'], '')) = 'true' AS dv,
    lower(coalesce(d.properties['delta.enableChangeDataFeed'], '')) = 'true' AS cdf
  FROM rows
), tests AS (
  SELECT name, unnest([
    {'signal': 'managed_iceberg_tables', 'holds': f = 'ICEBERG'},
    {'signal': 'uniform_iceberg_tables', 'holds': contains(uniform, 'iceberg')},
    {'signal': 'external_tables', 'holds': t = 'EXTERNAL'},
    {'signal': 'non_delta_formats', 'holds': t IN ('MANAGED', 'EXTERNAL') AND f NOT IN ('DELTA', 'ICEBERG')},
    {'signal': 'shallow_clones', 'holds': ends_with(t, 'SHALLOW_CLONE')},
    {'signal': 'materialized_views', 'holds': t = 'MATERIALIZED_VIEW'},
    {'signal': 'streaming_tables', 'holds': t = 'STREAMING_TABLE'},
    {'signal': 'foreign_tables', 'holds': t = 'FOREIGN'},
    {'signal': 'partitioned_tables', 'holds': array_to_string(d.partition_columns, ',') <> ''},
    {'signal': 'liquid_clustering', 'holds': array_to_string(d.clustering_columns, ',') <> ''},
    {'signal': 'deletion_vectors', 'holds': dv OR contains(coalesce(features, ''), 'deletionVectors')},
    {'signal': 'change_data_feed', 'holds': cdf OR contains(coalesce(features, ''), 'changeDataFeed')},
    {'signal': 'column_mapping', 'holds': mapping NOT IN ('', 'none')},
    {'signal': 'table_detail_errors', 'holds': detail_error IS NOT NULL},
    {'signal': 'identity_columns', 'holds': contains(features, 'identityColumns')},
    {'signal': 'generated_columns', 'holds': contains(features, 'generatedColumns')}]) AS x
  FROM flat
)
SELECT x.signal AS signal, count(*) FILTER (x.holds) AS n,
  coalesce(list_sort(list(DISTINCT name) FILTER (x.holds)), [])[1:20] AS sample_objects
FROM tests GROUP BY ALL
