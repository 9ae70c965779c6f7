WITH r AS ({sql:table_lineage_rollup}),
hits AS (
  SELECT 'pipeline_or_job_written_tables' AS signal, target_table_full_name AS label FROM r
    WHERE target_table_full_name IS NOT NULL AND entity_type IN ('JOB', 'PIPELINE')
      AND split_part(target_table_full_name, '.', 1) NOT IN ('system', 'samples', 'hive_metastore', '__databricks_internal')
  UNION ALL SELECT 'table_lineage_edges', source_table_full_name || ' -> ' || target_table_full_name FROM r
    WHERE source_table_full_name IS NOT NULL AND target_table_full_name IS NOT NULL
      AND split_part(target_table_full_name, '.', 1) NOT IN ('system', 'samples', 'hive_metastore', '__databricks_internal')
),
names AS (SELECT * FROM (VALUES ('pipeline_or_job_written_tables'), ('table_lineage_edges')) v(signal))
SELECT names.signal,
  (CASE WHEN names.signal = 'pipeline_or_job_written_tables' THEN count(DISTINCT hits.label) ELSE count(hits.signal) END)::BIGINT AS n,
  coalesce(list_slice(list_sort(list_distinct(list(hits.label) FILTER (WHERE hits.label IS NOT NULL))), 1, 20), []::VARCHAR[]) AS sample_objects
FROM names LEFT JOIN hits ON hits.signal = names.signal
GROUP BY names.signal
