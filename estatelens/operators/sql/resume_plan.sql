WITH deciding AS (
  SELECT * FROM (SELECT DISTINCT * FROM extract_attempts)
  WHERE outcome IS DISTINCT FROM 'unavailable'
  QUALIFY row_number() OVER (PARTITION BY collection_id, extractor ORDER BY source_order) = 1
), resolved AS (
  SELECT e.collection_id, e.extractor, d.source_label, d.rows_read, d.visibility_bound,
    CASE WHEN e.profile = 'lite' AND e.min_profile = 'standard' THEN 'not_requested'
         WHEN NOT EXISTS (SELECT 1 FROM extract_attempts a
                          WHERE a.collection_id = e.collection_id AND a.extractor = e.extractor) THEN 'interrupted'
         WHEN d.collection_id IS NULL THEN 'unavailable'
         WHEN d.outcome = 'success' THEN 'complete'
         WHEN d.outcome = 'partial' THEN 'partial' ELSE 'failed' END AS status
  FROM collection_extractors e LEFT JOIN deciding d USING (collection_id, extractor)
)
SELECT collection_id, extractor, status,
  CASE WHEN status IN ('complete', 'partial') THEN source_label END AS source_used,
  CASE WHEN status IN ('complete', 'partial') THEN rows_read END AS rows_written,
  status = 'partial' OR (status = 'complete' AND coalesce(visibility_bound, false)) AS lower_bound,
  status NOT IN ('complete', 'not_requested') AS redo
FROM resolved
