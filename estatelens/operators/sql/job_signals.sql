WITH j AS ({sql:latest_jobs}),
hits AS (
  SELECT 'lakeflow_jobs' AS signal, job_name AS label FROM j WHERE delete_time IS NULL
  UNION ALL SELECT 'scheduled_jobs', job_name || ' (' || trigger_type || ')' FROM j
    WHERE delete_time IS NULL AND coalesce(trigger_type, '') NOT IN ('', 'MANUAL') AND NOT coalesce(paused, false)
),
names AS (SELECT * FROM (VALUES ('lakeflow_jobs'), ('scheduled_jobs')) v(signal))
SELECT names.signal, count(hits.signal)::BIGINT AS n,
  coalesce(list_slice(list_sort(list_distinct(list(hits.label) FILTER (WHERE hits.label IS NOT NULL))), 1, 20), []::VARCHAR[]) AS sample_objects
FROM names LEFT JOIN hits ON hits.signal = names.signal
GROUP BY names.signal
