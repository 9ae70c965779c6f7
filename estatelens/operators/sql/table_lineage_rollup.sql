SELECT source_table_full_name, source_type, target_table_full_name, target_type, entity_type,
  count(*) AS n_events, count(DISTINCT event_date) AS n_active_days,
  min(event_date) AS first_seen, max(event_date) AS last_seen
FROM table_lineage
WHERE event_date >= DATE '{start_date}'
  AND (source_table_full_name IS NOT NULL OR target_table_full_name IS NOT NULL)
GROUP BY ALL
