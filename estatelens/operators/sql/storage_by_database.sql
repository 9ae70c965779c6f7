SELECT coalesce(table_catalog, '(unattributed)') AS name,
  sum(active_bytes)::BIGINT AS active, sum(time_travel_bytes)::BIGINT AS time_travel,
  sum(failsafe_bytes)::BIGINT AS failsafe, sum(retained_for_clone_bytes)::BIGINT AS retained_for_clone,
  sum(coalesce(active_bytes, 0) + coalesce(time_travel_bytes, 0) + coalesce(failsafe_bytes, 0)
      + coalesce(retained_for_clone_bytes, 0))::BIGINT AS total,
  count(*) AS tables
FROM ({sql:sizing}) WHERE NOT coalesce(is_system, false)
GROUP BY 1 ORDER BY total DESC NULLS LAST, name
