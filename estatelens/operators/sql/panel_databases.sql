SELECT coalesce(table_catalog, '(unattributed)') AS table_catalog, sum(active_bytes)::BIGINT AS active_bytes
FROM ({sql:sizing}) WHERE NOT coalesce(is_system, false)
GROUP BY 1 ORDER BY active_bytes DESC NULLS LAST, table_catalog
