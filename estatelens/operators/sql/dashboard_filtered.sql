WITH work AS (
  SELECT * FROM ({sql:workload_rollup_fact})
  WHERE warehouse_name IN ('XFORM_HEAVY_WH', 'BI_WH_00') AND usage_date BETWEEN DATE '2026-10-10' AND DATE '2026-10-20'
)
SELECT 'spend_daily' AS panel, strftime(usage_date, '%Y-%m-%d') AS name, warehouse_name AS series, CAST(sum(credits_used) AS DOUBLE) AS value
FROM ({sql:spend_profile}) WHERE warehouse_name IN ('XFORM_HEAVY_WH', 'BI_WH_00') GROUP BY ALL
UNION ALL
SELECT 'queued_overload', strftime(usage_date, '%Y-%m-%d'), warehouse_name, sum(sum_queued_overload_ms) FROM work GROUP BY ALL
UNION ALL
SELECT 'workload_points', warehouse_name, query_type, sum(n_queries) FROM work GROUP BY ALL
UNION ALL
SELECT 'concurrency_series', strftime(hour_start, '%Y-%m-%d %H:00'), warehouse_name, max(peak_concurrent_queries)
FROM ({sql:concurrency_profile}) WHERE warehouse_name IN ('XFORM_HEAVY_WH', 'BI_WH_00')
  AND CAST(hour_start AS DATE) BETWEEN DATE '2026-10-10' AND DATE '2026-10-20' GROUP BY ALL
UNION ALL
SELECT 'spend_layers', layer, method, sum(dbus) FROM ({sql:spend_by_layer})
WHERE usage_date BETWEEN DATE '2026-10-10' AND DATE '2026-10-20' GROUP BY ALL
UNION ALL
SELECT 'storage_by_database', table_catalog, 'tables', count(*) FROM ({sql:sizing})
WHERE table_catalog = 'RAW00' AND NOT coalesce(is_system, false) GROUP BY ALL
UNION ALL
SELECT 'ingestion_by_database', table_catalog, load_method, sum(bytes_loaded) FROM ({sql:ingestion_inventory})
WHERE table_catalog = 'RAW00' GROUP BY ALL
