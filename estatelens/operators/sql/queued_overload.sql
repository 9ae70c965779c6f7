SELECT strftime(usage_date, '%Y-%m-%d') AS day, warehouse_name, sum(sum_queued_overload_ms)::BIGINT AS queued_ms
FROM ({sql:workload_rollup_fact}) GROUP BY 1, 2 ORDER BY day, warehouse_name
