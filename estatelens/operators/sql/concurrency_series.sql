SELECT strftime(hour_start, '%Y-%m-%d %H:00') AS t, warehouse_name, max(peak_concurrent_queries)::BIGINT AS peak,
  avg(avg_concurrent_queries) AS avg_c
FROM ({sql:concurrency_profile}) GROUP BY 1, 2
