WITH c AS ({sql:query_concurrency}),
m AS ({sql:warehouse_metering_window}),
credits AS (SELECT warehouse_name, date_trunc('hour', start_time) AS hour_start, sum(credits_used) AS credits_used
            FROM m GROUP BY 1, 2)
SELECT c.warehouse_name, c.hour_start, c.peak AS peak_concurrent_queries, c.avg AS avg_concurrent_queries,
  c.busy_seconds, credits.credits_used, 'complete' AS load_extract_status, 'complete' AS metering_extract_status
FROM c LEFT JOIN credits ON credits.warehouse_name = c.warehouse_name AND credits.hour_start = c.hour_start
