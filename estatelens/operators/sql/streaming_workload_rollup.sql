WITH fs AS ({final_statements})
SELECT warehouse_name, date_trunc('hour', timezone('UTC', start_time)) AS window_start, count(*) AS n_queries,
  count(*) FILTER (WHERE execution_status = 'FAIL') AS n_failed, sum(total_elapsed_time)::BIGINT AS sum_elapsed_ms
FROM fs GROUP BY 1, 2
