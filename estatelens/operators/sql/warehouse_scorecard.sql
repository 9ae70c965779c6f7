WITH w AS (SELECT warehouse_name, sum(n_queries)::BIGINT AS n_queries, sum(sum_elapsed_ms)::BIGINT AS sum_elapsed_ms
           FROM ({sql:workload_rollup_fact}) WHERE warehouse_name IS NOT NULL GROUP BY 1),
s AS (SELECT warehouse_name, sum(credits_used) AS credits FROM ({sql:spend_profile})
      WHERE warehouse_name IS NOT NULL GROUP BY 1),
c AS (SELECT warehouse_name, max(peak_concurrent_queries)::BIGINT AS peak_concurrency,
        count(*) FILTER (WHERE busy_seconds > 0)::BIGINT AS busy_hours
      FROM ({sql:concurrency_profile}) WHERE warehouse_name IS NOT NULL GROUP BY 1),
names AS (SELECT warehouse_name FROM w UNION SELECT warehouse_name FROM s UNION SELECT warehouse_name FROM c)
SELECT names.warehouse_name, w.n_queries, w.sum_elapsed_ms, s.credits, c.peak_concurrency, c.busy_hours
FROM names LEFT JOIN w USING (warehouse_name) LEFT JOIN s USING (warehouse_name) LEFT JOIN c USING (warehouse_name)
