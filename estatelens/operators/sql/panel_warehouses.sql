WITH n AS (
  SELECT warehouse_name, credits_used AS credits FROM ({sql:spend_profile})
  UNION ALL SELECT warehouse_name, NULL FROM ({sql:workload_rollup_fact})
  UNION ALL SELECT warehouse_name, NULL FROM ({sql:concurrency_profile})
)
SELECT warehouse_name, sum(credits) AS credits FROM n WHERE warehouse_name IS NOT NULL
GROUP BY 1 ORDER BY credits DESC NULLS LAST, warehouse_name
