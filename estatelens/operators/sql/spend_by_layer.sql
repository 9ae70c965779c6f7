WITH b AS ({sql:billing_usage_daily}),
r AS ({sql:query_workload_rollup_compute}),
shares AS (
  SELECT warehouse_id, usage_date,
    sum(CASE WHEN upper(query_type) IN ('INSERT', 'MERGE', 'UPDATE', 'DELETE', 'COPY', 'CREATE',
      'CREATE_TABLE_AS_SELECT', 'REPLACE', 'REFRESH', 'TRUNCATE') THEN sum_elapsed_ms ELSE 0 END)::DOUBLE
      / sum(sum_elapsed_ms)::DOUBLE AS share
  FROM r WHERE warehouse_id IS NOT NULL GROUP BY 1, 2 HAVING sum(sum_elapsed_ms) > 0
),
rows AS (
  SELECT b.usage_date, upper(coalesce(b.billing_origin_product, 'UNKNOWN')) AS product,
    b.usage_quantity::DOUBLE AS q, b.list_cost::DOUBLE AS c,
    CASE WHEN upper(coalesce(b.billing_origin_product, 'UNKNOWN')) = 'SQL' AND s.share > 0 THEN s.share END AS share
  FROM b LEFT JOIN shares s ON s.warehouse_id = b.warehouse_id AND s.usage_date = b.usage_date
  WHERE upper(coalesce(b.usage_unit, 'DBU')) = 'DBU'
),
layered AS (
  SELECT *, CASE
    WHEN product IN ('DLT', 'LAKEFLOW_CONNECT') THEN 'ingestion'
    WHEN product IN ('JOBS') THEN 'transformation'
    WHEN product IN ('SQL') THEN 'bi_serving'
    WHEN product IN ('ALL_PURPOSE', 'INTERACTIVE', 'NOTEBOOKS') THEN 'interactive'
    WHEN product IN ('MODEL_SERVING', 'VECTOR_SEARCH', 'AI_FUNCTIONS', 'AI_GATEWAY', 'AI_RUNTIME', 'GENIE',
      'FOUNDATION_MODEL_TRAINING', 'AGENT_EVALUATION', 'AGENT_BRICKS', 'SUPERVISOR_AGENT', 'ONLINE_TABLES',
      'FEATURE_STORE') THEN 'ml_ai'
    ELSE 'platform' END AS layer
  FROM rows
),
parts AS (
  SELECT usage_date, layer, product, 'billed' AS method, q, c FROM layered WHERE share IS NULL
  UNION ALL
  SELECT usage_date, layer, product, 'estimated', q - q * share, c - c * share FROM layered
    WHERE share IS NOT NULL AND share < 1
  UNION ALL
  SELECT usage_date, 'transformation', product, 'estimated', q * share, c * share FROM layered
    WHERE share IS NOT NULL
)
SELECT usage_date, layer, product AS billing_origin_product, method, sum(q) AS dbus, sum(c) AS list_cost
FROM parts GROUP BY ALL
