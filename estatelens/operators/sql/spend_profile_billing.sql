WITH b AS ({sql:billing_usage_daily}),
names AS (SELECT warehouse_id, min(warehouse_name) AS n FROM warehouse_metering WHERE warehouse_id IS NOT NULL GROUP BY 1)
SELECT coalesce(names.n, b.warehouse_id,
    CASE WHEN b.is_serverless AND b.billing_origin_product IN ('JOBS', 'INTERACTIVE', 'ALL_PURPOSE') THEN 'serverless compute' END,
    lower(b.billing_origin_product)) AS warehouse_name,
  b.usage_date, sum(b.usage_quantity)::DOUBLE AS credits_used, sum(b.usage_quantity)::DOUBLE AS credits_used_compute,
  0.0::DOUBLE AS credits_used_cloud_services, sum(b.list_cost)::DOUBLE AS list_cost,
  min(b.billing_origin_product) AS billing_origin_product, 'complete' AS metering_extract_status
FROM b LEFT JOIN names ON names.warehouse_id = b.warehouse_id
WHERE upper(coalesce(b.usage_unit, 'DBU')) = 'DBU'
GROUP BY 1, 2
