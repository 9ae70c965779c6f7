WITH u AS (SELECT * FROM billing_usage WHERE usage_date >= DATE '{start_date}'),
priced AS (
  SELECT u.record_id, p.pricing."default" AS price, p.currency_code,
    row_number() OVER (PARTITION BY u.record_id ORDER BY p.price_start_time DESC, p.currency_code DESC) AS r
  FROM u JOIN list_prices p
    ON p.sku_name = u.sku_name AND p.cloud = u.cloud AND p.usage_unit = u.usage_unit
   AND p.price_start_time <= u.usage_end_time
   AND (p.price_end_time IS NULL OR u.usage_end_time < p.price_end_time)
)
SELECT u.usage_date, u.billing_origin_product, u.sku_name, u.usage_unit, u.usage_type,
  u.usage_metadata.warehouse_id AS warehouse_id, u.product_features.is_serverless AS is_serverless,
  CAST(sum(u.usage_quantity) AS DECIMAL(38,6)) AS usage_quantity,
  CAST(sum(u.usage_quantity * pr.price) AS DECIMAL(38,12)) AS list_cost,
  max(pr.currency_code) AS currency_code
FROM u LEFT JOIN (SELECT * FROM priced WHERE r = 1) pr ON pr.record_id = u.record_id
GROUP BY ALL
