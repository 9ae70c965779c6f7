WITH r AS (SELECT DISTINCT ON (record_id) * FROM billing_usage)
SELECT usage_date, workspace_id, sku_name, usage_unit, CAST(sum(usage_quantity) AS DECIMAL(38,6)) AS net_quantity,
  count(DISTINCT record_id) AS n_records
FROM r GROUP BY ALL
