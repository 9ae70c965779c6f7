WITH m AS (
  SELECT DISTINCT ON (warehouse_id, start_time) * FROM warehouse_metering
  WHERE start_time >= TIMESTAMPTZ '{window_start}+00'
)
SELECT warehouse_name, CAST(timezone('UTC', start_time) AS DATE) AS usage_date,
  sum(credits_used) AS credits_used, sum(credits_used_compute) AS credits_used_compute,
  sum(credits_used_cloud_services) AS credits_used_cloud_services, 'complete' AS metering_extract_status
FROM m GROUP BY ALL
