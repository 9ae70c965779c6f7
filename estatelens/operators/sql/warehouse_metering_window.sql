SELECT DISTINCT ON (warehouse_id, start_time) timezone('UTC', start_time) AS start_time,
  timezone('UTC', end_time) AS end_time, warehouse_name, credits_used, credits_used_compute,
  credits_used_cloud_services
FROM warehouse_metering
WHERE start_time >= TIMESTAMPTZ '{window_start}+00'
