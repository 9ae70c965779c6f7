WITH valid AS (
  SELECT * FROM query_history
  WHERE NOT coalesce(end_time < start_time, false) AND NOT coalesce(total_elapsed_time < 0, false)
)
SELECT query_id, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
  execution_status, query_type, warehouse_id, warehouse_name, compute_type, session_id, user_name,
  total_elapsed_time, bytes_scanned, bytes_written, query_parameterized_hash
FROM valid
QUALIFY row_number() OVER (PARTITION BY query_id
  ORDER BY (execution_status = 'RUNNING'), end_time DESC NULLS LAST, execution_status) = 1
