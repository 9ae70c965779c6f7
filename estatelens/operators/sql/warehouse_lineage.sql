WITH statements AS (
  SELECT * FROM access_history
  WHERE query_start_time >= TIMESTAMPTZ '{window_start}+00' AND query_start_time < TIMESTAMPTZ '{anchor}+00'
  QUALIFY row_number() OVER (PARTITION BY query_id) = 1
), reads AS (
  SELECT DISTINCT query_id, unnest(json_extract_string(base_objects_accessed, '$[*].objectName')) AS source_name
  FROM statements WHERE json_valid(base_objects_accessed)
), writes AS (
  SELECT DISTINCT query_id, unnest(json_extract_string(objects_modified, '$[*].objectName')) AS target_name
  FROM statements WHERE json_valid(objects_modified)
)
SELECT source_name, target_name, count(*) AS n_statements, count(DISTINCT user_name) AS n_users,
  min(query_start_time) AS first_seen, max(query_start_time) AS last_seen
FROM reads JOIN writes USING (query_id) JOIN statements USING (query_id)
WHERE source_name <> target_name GROUP BY source_name, target_name
