WITH a AS (
  SELECT DISTINCT ON (query_id) query_id, user_name, query_start_time, base_objects_accessed
  FROM access_history
  WHERE query_start_time >= TIMESTAMPTZ '{window_start}+00' AND query_start_time < TIMESTAMPTZ '{anchor}+00'
),
parsed AS (
  SELECT query_id, user_name, query_start_time,
    CASE WHEN json_valid(base_objects_accessed) AND json_type(base_objects_accessed) = 'ARRAY'
      THEN json_transform(base_objects_accessed, '[{"objectDomain":"VARCHAR","objectName":"VARCHAR"}]') END AS objs
  FROM a
),
els AS (SELECT query_id, user_name, query_start_time, unnest(objs) AS o FROM parsed)
SELECT split_part(o.objectName, '.', 1) AS object_database, split_part(o.objectName, '.', 2) AS object_schema,
  o.objectName AS object_name, o.objectDomain AS object_domain,
  CAST(timezone('UTC', query_start_time) AS DATE) AS read_date,
  count(*) AS n_reads, count(DISTINCT user_name) AS n_distinct_readers,
  timezone('UTC', min(query_start_time)) AS first_read, timezone('UTC', max(query_start_time)) AS last_read
FROM els
WHERE o.objectName IS NOT NULL
GROUP BY ALL
