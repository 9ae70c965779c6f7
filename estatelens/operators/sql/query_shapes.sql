WITH fs AS ({final_statements}),
groups AS (
  SELECT coalesce(query_parameterized_hash, '(unhashed)') AS shape_key, query_parameterized_hash_version,
    query_type, warehouse_name, count(*) AS n_queries, sum(total_elapsed_time)::BIGINT AS sum_elapsed_ms,
    sum(bytes_scanned)::BIGINT AS sum_bytes_scanned,
    timezone('UTC', min(start_time)) AS first_seen, timezone('UTC', max(start_time)) AS last_seen
  FROM fs
  WHERE start_time >= TIMESTAMPTZ '{window_start}+00' AND start_time < TIMESTAMPTZ '{anchor}+00'
    AND NOT coalesce(is_client_generated_statement, false)
  GROUP BY ALL
),
ranked AS (
  SELECT *, CASE WHEN shape_key = '(unhashed)' THEN 0 ELSE row_number() OVER (
      PARTITION BY shape_key = '(unhashed)'
      ORDER BY sum_elapsed_ms DESC NULLS LAST, shape_key ASC NULLS FIRST,
        query_parameterized_hash_version ASC NULLS FIRST, query_type ASC NULLS FIRST,
        warehouse_name ASC NULLS FIRST) END AS rk
  FROM groups
)
SELECT shape_key, query_parameterized_hash_version, query_type, warehouse_name, 1::BIGINT AS n_shapes,
  n_queries, sum_elapsed_ms, sum_bytes_scanned, first_seen, last_seen
FROM ranked WHERE rk <= 5000
UNION ALL
SELECT '(remainder)', NULL::INTEGER, query_type, warehouse_name, count(*), sum(n_queries)::BIGINT,
  sum(sum_elapsed_ms)::BIGINT, sum(sum_bytes_scanned)::BIGINT, min(first_seen), max(last_seen)
FROM ranked WHERE rk > 5000
GROUP BY query_type, warehouse_name
