WITH fs AS ({final_statements}),
base AS (
  SELECT *, lower(query_tag) AS t FROM fs
  WHERE start_time >= TIMESTAMPTZ '{window_start}+00' AND start_time < TIMESTAMPTZ '{anchor}+00'
    AND NOT coalesce(is_client_generated_statement, false)
    AND query_tag IS NOT NULL AND query_tag <> ''
)
SELECT CASE
    WHEN contains(t, 'dbt') THEN 'dbt'
    WHEN contains(t, 'tableau') THEN 'tableau'
    WHEN contains(t, 'looker') THEN 'looker'
    WHEN contains(t, 'sigma') THEN 'sigma'
    WHEN contains(t, 'metabase') THEN 'metabase'
    WHEN contains(t, 'power bi') OR contains(t, 'powerbi') THEN 'power_bi'
    WHEN contains(t, 'hex') THEN 'hex'
    WHEN contains(t, 'fivetran') THEN 'fivetran'
    WHEN contains(t, 'airbyte') THEN 'airbyte'
    WHEN contains(t, 'airflow') THEN 'airflow'
    WHEN contains(t, 'dagster') THEN 'dagster'
    ELSE 'other_tagged' END AS query_tag_tool,
  warehouse_name, CAST(timezone('UTC', start_time) AS DATE) AS usage_date,
  count(*) AS n_queries, count(DISTINCT user_name) AS n_distinct_users,
  sum(total_elapsed_time)::BIGINT AS sum_elapsed_ms, sum(bytes_scanned)::BIGINT AS sum_bytes_scanned,
  timezone('UTC', min(start_time)) AS first_seen, timezone('UTC', max(start_time)) AS last_seen
FROM base
GROUP BY ALL
