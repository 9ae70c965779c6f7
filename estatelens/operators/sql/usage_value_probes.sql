WITH b AS ({sql:billing_usage_daily}), s AS ({sql:service_usage}), r AS ({sql:query_workload_rollup_compute})
SELECT 'dbu_usage' AS signal, coalesce(round(sum(usage_quantity)), 0)::BIGINT AS n,
  coalesce(list_sort(list_distinct(list(billing_origin_product) FILTER (WHERE billing_origin_product IS NOT NULL))), []::VARCHAR[]) AS sample_objects
FROM b WHERE upper(coalesce(usage_unit, 'DBU')) = 'DBU'
UNION ALL
SELECT 'workspace_services_used', count(DISTINCT service_name)::BIGINT,
  coalesce(list_sort(list_distinct(list(service_name) FILTER (WHERE service_name IS NOT NULL))), []::VARCHAR[])
FROM s
UNION ALL
SELECT 'query_workload', coalesce(sum(n_queries), 0)::BIGINT,
  coalesce(list_sort(list_distinct(list(query_type) FILTER (WHERE query_type IS NOT NULL))), []::VARCHAR[])
FROM r
