SELECT layer, method, sum(dbus) AS dbus, sum(list_cost) AS list_cost,
  array_to_string(list_sort(list_distinct(list(billing_origin_product) FILTER (WHERE billing_origin_product IS NOT NULL))), ', ') AS products,
  'complete' AS extract_status
FROM ({sql:spend_by_layer}) GROUP BY 1, 2 ORDER BY layer, method
