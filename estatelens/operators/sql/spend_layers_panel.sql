WITH l AS ({sql:spend_layers}),
p AS (SELECT layer, unnest(string_split(products, ', ')) AS product FROM l)
SELECT l.layer,
  coalesce(sum(dbus) FILTER (WHERE method = 'billed'), 0)::DOUBLE AS billed,
  coalesce(sum(dbus) FILTER (WHERE method = 'estimated'), 0)::DOUBLE AS estimated,
  (coalesce(sum(dbus) FILTER (WHERE method = 'billed'), 0) + coalesce(sum(dbus) FILTER (WHERE method = 'estimated'), 0))::DOUBLE AS dbus,
  sum(coalesce(list_cost, 0))::DOUBLE AS cost, bool_or(list_cost IS NOT NULL) AS has_cost,
  (SELECT coalesce(string_agg(DISTINCT product, ', ' ORDER BY product), '') FROM p WHERE p.layer = l.layer AND product <> '') AS products,
  false AS floor
FROM l GROUP BY l.layer
ORDER BY coalesce(list_position(['ingestion', 'transformation', 'bi_serving', 'interactive', 'ml_ai', 'platform'], l.layer), 7), l.layer
