WITH d AS ({sql:ingestion_by_database}),
v AS (SELECT *, CASE WHEN (SELECT bool_or(bytes_loaded > 0) FROM d) THEN bytes_loaded ELSE tables END AS value FROM d)
SELECT name, load_method, value::BIGINT AS value,
  sum(files) OVER (PARTITION BY name)::BIGINT AS files, sum(rows_loaded) OVER (PARTITION BY name)::BIGINT AS rows_loaded
FROM v ORDER BY sum(value) OVER (PARTITION BY name) DESC NULLS LAST, name, load_method
