SELECT strftime(usage_date, '%Y-%m-%d') AS day, warehouse_name, sum(credits_used) AS credits
FROM ({sql:spend_profile}) GROUP BY 1, 2 ORDER BY day, warehouse_name
