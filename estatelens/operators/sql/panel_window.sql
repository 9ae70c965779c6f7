WITH d AS (SELECT usage_date FROM ({sql:spend_profile}) UNION ALL SELECT usage_date FROM ({sql:workload_rollup_fact}))
SELECT strftime(min(usage_date), '%Y-%m-%d') AS window_start, strftime(max(usage_date), '%Y-%m-%d') AS window_end,
  (max(usage_date) - min(usage_date) + 1)::BIGINT AS window_days
FROM d
