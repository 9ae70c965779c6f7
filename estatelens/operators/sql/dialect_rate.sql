SELECT construct, n_queries_matched, n_queries_scanned,
  n_queries_matched::DOUBLE / nullif(n_queries_scanned, 0)::DOUBLE AS match_rate
FROM ({sql:dialect_constructs}) ORDER BY match_rate DESC NULLS LAST, construct
