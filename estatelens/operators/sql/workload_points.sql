SELECT warehouse_name, query_type, CASE
    WHEN query_type IN ('PUT_FILES', 'LIST_FILES', 'REMOVE_FILES', 'GET_FILES') THEN 'file operation'
    WHEN query_type IN ('CREATE_TABLE_AS_SELECT', 'MERGE', 'INSERT', 'UPDATE', 'DELETE', 'COPY', 'UNLOAD',
      'TRUNCATE_TABLE', 'MULTI_TABLE_INSERT') THEN 'transformation'
    WHEN query_type IN ('SELECT', 'EXPLAIN', 'WITH') THEN 'read'
    WHEN query_type IN ('SHOW', 'DESCRIBE', 'USE', 'ALTER_SESSION', 'COMMIT', 'BEGIN_TRANSACTION', 'ROLLBACK',
      'GET_RESULT', 'SET', 'UNSET') THEN 'metadata / session'
    ELSE 'ddl / admin' END AS query_class,
  sum(n_queries)::BIGINT AS n_queries, sum(sum_elapsed_ms)::BIGINT AS elapsed_ms,
  sum(sum_bytes_scanned)::BIGINT AS bytes_scanned, sum(n_spilled_remote)::BIGINT AS n_spilled_remote,
  sum(sum_queued_overload_ms)::BIGINT AS queued_ms
FROM ({sql:workload_rollup_fact}) GROUP BY 1, 2, 3 HAVING sum(n_queries) > 0
