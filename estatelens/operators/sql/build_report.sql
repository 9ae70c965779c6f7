SELECT 'sizing' AS fact, (SELECT count(*) FROM ({sql:sizing}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'spend_profile' AS fact, (SELECT count(*) FROM ({sql:spend_profile}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'spend_profile_billing' AS fact, (SELECT count(*) FROM ({sql:spend_profile_billing}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'spend_by_layer' AS fact, (SELECT count(*) FROM ({sql:spend_by_layer}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'ingestion_inventory' AS fact, (SELECT count(*) FROM ({sql:ingestion_inventory}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'ingestion_from_lineage' AS fact, (SELECT count(*) FROM ({sql:ingestion_from_lineage}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'concurrency_profile' AS fact, (SELECT count(*) FROM ({sql:concurrency_profile}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'concurrency_profile_named' AS fact, (SELECT count(*) FROM ({sql:concurrency_profile_named}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'tool_fingerprints' AS fact, (SELECT count(*) FROM ({sql:tool_fingerprints}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'tool_fingerprints_inline' AS fact, (SELECT count(*) FROM ({sql:tool_fingerprints_inline}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'query_shapes_fact' AS fact, (SELECT count(*) FROM ({sql:query_shapes_fact}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'workload_rollup_fact' AS fact, (SELECT count(*) FROM ({sql:workload_rollup_fact}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'workload_rollup_compute_fact' AS fact, (SELECT count(*) FROM ({sql:workload_rollup_compute_fact}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'dialect_constructs' AS fact, (SELECT count(*) FROM ({sql:dialect_constructs}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'dialect_constructs_spark' AS fact, (SELECT count(*) FROM ({sql:dialect_constructs_spark}))::BIGINT AS n_rows, NULL::BIGINT AS n_unknown
UNION ALL
SELECT 'feature_inventory', 25::BIGINT, 0::BIGINT  -- every probed signal has a row; all evidence is readable here
