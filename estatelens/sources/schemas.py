"""StructType of every metadata source table, as the platforms report them.

Times are UTC instants (``timestamp``). Reading with these schemas means a
drifted or truncated file fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType,
    LongType, MapType, StringType, StructField, StructType, TimestampType,
)


def _s(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()
TS, DT = TimestampType(), DateType()
MONEY = DecimalType(18, 6)

QUERY_HISTORY = _s(
    ("query_id", S), ("query_text", S), ("database_name", S), ("schema_name", S),
    ("query_type", S), ("session_id", L), ("user_name", S), ("role_name", S),
    ("warehouse_id", S), ("warehouse_name", S), ("warehouse_size", S),
    ("compute_type", S), ("query_tag", S), ("execution_status", S), ("error_code", S),
    ("start_time", TS), ("end_time", TS), ("total_elapsed_time", L),
    ("bytes_scanned", L), ("bytes_written", L), ("rows_produced", L),
    ("bytes_spilled_to_local_storage", L), ("bytes_spilled_to_remote_storage", L),
    ("queued_overload_time", L), ("queued_provisioning_time", L),
    ("from_result_cache", B), ("query_parameterized_hash", S),
    ("query_parameterized_hash_version", I), ("is_client_generated_statement", B),
    ("client_application", S), ("client_driver", S),
)

ACCESS_HISTORY = _s(
    ("query_id", S), ("parent_query_id", S), ("query_start_time", TS), ("user_name", S),
    ("direct_objects_accessed", S), ("base_objects_accessed", S), ("objects_modified", S),
)

USER_SESSIONS = _s(
    ("session_id", L), ("created_on", TS), ("user_name", S), ("authentication_method", S),
    ("login_event_id", L), ("client_application_id", S), ("client_application_version", S),
    ("client_environment", S), ("closed_reason", S),
)

AUDIT_LOG = _s(
    ("event_id", S), ("account_id", S), ("workspace_id", L), ("version", S),
    ("event_time", TS), ("event_date", DT), ("source_ip_address", S), ("user_agent", S),
    ("user_identity", _s(("email", S), ("subject_name", S))),
    ("service_name", S), ("action_name", S), ("request_params", MapType(S, S)),
    ("response", _s(("status_code", I), ("error_message", S), ("result", S))),
    ("audit_level", S),
)

WAREHOUSE_METERING = _s(
    ("start_time", TS), ("end_time", TS), ("warehouse_id", S), ("warehouse_name", S),
    ("credits_used", D), ("credits_used_compute", D), ("credits_used_cloud_services", D),
)

BILLING_USAGE = _s(
    ("record_id", S), ("account_id", S), ("workspace_id", L), ("sku_name", S), ("cloud", S),
    ("usage_start_time", TS), ("usage_end_time", TS), ("usage_date", DT),
    ("custom_tags", MapType(S, S)), ("usage_unit", S), ("usage_quantity", MONEY),
    ("usage_metadata", _s(("cluster_id", S), ("job_id", L), ("job_run_id", L),
                          ("warehouse_id", S), ("dlt_pipeline_id", S), ("endpoint_name", S))),
    ("product_features", _s(("is_serverless", B), ("is_photon", B), ("jobs_tier", S))),
    ("billing_origin_product", S), ("usage_type", S), ("record_type", S),
    ("ingestion_date", DT),
)

LIST_PRICES = _s(
    ("price_start_time", TS), ("price_end_time", TS), ("account_id", S), ("sku_name", S),
    ("cloud", S), ("currency_code", S), ("usage_unit", S),
    ("pricing", _s(("default", MONEY), ("effective_list", _s(("default", MONEY))))),
)

JOB_RUN_TIMELINE = _s(
    ("account_id", S), ("workspace_id", L), ("job_id", L), ("run_id", L),
    ("period_start_time", TS), ("period_end_time", TS), ("trigger_type", S),
    ("run_type", S), ("result_state", S), ("termination_code", S),
    ("job_parameters", MapType(S, S)),
)

JOB_CHANGES = _s(
    ("account_id", S), ("workspace_id", L), ("job_id", L), ("name", S), ("description", S),
    ("creator_id", S), ("trigger_type", S), ("paused", B), ("create_time", TS),
    ("change_time", TS), ("delete_time", TS), ("settings", S),
)

TABLE_LINEAGE = _s(
    ("account_id", S), ("metastore_id", S), ("workspace_id", L), ("entity_type", S),
    ("entity_id", S), ("entity_run_id", S), ("source_table_full_name", S),
    ("source_table_catalog", S), ("source_table_schema", S), ("source_table_name", S),
    ("source_path", S), ("source_type", S), ("target_table_full_name", S),
    ("target_table_catalog", S), ("target_table_schema", S), ("target_table_name", S),
    ("target_type", S), ("created_by", S), ("event_time", TS), ("event_date", DT),
)

CATALOG_TABLES = _s(
    ("table_id", L), ("table_catalog", S), ("table_schema", S), ("table_name", S),
    ("table_owner", S), ("table_type", S), ("is_transient", S), ("is_iceberg", S),
    ("is_dynamic", S), ("is_hybrid", S), ("clustering_key", S), ("auto_clustering_on", S),
    ("row_count", L), ("bytes", L), ("retention_time", I), ("created", TS),
    ("last_altered", TS), ("deleted", TS), ("comment", S),
)

COPY_HISTORY = _s(
    ("file_name", S), ("stage_location", S), ("last_load_time", TS), ("row_count", L),
    ("row_parsed", L), ("file_size", L), ("first_error_message", S),
    ("first_error_line_number", L), ("error_count", L), ("error_limit", L), ("status", S),
    ("table_id", L), ("table_catalog_name", S), ("table_schema_name", S), ("table_name", S),
    ("pipe_catalog_name", S), ("pipe_schema_name", S), ("pipe_name", S),
    ("pipe_received_time", TS),
)

SOURCE_SCHEMAS = {
    "query_history": QUERY_HISTORY,
    "access_history": ACCESS_HISTORY,
    "user_sessions": USER_SESSIONS,
    "audit_log": AUDIT_LOG,
    "warehouse_metering": WAREHOUSE_METERING,
    "billing_usage": BILLING_USAGE,
    "list_prices": LIST_PRICES,
    "job_run_timeline": JOB_RUN_TIMELINE,
    "job_changes": JOB_CHANGES,
    "table_lineage": TABLE_LINEAGE,
    "catalog_tables": CATALOG_TABLES,
    "copy_history": COPY_HISTORY,
}



# Sources a deployment may or may not expose. Jobs that need them record an
# 'unavailable' run when they are absent instead of reporting zeros.
METERING_DAILY_HISTORY = _s(
    ("usage_date", DT), ("service_type", S), ("credits_used_compute", D),
    ("credits_used_cloud_services", D), ("credits_used", D),
    ("credits_adjustment_cloud_services", D), ("credits_billed", D),
)
WAREHOUSE_LOAD_HISTORY = _s(
    ("start_time", TS), ("end_time", TS), ("warehouse_id", S), ("warehouse_name", S),
    ("avg_running", D), ("avg_queued_load", D), ("avg_queued_provisioning", D), ("avg_blocked", D),
)
PIPE_USAGE_HISTORY = _s(
    ("pipe_id", L), ("pipe_name", S), ("start_time", TS), ("end_time", TS),
    ("credits_used", D), ("bytes_inserted", L), ("files_inserted", L),
)
PIPES = _s(("pipe_id", L), ("pipe_catalog", S), ("pipe_schema", S), ("pipe_name", S),
           ("is_autoingest_enabled", S), ("deleted", TS))
TASK_HISTORY = _s(("database_name", S), ("schema_name", S), ("name", S), ("state", S),
                  ("scheduled_time", TS), ("completed_time", TS))
LOGIN_HISTORY = _s(("event_timestamp", TS), ("user_name", S), ("reported_client_type", S),
                   ("reported_client_version", S), ("is_success", S))
DYNAMIC_TABLE_REFRESH_HISTORY = _s(("database_name", S), ("schema_name", S), ("name", S),
                                   ("state", S), ("refresh_start_time", TS))
AI_FUNCTIONS_USAGE_HISTORY = _s(("function_name", S), ("model_name", S), ("credits", D),
                                ("start_time", TS))
SEARCH_OPTIMIZATION_HISTORY = _s(("database_name", S), ("schema_name", S), ("table_name", S),
                                 ("credits_used", D), ("start_time", TS))
STREAMING_CLIENT_HISTORY = _s(("client_name", S), ("event_timestamp", TS), ("blob_size_bytes", L))
STAGE_STORAGE_USAGE_HISTORY = _s(("usage_date", DT), ("average_stage_bytes", D))
DATABASE_STORAGE_USAGE_HISTORY = _s(("usage_date", DT), ("database_name", S),
                                    ("average_database_bytes", D), ("average_failsafe_bytes", D),
                                    ("average_hybrid_table_storage_bytes", D))
TABLE_STORAGE_METRICS = _s(
    ("id", L), ("table_catalog", S), ("table_schema", S), ("table_name", S), ("clone_group_id", L),
    ("active_bytes", L), ("time_travel_bytes", L), ("failsafe_bytes", L),
    ("retained_for_clone_bytes", L), ("deleted", B),
)
GRANTS_TO_ROLES = _s(("grantee_name", S), ("granted_on", S), ("privilege", S), ("name", S),
                     ("table_catalog", S), ("created_on", TS), ("deleted_on", TS))
PRIVILEGES = _s(("grantor", S), ("grantee", S), ("privilege_type", S), ("securable", S))
PIPELINE_UPDATE_TIMELINE = _s(
    ("workspace_id", L), ("pipeline_id", S), ("update_id", S), ("period_start_time", TS),
    ("period_end_time", TS), ("trigger_type", S), ("update_type", S), ("result_state", S),
)
MAINTENANCE_HISTORY = _s(
    ("workspace_id", L), ("catalog_name", S), ("schema_name", S), ("table_name", S),
    ("operation_type", S), ("operation_status", S), ("start_time", TS), ("end_time", TS),
    ("usage_unit", S), ("usage_quantity", MONEY),
)
WAREHOUSE_CHANGES = _s(
    ("workspace_id", L), ("warehouse_id", S), ("warehouse_name", S), ("warehouse_type", S),
    ("warehouse_channel", S), ("warehouse_size", S), ("min_clusters", I), ("max_clusters", I),
    ("auto_stop_minutes", I), ("change_time", TS), ("delete_time", TS),
)
CLUSTER_CHANGES = _s(
    ("workspace_id", L), ("cluster_id", S), ("cluster_name", S), ("cluster_source", S),
    ("dbr_version", S), ("worker_node_type", S), ("min_autoscale_workers", I),
    ("max_autoscale_workers", I), ("change_time", TS), ("delete_time", TS),
)
PIPELINE_CHANGES = _s(
    ("workspace_id", L), ("pipeline_id", S), ("pipeline_type", S), ("name", S),
    ("settings", _s(("photon", B), ("development", B), ("continuous", B), ("serverless", B),
                    ("edition", S), ("channel", S))),
    ("change_time", TS), ("delete_time", TS),
)
SERVED_ENTITY_CHANGES = _s(
    ("workspace_id", L), ("served_entity_id", S), ("endpoint_name", S), ("entity_type", S),
    ("entity_name", S), ("entity_version", S), ("endpoint_delete_time", TS), ("change_time", TS),
)
WORKSPACES = _s(("account_id", S), ("workspace_id", L), ("workspace_name", S),
                ("workspace_url", S), ("status", S), ("create_time", TS))
TABLE_DETAIL_RECORDS = _s(
    ("table_catalog", S), ("table_schema", S), ("table_name", S), ("table_type", S),
    ("format", S), ("location", S), ("size_in_bytes", L), ("num_files", L),
    ("partition_columns", ArrayType(S)), ("clustering_columns", ArrayType(S)),
    ("table_features", ArrayType(S)), ("properties", MapType(S, S)), ("error", S),
)
HIVE_TABLE_LISTING = _s(("table_schema", S), ("table_name", S), ("is_temporary", B), ("error", S))
POLICY_ROWS = _s(("table_catalog", S), ("table_schema", S), ("table_name", S),
                 ("column_name", S), ("policy_function", S))

LAKEHOUSE_TABLES = _s(
    ("table_catalog", S), ("table_schema", S), ("table_name", S), ("table_type", S),
    ("data_source_format", S), ("storage_path", S), ("table_owner", S), ("created", TS),
    ("last_altered", TS), ("comment", S),
    ("detail", _s(("format", S), ("location", S), ("num_files", L), ("size_in_bytes", L),
                  ("partition_columns", ArrayType(S)), ("clustering_columns", ArrayType(S)),
                  ("table_features", ArrayType(S)), ("properties", MapType(S, S)))),
    ("detail_error", S),
)
OBJECT_DEPENDENCIES = _s(
    *[(f"{side}_{part}", S) for side in ("referencing", "referenced")
      for part in ("database", "schema", "object_name", "object_domain")],
    ("dependency_type", S),
)
COLLECTION_EXTRACTORS = _s(
    ("collection_id", S), ("extractor", S), ("profile", S), ("source_edition", S),
    ("min_profile", S), ("min_edition", S), ("tool_version", S), ("started_at", TS),
)
EXTRACT_ATTEMPTS = _s(
    ("collection_id", S), ("extractor", S), ("source_order", L), ("source_label", S),
    ("outcome", S), ("visibility_bound", B), ("rows_read", L), ("error_detail", S),
)

OPTIONAL_SCHEMAS = {
    "lakehouse_tables": LAKEHOUSE_TABLES,
    "object_dependencies": OBJECT_DEPENDENCIES,
    "collection_extractors": COLLECTION_EXTRACTORS,
    "extract_attempts": EXTRACT_ATTEMPTS,
    "metering_daily_history": METERING_DAILY_HISTORY,
    "warehouse_load_history": WAREHOUSE_LOAD_HISTORY,
    "pipe_usage_history": PIPE_USAGE_HISTORY,
    "pipes": PIPES,
    "task_history": TASK_HISTORY,
    "login_history": LOGIN_HISTORY,
    "dynamic_table_refresh_history": DYNAMIC_TABLE_REFRESH_HISTORY,
    "ai_functions_usage_history": AI_FUNCTIONS_USAGE_HISTORY,
    "search_optimization_history": SEARCH_OPTIMIZATION_HISTORY,
    "streaming_client_history": STREAMING_CLIENT_HISTORY,
    "stage_storage_usage_history": STAGE_STORAGE_USAGE_HISTORY,
    "database_storage_usage_history": DATABASE_STORAGE_USAGE_HISTORY,
    "table_storage_metrics": TABLE_STORAGE_METRICS,
    "grants_to_roles": GRANTS_TO_ROLES,
    "catalog_privileges": PRIVILEGES,
    "schema_privileges": PRIVILEGES,
    "table_privileges": PRIVILEGES,
    "volume_privileges": PRIVILEGES,
    "external_location_privileges": PRIVILEGES,
    "pipeline_update_timeline": PIPELINE_UPDATE_TIMELINE,
    "maintenance_history": MAINTENANCE_HISTORY,
    "warehouse_changes": WAREHOUSE_CHANGES,
    "cluster_changes": CLUSTER_CHANGES,
    "pipeline_changes": PIPELINE_CHANGES,
    "served_entity_changes": SERVED_ENTITY_CHANGES,
    "workspaces": WORKSPACES,
    "table_detail_records": TABLE_DETAIL_RECORDS,
    "hive_table_listing": HIVE_TABLE_LISTING,
    "row_filters": POLICY_ROWS,
    "column_masks": POLICY_ROWS,
}
SOURCE_SCHEMAS.update(OPTIONAL_SCHEMAS)
