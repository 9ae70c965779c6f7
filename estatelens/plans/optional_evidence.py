"""Evidence from platform histories that a deployment may not expose.

Appended to the core manifest, these make a collection honest about what it
could not see: an absent source becomes an 'unavailable' coverage row, and
every fact or signal built on it reads as unknown rather than zero.
"""

from __future__ import annotations

from estatelens.operators import lakehouse, platform_usage
from estatelens.plans.collection import MANIFEST, Evidence

OPTIONAL_MANIFEST = [
    Evidence("metering_daily_history", ("metering_daily_history",),
             lambda b: platform_usage.metering_daily(b.table("metering_daily_history"), b.params)),
    Evidence("warehouse_load_history", ("warehouse_load_history",),
             lambda b: platform_usage.warehouse_load_hourly(b.table("warehouse_load_history"), b.params)),
    Evidence("pipe_usage_history", ("pipe_usage_history", "pipes"),
             lambda b: platform_usage.pipe_usage_daily(b.table("pipe_usage_history"), b.table("pipes"),
                                                       b.params)),
    Evidence("task_history", ("task_history",),
             lambda b: platform_usage.task_history_daily(b.table("task_history"), b.params)),
    Evidence("login_history", ("login_history",),
             lambda b: platform_usage.login_history(b.table("login_history"), b.params)),
    Evidence("dynamic_table_refresh_history", ("dynamic_table_refresh_history",),
             lambda b: platform_usage.dynamic_refresh_daily(b.table("dynamic_table_refresh_history"),
                                                            b.params)),
    Evidence("ai_functions_usage_history", ("ai_functions_usage_history",),
             lambda b: platform_usage.ai_function_usage(b.table("ai_functions_usage_history"), b.params)),
    Evidence("search_optimization_history", ("search_optimization_history",),
             lambda b: platform_usage.search_optimization_usage(b.table("search_optimization_history"),
                                                                b.params),
             min_edition="ENTERPRISE"),
    Evidence("streaming_client_history", ("streaming_client_history",),
             lambda b: platform_usage.streaming_client_usage(b.table("streaming_client_history"),
                                                             b.params)),
    Evidence("grants_to_roles_summary", ("grants_to_roles",),
             lambda b: platform_usage.grants_by_role(b.table("grants_to_roles")), window=None),
    Evidence("pipeline_update_rollup", ("pipeline_update_timeline",),
             lambda b: platform_usage.flow_update_rollup(b.table("pipeline_update_timeline"), b.params)),
    Evidence("maintenance_rollup", ("maintenance_history",),
             lambda b: platform_usage.maintenance_rollup(b.table("maintenance_history"), b.params)),
    Evidence("latest_warehouses", ("warehouse_changes",),
             lambda b: lakehouse.latest_warehouses(b.table("warehouse_changes")), window=None),
    Evidence("latest_clusters", ("cluster_changes",),
             lambda b: lakehouse.latest_clusters(b.table("cluster_changes")), window=None),
    Evidence("table_details", ("table_detail_records",),
             lambda b: lakehouse.table_details(b.table("table_detail_records")), window=None,
             min_profile="lite"),
]
EXTENDED_MANIFEST = list(MANIFEST) + OPTIONAL_MANIFEST

# (evidence, source label) pairs that list only what the collecting reader may
# see; their counts are lower bounds and their zeros unknown.
VISIBILITY_BOUND: list[tuple[str, str]] = [("table_details", "table_detail_records")]
