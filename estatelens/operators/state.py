"""Latest-state selection and job-document flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.dedupe import latest_by


def latest_jobs(changes: DataFrame) -> DataFrame:
    """Newest change row per (workspace, job); a deleted job keeps its delete time."""
    newest = latest_by(changes, ["workspace_id", "job_id"], [F.col("change_time").desc()])
    return newest.select("workspace_id", "job_id", F.col("name").alias("job_name"),
                         "trigger_type", "paused", "create_time", "delete_time")


def live_job_documents(changes: DataFrame) -> DataFrame:
    """(workspace_id, job_id, settings) of jobs whose newest row is not a deletion."""
    newest = latest_by(changes.select("workspace_id", "job_id", "change_time", "delete_time",
                                      "settings"),
                       ["workspace_id", "job_id"], [F.col("change_time").desc()])
    return newest.filter(F.col("delete_time").isNull()).select("workspace_id", "job_id", "settings")


# Text of a JSON value that a job document treats as "set": not null, not
# empty, not false or zero.
_FALSY = ("", "{}", "[]", "false", "0", "null")

# Task types by the language their code is in.
PYTHON_TASKS = ("spark_python", "python_wheel", "python_operator")
JVM_TASKS = ("spark_jar",)
SQL_TASKS = ("sql", "dbt", "dbt_cloud", "dbt_platform")
GIT_CAPABLE_TASKS = ("notebook", "spark_python", "dbt", "sql")
WORKSPACE_TASKS = ("notebook", "spark_python")
# Notebook path extensions and their languages (case-insensitive).
EXTENSION_LANGUAGES = [(".py", "python"), (".ipynb", "python"), (".sql", "sql"),
                       (".scala", "scala"), (".r", "r")]
TRIGGER_KINDS = [("file_arrival", "file_arrival"), ("table_update", "table_update"),
                 ("table", "table_update"), ("periodic", "periodic")]

_OBJ = "map<string,string>"


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def _set(x: str) -> str:
    """SQL: the JSON value text ``x`` counts as set."""
    return f"({x} IS NOT NULL AND lower(trim({x})) NOT IN {_in(_FALSY)})"


def _paused(obj: str) -> str:
    return f"coalesce(get_json_object({obj}, '$.pause_status') = 'PAUSED', false)"


def job_tasks(documents: DataFrame) -> DataFrame:
    """One row per task of each job document, reduced to kinds.

    Paths, task keys, parameters and code never reach the output: only the
    trigger, task type, code source, language, compute kind, Spark version
    and library kinds. Parsing keeps each JSON object as a map of raw JSON
    texts, so any ``*_task`` key is recognised, not only known ones. The
    rules are SQL expressions, one projection per step.
    """
    trig = "s['trigger']"
    kinds = " ".join("WHEN " + _set("get_json_object(" + trig + ", '$." + k + "')") + f" THEN '{label}'"
                     for k, label in TRIGGER_KINDS)
    doc = documents.selectExpr("workspace_id", "job_id", f"from_json(settings, '{_OBJ}') AS s").selectExpr(
        "workspace_id", "job_id",
        f"""CASE WHEN {_set("s['continuous']")} THEN 'continuous'
                 WHEN {_set(trig)} THEN CASE {kinds} ELSE 'other' END
                 WHEN {_set("s['schedule']")} THEN 'cron' ELSE 'manual' END AS trigger_kind""",
        f"""CASE WHEN {_set("s['continuous']")} THEN {_paused("s['continuous']")}
                 WHEN {_set(trig)} THEN {_paused(trig)}
                 WHEN {_set("s['schedule']")} THEN {_paused("s['schedule']")} ELSE false END AS trigger_paused""",
        _set("s['git_source']") + " AS has_git",
        "from_json(s['job_clusters'], 'array<struct<job_cluster_key:string,new_cluster:string>>') AS clusters",
        f"posexplode_outer(from_json(s['tasks'], 'array<{_OBJ}>')) AS (task_index, outer)",
    ).filter("outer IS NOT NULL")
    tasks = doc.selectExpr(
        "workspace_id", "job_id", "task_index", "trigger_kind", "trigger_paused", "has_git", "clusters",
        _set("outer['for_each_task']") + " AS in_for_each",
        f"""CASE WHEN {_set("outer['for_each_task']")}
                 THEN coalesce(from_json(get_json_object(outer['for_each_task'], '$.task'), '{_OBJ}'),
                               CAST(map() AS {_OBJ}))
                 ELSE outer END AS t""",
    ).selectExpr(
        "*", "regexp_replace(array_min(filter(map_keys(t), k -> k LIKE '%\\_task' AND t[k] IS NOT NULL)),"
             " '_task$', '') AS task_type",
    ).selectExpr(
        "*", "t[concat(task_type, '_task')] AS body", "lower(get_json_object(t[concat(task_type, '_task')], "
                                                      "'$.notebook_path')) AS path",
    )
    by_ext = " ".join(f"WHEN endswith(path, '{e}') THEN '{lang}'" for e, lang in EXTENSION_LANGUAGES)
    source = "get_json_object(body, '$.source')"
    named = ("try_element_at(filter(clusters, c -> c.job_cluster_key = t['job_cluster_key']), 1)"
             ".new_cluster")
    new_cluster = "CASE WHEN " + _set("t['new_cluster']") + f" THEN t['new_cluster'] ELSE {named} END"
    compute = f"""CASE WHEN {_set("t['existing_cluster_id']")} THEN 'all_purpose_cluster'
                       WHEN {_set("t['new_cluster']")} OR {_set("t['job_cluster_key']")} THEN 'job_cluster'
                       WHEN task_type = 'sql' OR {_set("get_json_object(body, '$.warehouse_id')")}
                            OR {_set("t['warehouse_id']")} THEN 'sql_warehouse'
                       WHEN task_type = 'pipeline' THEN 'pipeline'
                       WHEN task_type IN ('run_job', 'condition') OR task_type IS NULL THEN NULL
                       ELSE 'serverless' END"""
    kinds_expr = (f"array_sort(array_distinct(flatten(transform(from_json(t['libraries'], 'array<{_OBJ}>'),"
                  " m -> map_keys(m)))))")
    return tasks.selectExpr(
        "workspace_id", "job_id", "CAST(task_index AS INT) AS task_index", "task_type", "in_for_each",
        "trigger_kind", "trigger_paused",
        f"""CASE WHEN {_set(source)} THEN {source}
                 WHEN has_git AND task_type IN {_in(GIT_CAPABLE_TASKS)} THEN 'GIT'
                 WHEN task_type IN {_in(WORKSPACE_TASKS)} THEN 'WORKSPACE' END AS code_source""",
        f"""CASE WHEN task_type = 'notebook' THEN CASE {by_ext} END
                 WHEN task_type IN {_in(PYTHON_TASKS)} THEN 'python'
                 WHEN task_type IN {_in(JVM_TASKS)} THEN 'jvm'
                 WHEN task_type IN {_in(SQL_TASKS)} THEN 'sql' END AS file_language""",
        f"{compute} AS compute_kind",
        f"CASE WHEN ({compute}) = 'job_cluster' THEN get_json_object({new_cluster}, '$.spark_version') END"
        " AS spark_version",
        f"CASE WHEN size({kinds_expr}) > 0 THEN array_join({kinds_expr}, ',') END AS library_kinds",
    )
