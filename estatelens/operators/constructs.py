"""Dialect constructs counted in statement text.

Each entry is (counter name, regular expression, case-insensitive). A
statement counts for a construct when its text contains a match; '.' also
matches line breaks. Patterns are Java regular expressions used with
``rlike`` (a search, not a full match).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Warehouse-specific SQL constructs (all case-insensitive).
WAREHOUSE_CONSTRUCTS = [
    ("flatten", r"\bFLATTEN\s*\(", True),
    ("colon_path", r"[A-Za-z0-9_\"\]]:[A-Za-z_\"]", True),
    ("pivot_unpivot", r"\b(PIVOT|UNPIVOT)\s*\(", True),
    ("connect_by", r"\bCONNECT\s+BY\b", True),
    ("match_recognize", r"\bMATCH_RECOGNIZE\b", True),
    ("time_travel", r"\b(AT|BEFORE)\s*\(\s*(OFFSET|TIMESTAMP|STATEMENT)\s*=>", True),
    ("result_scan", r"\bRESULT_SCAN\s*\(", True),
    ("identifier_fn", r"\bIDENTIFIER\s*\(", True),
]

# Lakehouse SQL constructs; variant_path is case-sensitive. delta_maintenance
# is decided by the statement type, not the text (see LAKEHOUSE_TYPE_CONSTRUCTS).
LAKEHOUSE_CONSTRUCTS = [
    ("lateral_view", r"\blateral\s+view\b", True),
    ("lambda", r"\b[a-z_][a-z0-9_]*\s*->", True),
    ("variant_path", r"[A-Za-z0-9_`\]]:[A-Za-z_`$]", False),
    ("time_travel", r"\b(version|timestamp)\s+as\s+of\b", True),
    ("merge", r"\bmerge\s+into\b", True),
    ("pivot_unpivot", r"\b(un)?pivot\s*\(", True),
    ("file_stream_sources", r"\b(read_files|cloud_files|read_kafka|read_kinesis)\s*\(", True),
    ("apply_changes", r"\b(apply\s+changes|auto\s+cdc)\s+into\b", True),
    ("change_feed_reads", r"\btable_changes\s*\(", True),
    ("ai_functions", r"\bai_[a-z_]+\s*\(", True),
    ("json_functions", r"\b(from_json|to_json|get_json_object|json_tuple|schema_of_json)\s*\(", True),
    ("identifier_fn", r"\bidentifier\s*\(", True),
]
# Statement types that are lakehouse table maintenance.
LAKEHOUSE_TYPE_CONSTRUCTS = [("delta_maintenance", ("OPTIMIZE", "VACUUM"))]


# Lower-case literals of which every match of a construct contains at least
# one. A statement whose lower-cased text has none of them cannot match, so
# the regular expression only runs on the few statements that might.
PREFILTERS = {
    "flatten": ("flatten",), "colon_path": (":",), "pivot_unpivot": ("pivot",),
    "connect_by": ("connect",), "match_recognize": ("match_recognize",), "time_travel": ("=>", "of"),
    "result_scan": ("result_scan",), "identifier_fn": ("identifier",), "lateral_view": ("lateral",),
    "lambda": ("->",), "variant_path": (":",), "merge": ("merge",),
    "file_stream_sources": ("read_files", "cloud_files", "read_kafka", "read_kinesis"),
    "apply_changes": ("into",), "change_feed_reads": ("table_changes",), "ai_functions": ("ai_",),
    "json_functions": ("json",),
}


def java_pattern(regex: str, case_insensitive: bool) -> str:
    return ("(?is)" if case_insensitive else "(?s)") + regex


def construct_flag(text: Column, regex: str, case_insensitive: bool,
                   lowered: Column | None = None, needles: tuple[str, ...] = ()) -> Column:
    """True when ``text`` contains a match; NULL text gives false.

    With ``needles`` (and ``lowered`` = lower(text)) the expression first
    checks for a literal every match must contain; the result is the same,
    but the regular expression is skipped for texts that cannot match.
    """
    match = F.coalesce(text.rlike(java_pattern(regex, case_insensitive)), F.lit(False))
    if not needles or lowered is None:
        return match
    maybe = None
    for n in needles:
        c = lowered.contains(n)
        maybe = c if maybe is None else (maybe | c)
    return F.when(F.coalesce(maybe, F.lit(False)), match).otherwise(F.lit(False))


def warehouse_names() -> list[str]:
    return [name for name, _, _ in WAREHOUSE_CONSTRUCTS]


def lakehouse_names() -> list[str]:
    return [name for name, _, _ in LAKEHOUSE_CONSTRUCTS] + [n for n, _ in LAKEHOUSE_TYPE_CONSTRUCTS]
