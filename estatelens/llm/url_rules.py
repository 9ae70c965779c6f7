"""Allow and block lists for URLs, matched with a sort-merge range join.

A rule is a host and the start of a path; it covers the host, all its subdomains and
every path that starts so. The longest fitting rule decides, among equally long ones that
with the longer host. On one host a rule is a prefix of paths, that is an interval of
sorted paths, and two rules are either nested or apart.

Each distinct URL gives one key per enclosing host that has rules. Within a host, the paths
of keys and rules are sorted together and swept: the last rule started before a key, with the
rules around it, is the stack of rules that can be open there, and the innermost
whose interval still holds the key fits. Hosts with many URLs are dealt over several
cells by the hash of the path; each cell gets the rules of its own host only.

Defined results for unusual input: a null URL or one without ``://`` has an empty host
and path; URLs without a fitting rule get no rule and the default verdict; repeated
rows are judged alike; an empty rule table leaves the default verdict everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.words import lower_ascii

URLS_PER_CELL = 100_000


def host_of(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(rule, verdict) rows from pairs like ``("example.org/es/", "block")``."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _nested_rules(rules: DataFrame) -> DataFrame:
    """Distinct rules with ``stack``: the rule and those around it on the same host, innermost first."""
    place = F.instr("rule", "/")
    known = (rules.filter(place > 0).groupBy("rule").agg(F.min("verdict").alias("verdict"))
             .select("rule", "verdict", lower_ascii(F.substring_index("rule", "/", 1)).alias("host"),
                     F.expr("substring(rule, instr(rule, '/'))").alias("path")))
    starts = known.select("host", "path", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))).alias("outer"))
    around = known.select("host", F.col("path").alias("outer"), F.struct(
        F.length("path").alias("length"), F.col("path").alias("path"), "rule", "verdict").alias("open"))
    return (starts.join(around, ["host", "outer"]).groupBy("host", "path")
            .agg(F.sort_array(F.collect_list("open"), asc=False).alias("stack")))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
          urls_per_cell: int = URLS_PER_CELL) -> DataFrame:
    """``pages`` with host, path, rule and verdict."""
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    nested = _nested_rules(rules)
    labels = F.split("host", r"\.")
    enclosing = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    keys = (judged.select("host", "path").distinct()
            .select("host", "path", F.explode(F.array_distinct(enclosing)).alias("rule_host")))
    hosts = nested.select(F.col("host").alias("rule_host")).distinct()
    cells = (keys.join(hosts, "rule_host").groupBy("rule_host").agg(F.count("*").alias("urls"))
             .select("rule_host", F.ceil(F.col("urls") / urls_per_cell).cast("int").alias("cells")))

    urls = keys.join(cells, "rule_host").select(
        "rule_host", F.pmod(F.xxhash64("path", "host"), "cells").cast("int").alias("cell"), "path", "host",
        F.lit(None).cast(nested.schema["stack"].dataType).alias("stack"))
    starts = nested.withColumnRenamed("host", "rule_host").join(cells, "rule_host").select(
        "rule_host", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"), "path",
        F.lit(None).cast("string").alias("host"), "stack")
    # A rule starts before the URLs that equal it: rules have no URL host and nulls sort first.
    sweep = Window.partitionBy("rule_host", "cell").orderBy("path", F.col("host").asc_nulls_first())
    swept = (urls.unionByName(starts)
             .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
             .filter(F.col("host").isNotNull())
             .withColumn("open", F.get(F.filter("stack", lambda r: F.col("path").startswith(r["path"])), F.lit(0)))
             .filter(F.col("open").isNotNull()))
    best = (swept.groupBy("host", "path")
            .agg(F.max(F.struct(F.length("open.rule").alias("length"), F.length("rule_host").alias("host_length"),
                                F.col("open.rule").alias("rule"), F.col("open.verdict").alias("verdict"))).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))
    return (judged.drop("rule", "verdict").join(best, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))
