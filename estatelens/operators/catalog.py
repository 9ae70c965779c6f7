"""Catalog snapshot, scope restriction and capped listings."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Catalog columns kept by the snapshot (free-text comments are not carried).
SNAPSHOT_COLUMNS = [
    "table_id", "table_catalog", "table_schema", "table_name", "table_owner", "table_type",
    "is_transient", "is_iceberg", "is_dynamic", "is_hybrid", "clustering_key",
    "auto_clustering_on", "row_count", "bytes", "retention_time", "created", "last_altered",
]
# Listings are capped at this many rows; the cap is reported, never silent.
LISTING_CAP = 10_000
DETAIL_CAP = 2_000
# Note on coverage rows of evidence a scope could not narrow.
DEPLOYMENT_WIDE = "deployment-wide"


@dataclasses.dataclass(frozen=True)
class CatalogProfile:
    """What counts as system, hidden or detail-able in one platform's catalog."""

    system_catalogs: tuple[str, ...]
    system_catalog_prefixes: tuple[str, ...]
    own_schema: str
    detail_types: tuple[str, ...]
    hidden_table_prefixes: tuple[str, ...]
    case: str  # how scope entries are folded: "upper" or "lower"


# Warehouse-shaped catalog: the account database and personal databases are system.
WAREHOUSE = CatalogProfile(
    system_catalogs=("SNOWFLAKE",), system_catalog_prefixes=("USER$",),
    own_schema="INFORMATION_SCHEMA",
    detail_types=("BASE TABLE", "EXTERNAL TABLE", "DYNAMIC TABLE", "EVENT TABLE"),
    hidden_table_prefixes=(), case="upper")
# Lakehouse-shaped catalog: platform catalogs, and hidden tables that a
# materialized view or streaming table creates beside itself.
LAKEHOUSE = CatalogProfile(
    system_catalogs=("system", "samples", "hive_metastore", "__databricks_internal"),
    system_catalog_prefixes=(), own_schema="information_schema",
    detail_types=("MANAGED", "EXTERNAL", "MANAGED_SHALLOW_CLONE", "EXTERNAL_SHALLOW_CLONE"),
    hidden_table_prefixes=("__materialization_", "event_log_"), case="lower")


def is_system(catalog: Column, profile: CatalogProfile = WAREHOUSE) -> Column:
    cond = catalog.isin(*profile.system_catalogs)
    for prefix in profile.system_catalog_prefixes:
        cond = cond | catalog.startswith(prefix)
    return cond


def is_hidden(name: Column, profile: CatalogProfile) -> Column:
    cond = F.lit(False)
    for prefix in profile.hidden_table_prefixes:
        cond = cond | name.startswith(prefix)  # literal prefix: '_' is no wildcard
    return cond


def catalog_snapshot(tables: DataFrame, profile: CatalogProfile = WAREHOUSE) -> DataFrame:
    """Live tables with their declared columns; the catalog's own schema removed."""
    return (tables.filter(F.col("deleted").isNull()
                          & (F.col("table_schema") != profile.own_schema))
                  .select(*SNAPSHOT_COLUMNS))


@dataclasses.dataclass(frozen=True)
class Scope:
    """Databases and (database, schema) pairs, folded to the catalog's case."""

    databases: tuple[str, ...] = ()
    pairs: tuple[tuple[str, str], ...] = ()

    @classmethod
    def parse(cls, entries: Sequence[str], case: str = "upper") -> "Scope":
        fold = str.upper if case == "upper" else str.lower
        dbs, pairs = [], []
        for entry in entries:
            parts = entry.strip().split(".")
            if len(parts) == 1 and parts[0]:
                dbs.append(fold(parts[0]))
            elif len(parts) == 2 and all(parts):
                pairs.append((fold(parts[0]), fold(parts[1])))
            else:
                raise ValueError(f"scope entry must be DB or DB.SCHEMA: {entry!r}")
        return cls(tuple(dict.fromkeys(dbs)), tuple(dict.fromkeys(pairs)))

    def lower(self) -> "Scope":
        """The same scope for a catalog that keeps names in lower case."""
        return Scope(tuple(d.lower() for d in self.databases), tuple((d.lower(), s.lower()) for d, s in self.pairs))

    def __str__(self) -> str:
        return ", ".join(sorted([*self.databases, *(f"{d}.{s}" for d, s in self.pairs)]))

    @property
    def empty(self) -> bool:
        return not self.databases and not self.pairs

    def names(self, database: str) -> bool:
        """The scope holds the database or one of its schemas."""
        return database in self.databases or any(database == d for d, _ in self.pairs)

    def predicate(self, db: Column, schema: Column | None = None) -> Column:
        """Row is in scope. Without a schema column a pair widens to its database."""
        cond = db.isin(*self.databases) if self.databases else F.lit(False)
        for d, s in self.pairs:
            cond = cond | ((db == d) & (schema == s) if schema is not None else db == d)
        return F.coalesce(cond, F.lit(False))


def scope_filter(df: DataFrame, scope: Scope, db_col: str, schema_col: str | None = None) -> DataFrame:
    """Rows whose database, or (database, schema), is in ``scope``; exact comparison."""
    if scope.empty:
        return df
    schema = F.col(schema_col) if schema_col else None
    return df.filter(scope.predicate(F.col(db_col), schema))


def scope_filter_edges(df: DataFrame, scope: Scope,
                       ends: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """Keep an edge when every end it names is in scope; a missing end does not count."""
    if scope.empty:
        return df
    cond = F.lit(True)
    for null_col, db, schema in ends:
        end_in = scope.predicate(F.col(db), F.col(schema) if schema else None)
        cond = cond & (F.col(null_col).isNull() | end_in)
    return df.filter(cond)


def capped(df: DataFrame, order: Sequence[Column], cap: int) -> DataFrame:
    """First ``cap`` rows in ``order`` and a ``truncated`` flag.

    ``orderBy.limit(cap + 1)`` keeps at most cap + 1 rows per task before a
    single merge, so the only single-partition step sees a bounded row count.
    """
    head = df.orderBy(*order).limit(cap + 1)
    w = Window.orderBy(*order)
    ranked = head.select("*", F.row_number().over(w).alias("_n"),
                         F.count(F.lit(1)).over(Window.partitionBy()).alias("_total"))
    return (ranked.filter(F.col("_n") <= cap)
                  .withColumn("truncated", F.col("_total") > cap)
                  .drop("_n", "_total"))


def capped_inventory(tables: DataFrame, cap: int = LISTING_CAP) -> DataFrame:
    """Live catalog rows by (catalog, schema, name, id), at most ``cap``, with truncation."""
    live = tables.filter(F.col("deleted").isNull()).select(
        "table_id", "table_catalog", "table_schema", "table_name")
    order = [F.col(c).asc_nulls_last() for c in
             ("table_catalog", "table_schema", "table_name", "table_id")]
    return capped(live, order, cap)


def detail_targets(tables: DataFrame, scope: Scope = Scope(), cap: int = DETAIL_CAP,
                   profile: CatalogProfile = WAREHOUSE) -> DataFrame:
    """Tables to look up in detail: no system catalogs, views or hidden tables.

    The scope applies before the cap, so a scoped run never loses its
    tables to others that sort first.
    """
    c, s, n = F.col("table_catalog"), F.col("table_schema"), F.col("table_name")
    live = tables.filter(F.col("deleted").isNull()) if "deleted" in tables.columns else tables
    picked = live.filter(~is_system(c, profile) & (s != profile.own_schema)
                         & F.col("table_type").isin(*profile.detail_types)
                         & ~is_hidden(n, profile))
    picked = scope_filter(picked, scope, "table_catalog", "table_schema")
    order = [c.asc_nulls_last(), s.asc_nulls_last(), n.asc_nulls_last()]
    return capped(picked.select("table_catalog", "table_schema", "table_name"), order, cap)


def scope_filter_inventory(df: DataFrame, scope: Scope, db_col: str | None,
                           schema_col: str | None = None, case: str = "upper") -> DataFrame:
    """Scope for listings: a NULL database row is deployment-level and kept;
    under a (database, schema) pair a NULL schema is dropped; names are case-folded
    before comparing. A listing without the named scope column is an error.
    """
    if scope.empty:
        return df
    if db_col is None or db_col not in df.columns or (schema_col and schema_col not in df.columns):
        raise ValueError(f"listing has no scope column {db_col!r}/{schema_col!r}: {df.columns}")
    fold = F.upper if case == "upper" else F.lower
    db = fold(F.col(db_col))
    schema = fold(F.col(schema_col)) if schema_col else None
    return df.filter(F.col(db_col).isNull() | scope.predicate(db, schema))


def walk_union(parts: dict, key: str = "database") -> tuple[DataFrame | None, list[str], str]:
    """Union the same evidence read per database; unreadable databases are listed.

    ``parts`` maps a database to its DataFrame or to the exception its read
    raised. Returns (union of the readable parts, failed databases, status):
    'complete' when all were read, 'partial' when some failed, 'failed' when
    none could be read. Missing columns become typed NULLs.
    """
    good = {d: p for d, p in parts.items() if isinstance(p, DataFrame)}
    failed = sorted(d for d, p in parts.items() if not isinstance(p, DataFrame))
    out = None
    for d in sorted(good):
        part = good[d].withColumn(key, F.lit(d)) if key not in good[d].columns else good[d]
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    status = "complete" if not failed else ("partial" if good else "failed")
    return out, failed, status
