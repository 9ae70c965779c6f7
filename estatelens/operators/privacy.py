"""Which columns may be shared, and as what.

The last word of a column's name says what it holds: ``target_table_full_name`` is a
name, ``extract_status`` a status. A few columns mean something else than their ending
says and are listed by full name. Statement text and source bodies are excluded from a
shared copy, and so is every column that no rule knows. Names, identities and free
text travel, but the copy's manifest discloses them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DataType, DateType, NumericType, StructType, TimestampNTZType, TimestampType,
)

EXCLUDED = ("source_body", "query_text")
DISCLOSED = ("object_name", "user_identity", "comment")
LABEL = "label"  # values from a fixed vocabulary, which say nothing about a customer

ENDINGS = {
    "source_body": ("settings", "params", "parameters", "definition", "body"),
    "query_text": ("text", "sql"),
    "user_identity": ("owner", "user", "role", "creator", "identity", "email", "address"),
    "comment": ("comment", "description", "detail", "message", "reason", "tag"),
    "object_name": ("name", "id", "catalog", "database", "schema", "table", "objects", "columns", "key", "path",
                    "tool", "application", "driver"),
    LABEL: ("status", "type", "kind", "kinds", "method", "domain", "language", "category", "signal", "construct",
            "layer", "confidence", "evidence", "product", "unit", "code", "version"),
}
FULL_NAMES = {
    "user_identity": ("user_name", "role_name", "creator_id"),
    LABEL: ("collection_id", "action_name", "service_name", "sku_name", "query_tag_tool", "code_source", "source_used",
            "auto_clustering_on", "is_dynamic", "is_hybrid", "is_iceberg", "is_transient"),
}
_WITHOUT_TEXT = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def holds_text(dtype: DataType) -> bool:
    """Anything but numbers, flags and times can carry text, nested types included."""
    return not isinstance(dtype, _WITHOUT_TEXT)


def column_inventory(spark: SparkSession, tables: Mapping[str, StructType]) -> DataFrame:
    """(table, column) of every column of the given tables that can hold text."""
    rows = [(t, f.name) for t, schema in tables.items() for f in schema.fields if holds_text(f.dataType)]
    return spark.createDataFrame(rows, "table string, column string")


def _class_of(value: Column, names: Mapping[str, tuple[str, ...]]) -> Column:
    return F.coalesce(*[F.when(value.isin(*listed), cls) for cls, listed in names.items()])


def classify_columns(inventory: DataFrame) -> DataFrame:
    """Class and kind (excluded, disclosed, label or unclassified) of each (table, column)."""
    name = F.lower("column")
    cls = F.coalesce(_class_of(name, FULL_NAMES), _class_of(F.regexp_extract(name, "[^_]*$", 0), ENDINGS))
    kind = (F.when(F.col("class").isin(*EXCLUDED), "excluded")
             .when(F.col("class").isin(*DISCLOSED), "disclosed")
             .when(F.col("class") == LABEL, "label")
             .otherwise("unclassified"))
    return (inventory.select("table", "column", cls.alias("class")).withColumn("kind", kind)
            .orderBy("table", "column"))


def disclosure_summary(classified: DataFrame) -> DataFrame:
    """Columns and tables per disclosed class in the shared copy."""
    return (classified.filter(F.col("kind") == "disclosed")
            .groupBy("class")
            .agg(F.count(F.lit(1)).alias("n_columns"), F.countDistinct("table").alias("n_tables"))
            .orderBy("class"))
