"""Warehouse-estate facts on Spark.

Turns a data warehouse's own metadata (statement history, access history,
sessions, audit events, metering and billing usage, job runs and definitions,
lineage, catalog snapshots, file loads) into factual, shareable tables:
workload rollups, exact hourly concurrency, tool and statement-shape
fingerprints, dialect-construct counts, read heat, spend by warehouse and by
platform layer, storage sizing, ingestion inventory and a feature inventory
whose every row says whether its evidence was observed.

Every operator is a DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and aggregates partially before each shuffle.
"""

__version__ = "0.1.0"
