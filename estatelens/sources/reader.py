"""Read metadata sources from a folder of Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.sources.schemas import SOURCE_SCHEMAS


class SourceUnavailable(Exception):
    """A source the job asked for cannot be read; its evidence is not observed."""


class EstateSource:
    """Metadata tables under one root: ``<root>/<name>.parquet`` (file or folder).

    Every read uses the declared schema; nothing is inferred. A missing table
    raises :class:`SourceUnavailable`, which jobs record as coverage instead of
    treating as an empty table.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(SOURCE_SCHEMAS if schemas is None else schemas)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def exists(self, name: str) -> bool:
        return self.exists_path(self.path(name))

    def exists_path(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def parts(self, name: str) -> list[str]:
        """Databases of a source that is delivered one database at a time.

        Where only each database's own catalog can be read, a source is the folder
        ``<root>/<name>/`` with one ``<database>.parquet`` each, instead of one table.
        """
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(f.removesuffix(".parquet") for f in found if f.endswith(".parquet") and f[0] not in "._")

    def part(self, name: str, database: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.root}/{name}/{database}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self.schemas:
            raise KeyError(f"no declared schema for source {name!r}")
        if not self.exists(name):
            raise SourceUnavailable(name)
        return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.__dict__.get("schemas", {}):
            raise AttributeError(name)
        return self.table(name)
