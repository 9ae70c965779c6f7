"""What every job needs: the session, the sources and the collection window."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.dedupe import final_statements, final_statements_within
from estatelens.operators.workload import with_construct_flags
from estatelens.params import CollectionParams
from estatelens.sources import EstateSource

# Statement columns the evidence jobs use; everything else (text, error
# codes, roles) is pruned at the scan.
STATEMENT_COLUMNS = [
    "query_id", "query_type", "session_id", "user_name", "warehouse_id", "warehouse_name",
    "compute_type", "query_tag", "execution_status", "start_time", "end_time",
    "total_elapsed_time", "bytes_scanned", "bytes_written", "rows_produced",
    "bytes_spilled_to_local_storage", "bytes_spilled_to_remote_storage",
    "queued_overload_time", "queued_provisioning_time", "from_result_cache",
    "query_parameterized_hash", "query_parameterized_hash_version",
    "is_client_generated_statement", "client_application", "client_driver",
]


def require_utc(spark: SparkSession) -> None:
    """Dates and hours are UTC; the session zone decides how Spark derives them."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@dataclasses.dataclass
class JobContext:
    spark: SparkSession
    source: EstateSource
    params: CollectionParams
    _tables: dict = dataclasses.field(default_factory=dict, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, root: str,
             params: CollectionParams | None = None) -> "JobContext":
        require_utc(spark)
        return cls(spark, EstateSource(spark, root), params or CollectionParams.from_session(spark))

    def table(self, name: str) -> DataFrame:
        """One read (and one file listing) per table per job; reuse keeps plans identical."""
        if name not in self._tables:
            self._tables[name] = self.source.table(name)
        return self._tables[name]

    def table_or_empty(self, name: str) -> DataFrame:
        """For lookups that only add names: without the table, nothing is found."""
        if self.source.exists(name):
            return self.table(name)
        return self.spark.createDataFrame([], self.source.schemas[name])

    def statements(self, columns: list[str]) -> DataFrame:
        """Final state of every statement started in the window, with only ``columns`` carried."""
        return final_statements_within(self._history(columns), self.params.in_window(F.col("start_time")))

    def all_statements(self, columns: list[str]) -> DataFrame:
        """Final state of every statement, for jobs that count what ran into the window."""
        return final_statements(self._history(columns))

    def flagged_statements(self, columns: list[str]) -> DataFrame:
        """Statements of the window whose text is replaced by construct flags before the shuffle."""
        history = with_construct_flags(self._history([*columns, "query_text"]))
        return final_statements_within(history, self.params.in_window(F.col("start_time")))

    def _history(self, columns: list[str]) -> DataFrame:
        needed = ["query_id", "execution_status", "start_time", "end_time", *columns]
        return self.table("query_history").select(*dict.fromkeys(needed))
