"""Coverage status carried next to every fact row.

A fact never shows missing evidence as zero: each row says whether the
evidence it was built from was collected completely, partially or not at all.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETE = "complete"
UNAVAILABLE = "unavailable"
INCOMPLETE_STATUSES = ("partial", "unavailable", "failed", "interrupted")


@dataclasses.dataclass(frozen=True)
class Coverage:
    """Run status per evidence name (a small table, read once on the driver)."""

    statuses: dict = dataclasses.field(default_factory=dict)
    default: str | None = COMPLETE

    @classmethod
    def from_runs(cls, runs_df, default: str | None = None) -> "Coverage":
        rows = runs_df.select("evidence", "status").collect()
        return cls({r["evidence"]: r["status"] for r in rows}, default)

    def status(self, evidence: str, missing: str | None = None) -> str | None:
        if evidence in self.statuses:
            return self.statuses[evidence]
        return self.default if missing is None else missing

    def lit(self, evidence: str, missing: str | None = None) -> Column:
        return F.lit(self.status(evidence, missing)).cast("string")


ALL_COMPLETE = Coverage()
