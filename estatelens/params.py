"""Collection parameters: the snapshot anchor and the lookback window.

Every windowed job filters against a fixed anchor instead of the clock, so a
rerun over the same tables gives the same rows.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The snapshot moment a collection is anchored to when the session names none
# (``spark.estatelens.anchor``): midnight UTC that closes the collected span.
DEFAULT_ANCHOR = "2026-11-01 00:00:00"
DEFAULT_HISTORY_DAYS = 30
# Statement history lags about 45 minutes behind the clock; exact concurrency
# stops at this watermark so a running statement is not cut short.
QUERY_HISTORY_LAG_MINUTES = 45
MAX_HISTORY_DAYS = 365


def _parse(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime.fromisoformat(value.strip().replace("T", " ")).replace(tzinfo=None)


@dataclasses.dataclass(frozen=True)
class CollectionParams:
    """Anchor (UTC, naive) and lookback days of one collection."""

    anchor: dt.datetime = _parse(DEFAULT_ANCHOR)
    history_days: int = DEFAULT_HISTORY_DAYS
    lag_minutes: int = QUERY_HISTORY_LAG_MINUTES

    def __post_init__(self):
        if not 1 <= self.history_days <= MAX_HISTORY_DAYS:
            raise ValueError(f"history_days must be within 1..{MAX_HISTORY_DAYS}")

    @classmethod
    def from_session(cls, spark: SparkSession) -> "CollectionParams":
        anchor = spark.conf.get("spark.estatelens.anchor", DEFAULT_ANCHOR)
        days = int(spark.conf.get("spark.estatelens.historyDays", str(DEFAULT_HISTORY_DAYS)))
        return cls(anchor=_parse(anchor), history_days=days)

    @property
    def window_start(self) -> dt.datetime:
        return self.anchor - dt.timedelta(days=self.history_days)

    @property
    def window_end(self) -> dt.datetime:
        return self.anchor

    @property
    def watermark(self) -> dt.datetime:
        return self.anchor - dt.timedelta(minutes=self.lag_minutes)

    @property
    def start_date(self) -> dt.date:
        """First day of date-grain windows (the window start truncated to a day)."""
        return self.window_start.date()

    # Column literals, typed as UTC instants / dates.
    def ts(self, value: dt.datetime) -> Column:
        return F.lit(value.strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")

    @property
    def start_lit(self) -> Column:
        return self.ts(self.window_start)

    @property
    def end_lit(self) -> Column:
        return self.ts(self.window_end)

    @property
    def watermark_lit(self) -> Column:
        return self.ts(self.watermark)

    @property
    def start_date_lit(self) -> Column:
        return F.lit(self.start_date.isoformat()).cast("date")

    def in_window(self, col: Column) -> Column:
        """``col`` in [window start, anchor)."""
        return (col >= self.start_lit) & (col < self.end_lit)

    def sql_values(self) -> dict[str, str]:
        """Literal texts for SQL templates."""
        fmt = "%Y-%m-%d %H:%M:%S"
        return {
            "window_start": self.window_start.strftime(fmt),
            "anchor": self.anchor.strftime(fmt),
            "watermark": self.watermark.strftime(fmt),
            "start_date": self.start_date.isoformat(),
        }
