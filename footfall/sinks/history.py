"""Sinks for the history of all counts computed by the analyzer."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.summaries import combine_mostly_exact_counts
from footfall.sinks.daily import DailyTable, Days, IncrementalTable, with_day

WINDOW_KEY = ("window_end", "scope_name")
WINDOW_SCHEMA = (
    "scope_name STRING, window_end TIMESTAMP, unq_count BIGINT, sketch BINARY"
)


class HistorySink(ABC):
    """A sink that receives one entry per window when the window closes.

    Late-arriving visits produce a delta entry flagged ``is_late``, which holds the additional
    visitor count for an exact scope or a sketch to merge for an approximate one.
    """

    @abstractmethod
    def append(self, entries_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's entries, unless a previous attempt already committed them."""

    @abstractmethod
    def read(self, days: Days = None) -> DataFrame:
        """Return ``(scope_name, window_end, unq_count)`` for each window ending on ``days``."""


class CountHistory(HistorySink):
    """Appends raw entries, partitioned by day and scope, and aggregates them on read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{WINDOW_SCHEMA}, is_late BOOLEAN, day DATE"
        self._table = IncrementalTable(spark, path, schema, partition_by=["scope_name"])

    def append(self, entries_df: DataFrame, batch_id: int) -> None:
        self._table.append(with_day(entries_df, "window_end"), batch_id)

    def entries(self, days: Days = None) -> DataFrame:
        """Return the raw entries without aggregating them."""
        return self._table.read(days).drop("day")

    def read(self, days: Days = None) -> DataFrame:
        counts_df = combine_mostly_exact_counts(self.entries(days), WINDOW_KEY)
        return counts_df.select("scope_name", "window_end", "unq_count")


class UpsertedHistory(HistorySink):
    """Upserts each window's current count by overwriting the day partitions a batch affects.

    This costs more per batch than appending, so it suits triggers of several seconds or more.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention_s: float | None = None
    ) -> None:
        self._table = DailyTable(spark, path, f"{WINDOW_SCHEMA}, day DATE", retention_s)

    def append(self, entries_df: DataFrame, batch_id: int) -> None:
        if batch_id <= max(self._table.last_batches().values(), default=-1):
            return
        updates_df = with_day(entries_df, "window_end").drop("is_late")
        affected_days = [
            row.day for row in updates_df.select("day").distinct().collect()
        ]
        if affected_days:
            combined_df = self._table.read(affected_days).unionByName(updates_df)
            counts_df = combine_mostly_exact_counts(combined_df, [*WINDOW_KEY, "day"])
            self._table.replace(counts_df, dict.fromkeys(affected_days, batch_id))

    def read(self, days: Days = None) -> DataFrame:
        return self._table.read(days).select("scope_name", "window_end", "unq_count")
