"""A session table that is updated incrementally, without scanning its full history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.sessions import (
    merge_slices_into_sessions,
    merge_slices,
    with_running_session_totals,
)
from footfall.scopes import DAY
from footfall.sinks.daily import DailyTable, Days, IncrementalTable, with_day

SESSION_SCHEMA = "visitor_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, visits BIGINT, day DATE"
_OPEN_SESSION_SCHEMA = "slice BIGINT, visitor_id STRING, first_ts TIMESTAMP, last_ts TIMESTAMP, hits BIGINT, day DATE"


class SessionTable:
    """Sessions partitioned by their UTC end date.

    A session can span any number of days, so each session open at midnight is also checkpointed
    as a single slice holding its running totals. Updates resume from one of these checkpoints.
    """

    def __init__(self, spark: SparkSession, path: str, gap_s: int) -> None:
        if DAY % gap_s:
            raise ValueError("a day must consist of whole gaps")
        self._gap_s = gap_s
        self._sessions = DailyTable(spark, path, SESSION_SCHEMA)
        self._open = DailyTable(spark, f"{path}/_open", _OPEN_SESSION_SCHEMA)

    def read(self, days: Days = None) -> DataFrame:
        """Return all sessions, or only those ending on ``days``."""
        return self._sessions.read(days).drop("day")

    def update(self, slices_table: IncrementalTable) -> None:
        """Recompute sessions from the day before the earliest changed day in ``slices_table``.

        Sessions are committed last, so an interrupted update is redone on the next call.
        """
        source_batches = slices_table.last_batches()
        changed_days = dict(
            source_batches.items() - self._sessions.last_batches().items()
        )
        if not changed_days and self._sessions.version() is not None:
            return
        start_day = min(changed_days, default=date.max) - timedelta(days=1)
        batch_id_by_day = {
            day: batch_id
            for day, batch_id in source_batches.items()
            if day >= start_day
        }
        open_sessions_df = self._open.read([start_day - timedelta(days=1)])
        slices_df = merge_slices(
            slices_table.read(batch_id_by_day).unionByName(open_sessions_df)
        )

        def overwrite_partitions(
            table: DailyTable, df: DataFrame, end_col: str
        ) -> None:
            table.replace(
                with_day(df, end_col).filter(F.col("day") >= start_day), batch_id_by_day
            )

        ends_at_midnight = (F.col("slice") + 1) * self._gap_s % DAY == 0
        overwrite_partitions(
            self._open,
            with_running_session_totals(slices_df, self._gap_s).filter(
                ends_at_midnight
            ),
            "last_ts",
        )
        sessions_df = merge_slices_into_sessions(
            slices_df, self._gap_s
        ).withColumnRenamed("hits", "visits")
        overwrite_partitions(self._sessions, sessions_df, "session_end")
