"""Backfill window counts for all scopes from historical log lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall import sql
from footfall.operators.visits import logged_visits
from footfall.operators.windows import exact_counts
from footfall.scopes import SCOPES, Scope
from footfall.session import new_work_dir
from footfall.sinks.tables import SnapshotTable
from footfall.sources.tables import ACCESS_LOG_LINES

HISTORY_SCHEMA = "scope_name STRING, window_end TIMESTAMP, unq_count BIGINT"


class BackfilledHistory:
    """Exact counts for every non-empty event-time window, partitioned by scope."""

    def __init__(
        self, spark: SparkSession, path: str, scopes: Sequence[Scope] = SCOPES
    ) -> None:
        self._table = SnapshotTable(
            spark, path, HISTORY_SCHEMA, partition_by=["scope_name"]
        )
        self._scopes = scopes

    def rebuild(self, lines: DataFrame) -> None:
        """Replace the history. Readers see the previous snapshot until the new one is complete."""
        self._table.publish(exact_counts(logged_visits(lines), self._scopes))

    def read(self) -> DataFrame:
        return self._table.read()


def backfill_scope_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill exact counts for all six scopes using each line's logged timestamp."""
    folder = folder or new_work_dir(spark, "backfill")
    history = BackfilledHistory(spark, folder)
    history.rebuild(ACCESS_LOG_LINES.read(spark, data_dir))
    return history.read()


BACKFILLED_COUNTS_SQL = f"""WITH {sql.LINES}, {sql.SCOPES}
SELECT scope_name, window_end, count(DISTINCT visitor_id) AS unq_count
FROM (
    SELECT scope_name, visitor_id, {sql.window_ends("logged_ts", "length_s", "slide_s")}
    FROM lines, scopes WHERE logged_ts IS NOT NULL
)
GROUP BY ALL"""
