"""Correct published window counts for late-arriving data without reprocessing earlier lines."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.utc import to_utc, utc_date
from footfall.operators.visits import logged_visits
from footfall.operators.windows import (
    BLOCK_KEY,
    block_start,
    count_from_bitmasks,
    aggregate_visitor_bitmasks,
)
from footfall.scopes import LAST_5_MINUTES, Scope
from footfall.scratch import scratch_tables
from footfall.session import new_work_dir
from footfall.sinks.tables import AppendTable
from footfall.sources.tables import ACCESS_LOG_LINES

DEFAULT_PUBLISHED_AT = datetime(2024, 3, 5, 12, 35, tzinfo=timezone.utc)

WINDOW_BITMAP_SCHEMA = "block BIGINT, scope_name STRING, slide_s INT, visitor_id STRING, marks BIGINT, block_date DATE"
UPSERTS_SCHEMA = "window_end TIMESTAMP, old_count BIGINT, unq_count BIGINT"


class CorrectableCounts:
    """Exact window counts for one scope, updated incrementally by each load.

    Bitmasks stored alongside the counts track which windows each visitor has been counted in. A
    load reads bitmasks only for the affected dates and writes only the windows that changed.
    """

    def __init__(
        self, spark: SparkSession, path: str, scope: Scope = LAST_5_MINUTES
    ) -> None:
        self._marks = AppendTable(
            spark, f"{path}/marks", WINDOW_BITMAP_SCHEMA, ["block_date"]
        )
        self._upserts = AppendTable(spark, f"{path}/counts", UPSERTS_SCHEMA)
        self._scope = scope

    def merge(self, visits: DataFrame, load: str) -> DataFrame:
        """Merge a load and return ``(window_end, old_count, unq_count)`` for changed windows.

        Retry a failed merge with the same load name to complete it. Previously merged visits have
        no effect, regardless of load name.
        """
        if not self._marks.has(load):
            self._store_new_marks(visits, load)
        deltas = count_from_bitmasks(self._marks.read(load)).withColumnRenamed(
            "unq_count", "gain"
        )
        old_counts = self.read().withColumnRenamed("unq_count", "old_count")
        upserts = deltas.join(old_counts, "window_end", "left").withColumn(
            "unq_count", F.coalesce("old_count", F.lit(0)) + F.col("gain")
        )
        self._upserts.append(upserts, load)
        return self._upserts.read(load)

    def read(self) -> DataFrame:
        """Return current ``(window_end, unq_count)`` rows, using the max since counts only grow."""
        return (
            self._upserts.read()
            .groupBy("window_end")
            .agg(F.max("unq_count").alias("unq_count"))
        )

    def _store_new_marks(self, visits: DataFrame, load: str) -> None:
        bitmasks = aggregate_visitor_bitmasks(visits, [self._scope])
        bitmasks = bitmasks.withColumn("block_date", utc_date(block_start()))
        if not self._marks.exists():
            self._marks.append(bitmasks, load)
            return
        join_keys = [*BLOCK_KEY, "visitor_id"]
        with scratch_tables(visits.sparkSession) as materialize:
            bitmasks = materialize(bitmasks)
            affected_dates = bitmasks.agg(F.collect_set("block_date")).first()[0]
            existing_bitmasks = (
                self._marks.read()
                .filter(F.col("block_date").isin(affected_dates))
                .groupBy(*join_keys)
                .agg(F.bit_or("marks").alias("counted"))
            )
            uncounted_mask = F.bitwise_not(F.coalesce("counted", F.lit(0)))
            new_bitmasks = (
                bitmasks.join(existing_bitmasks, join_keys, "left")
                .withColumn("marks", F.col("marks").bitwiseAND(uncounted_mask))
                .filter(F.col("marks") != 0)
            )
            self._marks.append(new_bitmasks, load)


def late_line_corrections(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = DEFAULT_PUBLISHED_AT,
    folder: str | None = None,
) -> DataFrame:
    """Merge lines that arrived after counts were published and return the corrected windows."""
    folder = folder or new_work_dir(spark, "corrections")
    lines = ACCESS_LOG_LINES.read(spark, data_dir)
    is_on_time = F.col("received_at") < to_utc(published_at)
    counts = CorrectableCounts(spark, folder)
    counts.merge(logged_visits(lines.filter(is_on_time)), "published")
    return counts.merge(logged_visits(lines.filter(~is_on_time)), "late")


CORRECTED_COUNTS_SQL = f"""WITH {sql.LINES}
SELECT window_end,
    nullif(count(DISTINCT visitor_id) FILTER (arrival_ts < '2024-03-05 12:35:00'), 0) AS old_count,
    count(DISTINCT visitor_id) AS unq_count
FROM (SELECT *, {sql.window_ends("logged_ts", 300, 60)} FROM lines WHERE logged_ts IS NOT NULL)
GROUP BY ALL HAVING old_count IS DISTINCT FROM unq_count"""
