"""The analyzer's running totals, used to compute the counts of closed windows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.sketches import (
    estimate_distinct_count,
    sketch_union_agg,
    visitor_sketch_agg,
    union,
)
from footfall.functions.utc import timestamp_literal
from footfall.operators.frames import union_all
from footfall.operators.summaries import MERGE_BUCKETS, combine_counts, merge_bucket
from footfall.operators.windows import (
    RANGE_KEY,
    generate_windows,
    explode_scopes,
    explode_windows,
)
from footfall.scopes import Scope
from footfall.sinks.tables import SnapshotTable
from footfall.streaming.runner import consume

# `gained` is the delta from this version's batch. `earliest` and `latest` track event-time progress.
RUNNING_TOTALS_SCHEMA = (
    "first BIGINT, last BIGINT, scope_name STRING, slide_s INT, unq_count BIGINT, sketch BINARY, "
    "gained BIGINT, earliest TIMESTAMP, latest TIMESTAMP"
)


@dataclass(frozen=True)
class ClosedWindows:
    """The windows closed in event time: those ending in ``(earliest, latest]`` epoch seconds."""

    earliest: int
    latest: int

    def has_window(self) -> Column:
        end = F.col("window_end")
        return (end > timestamp_literal(self.earliest)) & (
            end <= timestamp_literal(self.latest)
        )

    def newest_window(self) -> Column:
        """Return the index of the latest closed window for each row's scope."""
        return F.floor(self.latest / F.col("slide_s"))


@dataclass(frozen=True)
class TotalsSnapshot:
    """The running totals after a micro-batch, with the closed windows before and after it."""

    batch_id: int
    ranges: DataFrame
    was_closed: ClosedWindows
    closed: ClosedWindows

    def newest_counts(self, scopes: Sequence[Scope]) -> DataFrame:
        """Return one result table update per scope, with the count of its latest closed window."""
        latest_window = self.closed.newest_window()
        partial_counts = self.ranges.filter(
            latest_window.between(F.col("first"), F.col("last"))
        )
        zero_count = self.ranges.sparkSession.range(1, numPartitions=1).selectExpr(
            "0L AS unq_count"
        )
        with_zeros = union_all([partial_counts, explode_scopes(zero_count, scopes)])
        return combine_counts(with_zeros, ["scope_name", "slide_s"]).select(
            "scope_name",
            "unq_count",
            F.timestamp_seconds(latest_window * F.col("slide_s")).alias("window_end"),
            F.current_timestamp().alias("computed_at"),
            F.lit(self.batch_id).alias("update_id"),
        )

    def history_entries(self, scopes: Sequence[Scope]) -> DataFrame:
        """Return newly closed windows, including empty ones, and late deltas for older windows."""
        intervals = [(self.was_closed.latest, self.closed.latest)]
        if self.closed.earliest < self.was_closed.earliest:
            # A visit earlier than any seen so far has extended the history backwards.
            intervals.append((self.closed.earliest, self.was_closed.earliest))
        spark = self.ranges.sparkSession
        newly_closed = [
            generate_windows(spark, scope, *interval)
            for scope in scopes
            for interval in intervals
        ]
        is_late = self.was_closed.has_window()
        partial_counts = (
            explode_windows(self.ranges)
            .withColumn(
                "unq_count",
                F.when(is_late, F.col("gained")).otherwise(F.col("unq_count")),
            )
            .filter(self.closed.has_window() & (F.col("unq_count") > 0))
        )
        with_zeros = union_all(
            [partial_counts, union_all(newly_closed).withColumn("unq_count", F.lit(0))]
        )
        # Nearly all windows are exact, and a sum is much faster without a sketch in the aggregation.
        is_exact = F.col("scope_name").isin(
            [scope.name for scope in scopes if scope.exact]
        )
        window_key = ["window_end", "scope_name"]
        exact_counts = (
            with_zeros.filter(is_exact)
            .groupBy(window_key)
            .agg(F.sum("unq_count").alias("unq_count"))
        )
        # An empty window gets an empty sketch, which marks its entry as an estimate.
        sketches = (
            with_zeros.filter(~is_exact)
            .groupBy(window_key)
            .agg(sketch_union_agg("sketch").alias("sketch"))
        )
        estimates = sketches.withColumn("unq_count", estimate_distinct_count("sketch"))
        return union_all([exact_counts, estimates]).withColumn("is_late", is_late)


class RunningTotals:
    """Counts and sketches per window range, stored in a table with one version per micro-batch.

    The table stores no visitor IDs and evicts expired ranges, so its size is independent of
    traffic volume. A replayed batch starts from the same version as its first attempt.

    All of a batch's visits may fall into the same range. To avoid one task merging a sketch from
    every other task, a batch with more partitions than merge buckets is pre-aggregated by bucket.
    """

    # Only the analyzer reads this table, and it only needs the latest two versions.
    RETENTION_S = 1

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(
            spark, path, RUNNING_TOTALS_SCHEMA, retention_s=self.RETENTION_S
        )
        self._aggregates = _aggregates()
        self._after = lru_cache(maxsize=3)(self._read)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of ``to_running_total_rows`` output to the totals."""
        if self._table.has(batch_id):
            consume(changes)
            return
        pre_aggregate = changes.rdd.getNumPartitions() > MERGE_BUCKETS
        self._table.publish(self.added_to(changes, batch_id - 1, pre_aggregate))

    def added_to(self, changes: DataFrame, batch_id: int, in_lanes: bool) -> DataFrame:
        """Return the per-range totals as of ``batch_id``, merged with ``changes``."""
        ranges, closed = self._after(batch_id)
        combined = union_all(
            [changes, _filter_retained_ranges(ranges, closed) if closed else ranges]
        )
        if in_lanes:
            bucket_totals = (
                combined.select("*", merge_bucket())
                .groupBy(*RANGE_KEY, "lane")
                .agg(*self._aggregates)
            )
            combined = bucket_totals.withColumn(
                "visitor_hash", F.lit(None).cast("long")
            )
        return combined.groupBy(*RANGE_KEY).agg(*self._aggregates)

    def totals(self, batch_id: int) -> TotalsSnapshot | None:
        """Return the snapshot after a batch, or ``None`` if no event time has been seen yet."""
        (_, was_closed), (ranges, closed) = self._after(batch_id - 1), self._after(
            batch_id
        )
        if closed is None:
            return None
        none_closed = ClosedWindows(closed.earliest, closed.earliest)
        return TotalsSnapshot(batch_id, ranges, was_closed or none_closed, closed)

    def _read(self, batch_id: int) -> tuple[DataFrame, ClosedWindows | None]:
        if batch_id < 0:
            return self._table.no_rows(), None
        ranges = self._table.read(batch_id)
        time_bounds = ranges.selectExpr(
            "unix_seconds(min(earliest))", "unix_seconds(max(latest))"
        )
        earliest, latest = time_bounds.first()
        return ranges, None if latest is None else ClosedWindows(earliest, latest)


def to_running_total_rows(changes: DataFrame) -> DataFrame:
    """Convert a stream of ``(*RANGE_KEY, visitor_hash, ts)`` to input rows for ``RunningTotals``.

    A row with a visitor hash updates its range's sketch, and one without adds 1 to its count. A row
    without a range only advances event time, and one with a null ``ts`` does not advance it.
    """
    initial_values = "1L AS unq_count", "1L AS gained", "ts AS earliest", "ts AS latest"
    return changes.selectExpr(*RANGE_KEY, "visitor_hash", *initial_values)


def _filter_retained_ranges(ranges: DataFrame, closed: ClosedWindows) -> DataFrame:
    """Keep the ranges needed for current or future results, preserving the event-time bounds."""
    is_retained = F.col("last").isNull() | (F.col("last") >= closed.newest_window())
    reset_columns = {"gained": F.lit(0), "earliest": timestamp_literal(closed.earliest)}
    return ranges.filter(is_retained).withColumns(reset_columns)


def _aggregates() -> list[Column]:
    needs_sketch = F.count("sketch") + F.count("visitor_hash") > 0
    return [
        F.sum("unq_count").alias("unq_count"),
        F.when(
            needs_sketch, union(sketch_union_agg("sketch"), visitor_sketch_agg())
        ).alias("sketch"),
        F.sum("gained").alias("gained"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    ]
