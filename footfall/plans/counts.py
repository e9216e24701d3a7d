"""Exact unique-visitor counts: overall, per window, and for all scopes at a point in time."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from footfall import sql
from footfall.functions.utc import to_epoch_seconds, timestamp_literal, read_as_utc
from footfall.operators.visits import arrival_visits, visits_from_messages
from footfall.operators.windows import (
    generate_windows,
    exact_counts,
    window_start,
    with_empty_windows,
)
from footfall.scopes import HOUR, LAST_1_MINUTE, MINUTE, SCOPES, Scope
from footfall.sources.tables import ACCESS_LOG_LINES, EVENTS, VISIT_MESSAGES

DEFAULT_AS_OF = datetime(2024, 3, 5, 12, 34, 56, tzinfo=timezone.utc)
DEFAULT_SERIES_START = datetime(2024, 3, 4, tzinfo=timezone.utc)
DEFAULT_SERIES_END = datetime(2024, 3, 7, tzinfo=timezone.utc)
DEFAULT_WINDOWS = ((6 * HOUR, 30 * MINUTE), (HOUR, HOUR))


def compute_counts_as_of(
    visits: DataFrame, as_of: datetime, scopes: Sequence[Scope] = SCOPES
) -> DataFrame:
    """Return one row per scope with the exact count for its latest complete window at ``as_of``.

    Only the time range of those windows is scanned, and each visitor is shuffled once, with a flag
    per scope.
    """
    ends = [scope.last_end(to_epoch_seconds(as_of)) for scope in scopes]
    starts = [end - scope.length_s for scope, end in zip(scopes, ends, strict=True)]
    ts = F.col("ts")
    flags, scope_structs = [], []
    for i, (scope, start, end) in enumerate(zip(scopes, starts, ends, strict=True)):
        flags.append(
            F.bool_or(
                (ts >= timestamp_literal(start)) & (ts < timestamp_literal(end))
            ).alias(f"in_{i}")
        )
        scope_structs.append(
            F.struct(
                F.lit(scope.name).alias("scope_name"),
                timestamp_literal(start).alias("window_start"),
                timestamp_literal(end).alias("window_end"),
                F.count_if(f"in_{i}").alias("unq_count"),
            )
        )
    return (
        visits.filter(
            (ts >= timestamp_literal(min(starts))) & (ts < timestamp_literal(max(ends)))
        )
        .groupBy("visitor_id")
        .agg(*flags)
        .agg(F.array(*scope_structs).alias("rows"))
        .select(F.inline("rows"))
    )


def unique_visitors_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report unique visitors per scope at ``as_of``, computed from raw log lines."""
    return compute_counts_as_of(
        arrival_visits(ACCESS_LOG_LINES.read(spark, data_dir)), as_of
    )


COUNTS_AS_OF_SQL = f"""WITH {sql.LINES}, {sql.SCOPES}, windows AS (
    SELECT scope_name, {sql.floor_time("TIMESTAMP '2024-03-05 12:34:56'", "slide_s")} AS window_end,
        window_end - to_seconds(length_s) AS window_start
    FROM scopes
)
SELECT scope_name, window_start, window_end, count(DISTINCT visitor_id) AS unq_count
FROM windows LEFT JOIN lines ON arrival_ts >= window_start AND arrival_ts < window_end
GROUP BY ALL"""


def count_total_visitors(visits: DataFrame) -> DataFrame:
    """Return a single row with the visit count and the exact distinct visitor count."""
    return visits.agg(
        F.count("visitor_id").alias("visits"),
        F.count_distinct("visitor_id").alias("unq_count"),
    )


def distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact number of distinct visitors in the visit topic."""
    return count_total_visitors(
        visits_from_messages(VISIT_MESSAGES.read(spark, data_dir))
    )


TOTAL_VISITORS_SQL = f"""WITH {sql.VISITS}
SELECT count(*) AS visits, count(DISTINCT visitor_id) AS unq_count FROM visits"""


def compute_sliding_counts(
    df: DataFrame, time_col: str, visitor_col: str, windows: Sequence[tuple[int, int]]
) -> DataFrame:
    """Exact counts on any table, for each ``(length, slide)`` in seconds.

    Rows without a time or a visitor are skipped. A time without a zone is read as UTC.
    """
    ts = F.col(time_col)
    if isinstance(df.schema[time_col].dataType, TimestampNTZType):
        ts = read_as_utc(ts)
    visits = df.select(ts.alias("ts"), F.col(visitor_col).alias("visitor_id"))
    scopes = [Scope(str(i), *window) for i, window in enumerate(windows)]
    window_config = F.lit([list(window) for window in windows])[
        F.col("scope_name").cast("int")
    ]
    return exact_counts(visits, scopes).select(
        window_config[0].alias("length_s"),
        window_config[1].alias("slide_s"),
        window_start(window_config[0]),
        "window_end",
        "unq_count",
    )


def sliding_unique_visitors(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[tuple[int, int]] = DEFAULT_WINDOWS,
) -> DataFrame:
    """Report unique users in the events table over windows of any length and slide."""
    return compute_sliding_counts(
        EVENTS.read(spark, data_dir), "ts", "user_id", windows
    )


SLIDING_COUNTS_SQL = f"""
SELECT length_s, slide_s, window_end - to_seconds(length_s) AS window_start, window_end,
    count(DISTINCT user_id) AS unq_count
FROM (
    SELECT *, {sql.window_ends("ts", "length_s", "slide_s")}
    FROM events, (VALUES (21600, 1800), (3600, 3600)) settings(length_s, slide_s)
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
GROUP BY ALL"""


def compute_count_series(
    visits: DataFrame, scope: Scope, after: datetime, until: datetime
) -> DataFrame:
    """Return the exact count for every window ending in ``(after, until]``, or 0 if it is empty."""
    after_s = to_epoch_seconds(after)
    until_s = to_epoch_seconds(until)
    visits_in_range = visits.filter(
        F.col("ts").between(
            timestamp_literal(after_s - scope.length_s), timestamp_literal(until_s)
        )
    )
    windows = generate_windows(visits.sparkSession, scope, after_s, until_s)
    return with_empty_windows(exact_counts(visits_in_range, [scope]), windows).drop(
        "scope_name"
    )


def fill_empty_windows(
    spark: SparkSession,
    data_dir: str,
    after: datetime = DEFAULT_SERIES_START,
    until: datetime = DEFAULT_SERIES_END,
) -> DataFrame:
    """Report one-minute window counts as a continuous time series, filling gaps with 0."""
    visits = visits_from_messages(VISIT_MESSAGES.read(spark, data_dir))
    return compute_count_series(visits, LAST_1_MINUTE, after, until)


COUNT_SERIES_SQL = f"""WITH {sql.VISITS}
SELECT window_end, count(DISTINCT visitor_id) AS unq_count
FROM generate_series(TIMESTAMP '2024-03-04 00:00:05', TIMESTAMP '2024-03-07', INTERVAL 5 SECOND)
    series(window_end)
LEFT JOIN (SELECT visitor_id, {sql.window_ends("ts", 60, 5)} FROM visits) USING (window_end)
GROUP BY ALL"""
