"""Streaming window counts by logged time, by server, by page and by feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.clients import visitor_id
from footfall.functions.log_format import parse_logged_time
from footfall.operators.frames import with_computed
from footfall.operators.ordering import top_per_group
from footfall.operators.parsing import parse_valid_lines, with_logged_time
from footfall.operators.visits import arrival_visits, visits_from_messages, page_views
from footfall.operators.windows import pivot_counts
from footfall.scopes import LAST_5_MINUTES, LAST_30_MINUTES, MINUTE
from footfall.session import new_work_dir
from footfall.sinks.daily import with_day
from footfall.sources.tables import ACCESS_LOG_LINES, VISIT_MESSAGES
from footfall.streaming.runner import (
    UNTIL_CAUGHT_UP,
    RunningJob,
    StreamOptions,
    start_append_job,
)
from footfall.streaming.scope_counts import start_window_counts
from footfall.streaming.state import Rollup


def start_logged_time_counts(
    lines: DataFrame,
    folder: str,
    options: StreamOptions = UNTIL_CAUGHT_UP,
    tolerance_s: int = 10 * MINUTE,
) -> RunningJob:
    """Start five-minute visitor counts by logged time, falling back to arrival time if missing.

    A line whose logged time differs from its arrival time by more than ``tolerance_s`` is written
    to ``<folder>/quarantine/output`` with a ``reason``. The check is stateless, so the result does
    not depend on batch boundaries.
    """
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    tolerance_us = tolerance_s * 1_000_000
    reason = F.when(delay_us > tolerance_us, "too_late").when(
        delay_us < -tolerance_us, "clock_ahead"
    )

    def with_quarantine_reason(df: DataFrame) -> DataFrame:
        parsed = with_logged_time(parse_valid_lines(df))
        parsed = parsed.withColumn("ts", F.coalesce("logged_ts", "received_at"))
        return parsed.withColumn("reason", reason)

    candidates = with_quarantine_reason(
        _prefilter_by_event_time(lines, reason.isNotNull())
    )
    rejected = candidates.filter(F.col("reason").isNotNull()).select(
        *lines.columns, "ts", "reason"
    )
    visits = (
        with_quarantine_reason(lines)
        .filter(F.col("reason").isNull())
        .select("ts", visitor_id())
    )

    def start_counting() -> RunningJob:
        return start_window_counts(visits, LAST_5_MINUTES, f"{folder}/counts", options)

    return (
        start_append_job(
            with_day(rejected, "received_at"), f"{folder}/quarantine", options
        )
        .along_with(start_counting)
        .presenting(lambda counts: counts.drop("scope_name"), "window_end")
    )


def _prefilter_by_event_time(lines: DataFrame, condition: Column) -> DataFrame:
    """Return the lines whose logged time ``ts`` may match ``condition``, without a full parse.

    If a line has a single opening bracket, its timestamp can only be the text that follows it.
    """
    time_text = F.substring_index(F.substring_index("log_line", "[", -1), "]", 1)
    with_time_text = with_computed(lines, "time_text", time_text)
    with_ts = with_computed(with_time_text, "ts", parse_logged_time(F.col("time_text")))
    has_multiple_brackets = F.substring_index("log_line", "[", 2) != F.col("log_line")
    return with_ts.filter(condition | has_multiple_brackets).select(lines.columns)


def stream_logged_time_visitors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream five-minute visitor counts by logged time, quarantining late or clock-skewed lines."""
    folder = folder or new_work_dir(spark, "logged-time")
    lines = ACCESS_LOG_LINES.stream(spark, data_dir)
    return start_logged_time_counts(lines, folder).result()


EVENT_TIME_COUNTS_SQL = f"""WITH {sql.LINES}
SELECT window_end, count(DISTINCT visitor_id) AS unq_count
FROM (
    SELECT visitor_id, {sql.window_ends("coalesce(logged_ts, arrival_ts)", 300, 60)}
    FROM lines WHERE logged_ts IS NULL OR abs(epoch(arrival_ts - logged_ts)) <= 600
)
GROUP BY ALL"""


def start_server_counts(
    lines: DataFrame, folder: str, options: StreamOptions = UNTIL_CAUGHT_UP
) -> RunningJob:
    """Start five-minute counts of visitors and those with a 5xx, per server and overall (``*``)."""
    measures = {
        "visitors": F.lit(True),
        "error_visitors": F.col("status").startswith("5"),
    }
    site_rollup = Rollup("server_name", total="*")
    visits = arrival_visits(lines, "server_name", "status")

    def with_error_share(counts: DataFrame) -> DataFrame:
        pivoted = pivot_counts(counts, "measure", list(measures), by=["server_name"])
        return pivoted.withColumn(
            "error_share", F.col("error_visitors") / F.col("visitors")
        )

    job = start_window_counts(
        visits,
        LAST_5_MINUTES,
        folder,
        options,
        ["server_name"],
        measures,
        rollup=site_rollup,
    )
    return job.presenting(with_error_share, "window_end")


def stream_server_visitors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream five-minute counts of visitors and those with a 5xx, per server and site-wide."""
    folder = folder or new_work_dir(spark, "servers")
    lines = ACCESS_LOG_LINES.stream(spark, data_dir)
    return start_server_counts(lines, folder).result()


SERVER_COUNTS_SQL = f"""WITH {sql.LINES}
SELECT window_end, coalesce(server, '*') AS server_name, count(DISTINCT visitor_id) AS visitors,
    count(DISTINCT visitor_id) FILTER (status[1] = '5') AS error_visitors,
    error_visitors / visitors AS error_share
FROM (
    SELECT server_name AS server, visitor_id, status, {sql.window_ends("arrival_ts", 300, 60)}
    FROM lines
)
GROUP BY window_end, ROLLUP (server)"""


def start_top_pages(
    lines: DataFrame,
    folder: str,
    options: StreamOptions = UNTIL_CAUGHT_UP,
    places: int = 5,
) -> RunningJob:
    """Start ranking the top pages by visitors per 30-minute window, breaking ties by ascending path.

    The job counts every page, because late data can move any of them into a window's top N.
    """
    views = page_views(arrival_visits(lines, "request"))

    def rank_pages(counts: DataFrame) -> DataFrame:
        top_pages = top_per_group(
            counts, ["window_end"], [F.desc("unq_count"), "path"], places
        )
        return top_pages.select(
            "window_end", "place", "path", F.col("unq_count").alias("visitors")
        )

    job = start_window_counts(
        views,
        LAST_30_MINUTES,
        folder,
        options,
        ["path"],
        long_spans=True,
        many_groups=True,
    )
    return job.presenting(rank_pages, "window_end")


def stream_top_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the five pages with the most unique visitors in the last 30 minutes."""
    folder = folder or new_work_dir(spark, "top-pages")
    lines = ACCESS_LOG_LINES.stream(spark, data_dir)
    return start_top_pages(lines, folder).result()


TOP_PAGES_SQL = f"""WITH {sql.LINES}, counts AS (
    SELECT window_end, path, count(DISTINCT visitor_id) AS visitors
    FROM (
        SELECT path, visitor_id, {sql.window_ends("arrival_ts", 1800, 60)}
        FROM lines WHERE NOT starts_with(path, '/static/')
    )
    GROUP BY ALL
)
SELECT window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY visitors DESC, path))::INT AS place,
    path, visitors
FROM counts QUALIFY place <= 5"""


def start_two_feed_counts(
    lines: DataFrame,
    messages: DataFrame,
    folder: str,
    options: StreamOptions = UNTIL_CAUGHT_UP,
) -> RunningJob:
    """Start 30-minute visitor counts per feed, plus a total deduplicated across both feeds.

    If an allowed lateness is set, it must also cover the maximum lag between the feeds.
    """
    feeds = {
        "line_visitors": arrival_visits(lines),
        "message_visitors": visits_from_messages(messages),
    }
    line_visits, message_visits = (
        visits.withColumn("feed", F.lit(feed_id))
        for feed_id, visits in enumerate(feeds.values())
    )
    visits = line_visits.unionByName(message_visits)
    measures = {name: F.col("feed") == feed_id for feed_id, name in enumerate(feeds)}
    measures["unq_count"] = F.lit(True)
    job = start_window_counts(
        visits, LAST_30_MINUTES, folder, options, measures=measures, long_spans=True
    )
    measure_names = list(measures)
    return job.presenting(
        lambda df: pivot_counts(df, "measure", measure_names), "window_end"
    )


def stream_two_source_visitors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count unique visitors across two live feeds: raw log lines and pre-parsed visit messages."""
    folder = folder or new_work_dir(spark, "two-feeds")
    lines = ACCESS_LOG_LINES.stream(spark, data_dir)
    messages = VISIT_MESSAGES.stream(spark, data_dir)
    return start_two_feed_counts(lines, messages, folder).result()


TWO_FEED_COUNTS_SQL = f"""WITH {sql.LINES}, {sql.VISITS}
SELECT window_end, count(DISTINCT visitor_id) FILTER (is_line) AS line_visitors,
    count(DISTINCT visitor_id) FILTER (NOT is_line) AS message_visitors,
    count(DISTINCT visitor_id) AS unq_count
FROM (
    SELECT true AS is_line, visitor_id, {sql.window_ends("arrival_ts", 1800, 60)} FROM lines
    UNION ALL
    SELECT false, visitor_id, {sql.window_ends("ts", 1800, 60)} FROM visits
)
GROUP BY ALL"""
