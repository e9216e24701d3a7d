"""Registry of named queries and streaming jobs that run on a directory of standard tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.models import forecast, inflation, returning, robots, segments
from footfall.operators.visits import visits_from_messages
from footfall.plans import (
    audience,
    breakdowns,
    counts,
    delivery,
    estimates,
    identity,
    journeys,
    pages,
    peaks,
    quality,
    records,
)
from footfall.sources.tables import ACCESS_LOG_LINES, ACCESS_RECORDS, VISIT_MESSAGES
from footfall.stores import archive, backfill, corrections, expiry, registry, sketches
from footfall.streaming import (
    collectors,
    producer,
    scope_counts,
    services,
    traffic,
    updates,
    visitors,
)
from footfall.streaming.runner import RunningJob, StreamOptions

_FUNCTIONS = (
    producer.publish_visits,
    producer.read_visits,
    services.monitor_unique_visitors,
    services.monitor_into_database,
    services.logs_to_visits_count,
    services.count_history_sink,
    updates.latest_counts_table,
    updates.jdbc_counts_sink,
    scope_counts.visitors_last_5_seconds,
    scope_counts.visitors_last_1_minute,
    scope_counts.visitors_last_5_minutes,
    scope_counts.visitors_last_30_minutes,
    scope_counts.visitors_last_1_hour,
    scope_counts.visitors_last_1_day,
    scope_counts.exact_visitors_last_1_hour,
    scope_counts.exact_visitors_last_1_day,
    traffic.stream_logged_time_visitors,
    traffic.stream_server_visitors,
    traffic.stream_top_pages,
    traffic.stream_two_source_visitors,
    visitors.stream_new_visitors,
    visitors.stream_visitor_sessions,
    visitors.stream_visitors_today,
    collectors.stream_drop_replayed_lines,
    collectors.stream_rate_alerts,
    collectors.stream_silent_servers,
    records.parse_access_log,
    records.parse_access_log_keep_failures,
    records.log_timestamps,
    records.split_requests,
    records.visitor_ids,
    counts.unique_visitors_report,
    counts.distinct_visitors,
    counts.sliding_unique_visitors,
    counts.fill_empty_windows,
    peaks.peak_concurrent_sessions,
    peaks.daily_peak_windows,
    peaks.visitor_spike_alerts,
    audience.calendar_unique_visitors,
    audience.rolling_active_visitors,
    audience.new_and_returning_visitors,
    audience.retention_cohorts,
    audience.human_unique_visitors,
    breakdowns.referer_host_visitors,
    breakdowns.agent_family_visitors,
    breakdowns.method_status_visitors,
    breakdowns.subnet_visitors,
    breakdowns.top_visitors_by_bytes,
    journeys.visitor_sessions,
    journeys.landing_page_bounces,
    journeys.page_transitions,
    journeys.visitor_funnel,
    pages.top_pages_by_visitors,
    pages.section_audience_overlap,
    pages.page_importance,
    identity.visitor_id_collisions,
    identity.identity_rule_comparison,
    identity.stitch_visitor_identities,
    quality.parse_quality_report,
    quality.arrival_delay_percentiles,
    quality.arrival_vs_logged_counts,
    delivery.topic_delivery_audit,
    delivery.counts_table_as_of,
    estimates.approx_distinct_visitors,
    estimates.estimate_error_audit,
    estimates.approx_visitors_per_page,
    estimates.approx_day_overlap,
    estimates.approx_heavy_visitors,
    backfill.backfill_scope_counts,
    archive.archive_access_logs,
    expiry.expire_access_records,
    corrections.late_line_corrections,
    registry.visitor_registry_merge,
    sketches.visitor_sketch_store,
    robots.classify_robot_visitors,
    returning.predict_returning_visitors,
    forecast.forecast_hourly_visitors,
    segments.segment_visitors,
    inflation.detect_inflated_visitors,
    inflation.detect_inflated_edge_visitors,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    function.__name__: function for function in _FUNCTIONS
}


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits_from_messages(VISIT_MESSAGES.stream(spark, data_dir))


_lines = ACCESS_LOG_LINES.stream
_records = ACCESS_RECORDS.stream
_messages = VISIT_MESSAGES.stream

# Queries that can run as long-lived streams: name -> (start function, input stream readers).
STREAMS = {
    "stream_logged_time_visitors": (traffic.start_logged_time_counts, [_lines]),
    "stream_server_visitors": (traffic.start_server_counts, [_lines]),
    "stream_top_pages": (traffic.start_top_pages, [_lines]),
    "stream_two_source_visitors": (traffic.start_two_feed_counts, [_lines, _messages]),
    "stream_new_visitors": (visitors.start_new_visitors, [_visits, _records]),
    "stream_visitor_sessions": (visitors.start_sessions, [_messages]),
    "stream_visitors_today": (visitors.start_visitors_today, [_visits]),
    "stream_drop_replayed_lines": (collectors.start_dropping_replays, [_lines]),
    "stream_rate_alerts": (collectors.start_rate_alerts, [_lines]),
    "stream_silent_servers": (collectors.start_silence_watch, [_lines]),
}


def start_stream(
    spark: SparkSession, name: str, data_dir: str, job_dir: str, options: StreamOptions
) -> RunningJob:
    """Start one of the ``STREAMS`` on the standard tables."""
    start_job, readers = STREAMS[name]
    return start_job(
        *[read_stream(spark, data_dir) for read_stream in readers], job_dir, options
    )
