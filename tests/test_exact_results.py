"""Check that every exact report and job matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.plans import (
    audience,
    breakdowns,
    counts,
    delivery,
    identity,
    journeys,
    pages,
    peaks,
    quality,
    records,
)
from footfall.stores import archive, backfill, corrections, expiry, registry
from footfall.streaming import (
    collectors,
    producer,
    scope_counts,
    traffic,
    updates,
    visitors,
)
from tests.support import assert_df_equal, run_sql

REFERENCE_QUERIES = {
    records.parse_access_log: records.PARSED_RECORDS_SQL,
    records.parse_access_log_keep_failures: records.RECORDS_AND_FAILURES_SQL,
    records.log_timestamps: records.LINE_TIMES_SQL,
    records.split_requests: records.REQUEST_PARTS_SQL,
    records.visitor_ids: records.VISITOR_IDS_SQL,
    counts.unique_visitors_report: counts.COUNTS_AS_OF_SQL,
    counts.distinct_visitors: counts.TOTAL_VISITORS_SQL,
    counts.sliding_unique_visitors: counts.SLIDING_COUNTS_SQL,
    counts.fill_empty_windows: counts.COUNT_SERIES_SQL,
    peaks.peak_concurrent_sessions: peaks.PEAK_SESSIONS_SQL,
    peaks.daily_peak_windows: peaks.PEAK_WINDOWS_SQL,
    peaks.visitor_spike_alerts: peaks.SPIKE_ALERTS_SQL,
    audience.calendar_unique_visitors: audience.CALENDAR_COUNTS_SQL,
    audience.rolling_active_visitors: audience.ROLLING_COUNTS_SQL,
    audience.new_and_returning_visitors: audience.NEW_AND_RETURNING_SQL,
    audience.retention_cohorts: audience.WEEKLY_RETENTION_SQL,
    audience.human_unique_visitors: audience.HUMAN_AND_ROBOT_TRAFFIC_SQL,
    breakdowns.referer_host_visitors: breakdowns.BY_REFERER_HOST_SQL,
    breakdowns.agent_family_visitors: breakdowns.BY_AGENT_FAMILY_SQL,
    breakdowns.method_status_visitors: breakdowns.BY_METHOD_AND_STATUS_SQL,
    breakdowns.subnet_visitors: breakdowns.BY_NETWORK_SQL,
    breakdowns.top_visitors_by_bytes: breakdowns.TOP_DOWNLOADERS_SQL,
    journeys.visitor_sessions: journeys.SESSIONS_SQL,
    journeys.landing_page_bounces: journeys.BOUNCES_SQL,
    journeys.page_transitions: journeys.PAGE_TRANSITIONS_SQL,
    journeys.visitor_funnel: journeys.CHECKOUT_FUNNEL_SQL,
    pages.top_pages_by_visitors: pages.MOST_VISITED_PAGES_SQL,
    pages.section_audience_overlap: pages.SECTION_OVERLAP_SQL,
    identity.visitor_id_collisions: identity.COLLIDING_IDS_SQL,
    identity.identity_rule_comparison: identity.COUNTS_BY_RULE_SQL,
    identity.stitch_visitor_identities: identity.IDENTITY_RESOLUTION_SQL,
    quality.parse_quality_report: quality.PARSE_QUALITY_SQL,
    quality.arrival_vs_logged_counts: quality.COUNTS_BY_ARRIVAL_AND_EVENT_TIME_SQL,
    delivery.topic_delivery_audit: delivery.PARTITION_AUDIT_SQL,
    delivery.counts_table_as_of: delivery.TABLE_SNAPSHOTS_SQL,
    backfill.backfill_scope_counts: backfill.BACKFILLED_COUNTS_SQL,
    archive.archive_access_logs: archive.ARCHIVE_SUMMARY_SQL,
    expiry.expire_access_records: expiry.TOTALS_AFTER_EXPIRY_SQL,
    corrections.late_line_corrections: corrections.CORRECTED_COUNTS_SQL,
    registry.visitor_registry_merge: registry.MERGED_REGISTRY_SQL,
    producer.publish_visits: producer.PUBLISHED_MESSAGES_SQL,
    producer.read_visits: producer.DECODED_MESSAGES_SQL,
    updates.latest_counts_table: updates.LATEST_COUNTS_SQL,
    updates.jdbc_counts_sink: updates.DELIVERY_REPORT_SQL,
    scope_counts.visitors_last_5_seconds: scope_counts.LAST_5_SECONDS_SQL,
    scope_counts.visitors_last_1_minute: scope_counts.LAST_1_MINUTE_SQL,
    scope_counts.visitors_last_5_minutes: scope_counts.LAST_5_MINUTES_SQL,
    scope_counts.visitors_last_30_minutes: scope_counts.LAST_30_MINUTES_SQL,
    scope_counts.exact_visitors_last_1_hour: scope_counts.LAST_1_HOUR_SQL,
    scope_counts.exact_visitors_last_1_day: scope_counts.LAST_1_DAY_SQL,
    traffic.stream_logged_time_visitors: traffic.EVENT_TIME_COUNTS_SQL,
    traffic.stream_server_visitors: traffic.SERVER_COUNTS_SQL,
    traffic.stream_top_pages: traffic.TOP_PAGES_SQL,
    traffic.stream_two_source_visitors: traffic.TWO_FEED_COUNTS_SQL,
    visitors.stream_new_visitors: visitors.NEW_VISITORS_SQL,
    visitors.stream_visitor_sessions: visitors.TOPIC_SESSIONS_SQL,
    visitors.stream_visitors_today: visitors.VISITORS_TODAY_SQL,
    collectors.stream_drop_replayed_lines: collectors.DEDUPLICATED_LINES_SQL,
    collectors.stream_rate_alerts: collectors.RATE_ALERTS_SQL,
    collectors.stream_silent_servers: collectors.INACTIVITY_GAPS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_result_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, query):
    # Query planning dominates the runtime, so three concurrent runs take little longer than one.
    with ThreadPoolExecutor() as pool:
        data_dirs = sample_dir, awkward_dir, empty_dir
        sample_result, edge_case_result, empty_result = pool.map(
            lambda data_dir: query(spark, data_dir).toArrow(), data_dirs
        )
    assert_df_equal(sample_result, run_sql(REFERENCE_QUERIES[query], sample_dir))
    assert_df_equal(edge_case_result, run_sql(REFERENCE_QUERIES[query], awkward_dir))
    assert_df_equal(empty_result, run_sql(REFERENCE_QUERIES[query], empty_dir))


def test_every_reference_query_returns_rows_on_edge_case_data(awkward_dir):
    assert [
        query
        for query, sql in REFERENCE_QUERIES.items()
        if not run_sql(sql, awkward_dir)
    ] == []
