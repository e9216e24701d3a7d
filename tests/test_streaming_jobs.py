"""Tests for incremental processing in the other streaming jobs and for job lifecycle control."""

import random
import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall.operators.visits import visits_from_messages
from footfall.scopes import DAY, HOUR, LAST_1_HOUR, LAST_30_MINUTES, Scope
from footfall.settings import BYTES_PER_BATCH
from footfall.sinks.daily import DailyTable, IncrementalTable, with_day
from footfall.sinks.sessions import SessionTable
from footfall.sources.tables import (
    ACCESS_LOG_LINES,
    ACCESS_RECORDS,
    COUNT_UPDATES,
    VISIT_MESSAGES,
)
from footfall.sources.topics import FolderTopic
from footfall.streaming import (
    collectors,
    producer,
    scope_counts,
    traffic,
    updates,
    visitors,
)
from footfall.streaming.runner import UNTIL_CAUGHT_UP, StreamOptions, start_append_job
from footfall.streaming.services import create_seeded_counts_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOON,
    assert_df_equal,
    at,
    configured,
    line_row,
    log_line,
    message_row,
    record_row,
    collect_rows,
    run_sql,
    write_tables,
)

# Visitor ID of a synthetic log line built with the default fields.
DEFAULT_VISITOR = "10.0.0.1-Agent/1.0"


class StreamingSources:
    """Streaming sources backed by tables that a test can append to."""

    def __init__(self, spark, folder, **initial_rows):
        self.spark = spark
        self.job_dir = f"{folder}/job"
        self.data_dir = write_tables(f"{folder}/data", **initial_rows)
        self.lines = ACCESS_LOG_LINES.stream(spark, self.data_dir)
        self.records = ACCESS_RECORDS.stream(spark, self.data_dir)
        self.updates = COUNT_UPDATES.stream(spark, self.data_dir)
        self.messages = VISIT_MESSAGES.stream(spark, self.data_dir)
        self.visits = visits_from_messages(self.messages)
        self.topic = FolderTopic(f"{folder}/topic")

    @property
    def table(self):
        return create_seeded_counts_table(self.spark, self.data_dir, self.job_dir)

    def add(self, **rows):
        write_tables(self.data_dir, **rows)

    def start(self, job, options=UNTIL_CAUGHT_UP):
        start_job, inputs, _ = JOBS[job]
        args = [
            getattr(self, name) if isinstance(name, str) else name for name in inputs
        ]
        return start_job(*args, self.job_dir, options)


# Job name -> (start function, inputs, reference SQL for the expected result).
JOBS = {
    "producer": (
        producer.start_producer,
        ["lines", "topic"],
        producer.PUBLISHED_MESSAGES_SQL,
    ),
    "updates": (
        updates.start_applying_updates,
        ["updates", "table"],
        updates.LATEST_COUNTS_SQL,
    ),
    "exact scope": (
        scope_counts.start_window_counts,
        ["visits", LAST_30_MINUTES],
        scope_counts.LAST_30_MINUTES_SQL,
    ),
    "exact hour": (
        scope_counts.start_window_counts,
        ["visits", LAST_1_HOUR.exactly()],
        scope_counts.LAST_1_HOUR_SQL,
    ),
    "estimated scope": (
        scope_counts.start_window_counts,
        ["visits", LAST_1_HOUR],
        scope_counts.LAST_1_HOUR_SQL,
    ),
    "logged time": (
        traffic.start_logged_time_counts,
        ["lines"],
        traffic.EVENT_TIME_COUNTS_SQL,
    ),
    "servers": (traffic.start_server_counts, ["lines"], traffic.SERVER_COUNTS_SQL),
    "top pages": (traffic.start_top_pages, ["lines"], traffic.TOP_PAGES_SQL),
    "two feeds": (
        traffic.start_two_feed_counts,
        ["lines", "messages"],
        traffic.TWO_FEED_COUNTS_SQL,
    ),
    "newcomers": (
        visitors.start_new_visitors,
        ["visits", "records"],
        visitors.NEW_VISITORS_SQL,
    ),
    "sessions": (visitors.start_sessions, ["messages"], visitors.TOPIC_SESSIONS_SQL),
    "today": (visitors.start_visitors_today, ["visits"], visitors.VISITORS_TODAY_SQL),
    "replays": (
        collectors.start_dropping_replays,
        ["lines"],
        collectors.DEDUPLICATED_LINES_SQL,
    ),
    "floods": (collectors.start_rate_alerts, ["lines"], collectors.RATE_ALERTS_SQL),
    "silences": (
        collectors.start_silence_watch,
        ["lines"],
        collectors.INACTIVITY_GAPS_SQL,
    ),
}


def assert_matches_batch_result(result, job, sources):
    expected = run_sql(JOBS[job][2], sources.data_dir)
    dtypes = dict(result.dtypes)
    names = [name for name in expected.column_names if name != "window_start"]
    columns = [
        F.col(name).cast("string") if dtypes[name] == "binary" else name
        for name in names
    ]
    assert_df_equal(result.select(columns), expected.select(names))


def slice_input_third(tables, index):
    return {
        name: rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]
        for name, rows in tables.items()
        if name != "visits_count"
    }


@pytest.mark.parametrize("job", JOBS)
def test_out_of_order_input_across_restarts_matches_batch_result(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(IncrementalTable, "FAN_IN", 2)
    sources = StreamingSources(spark, tmp_path)
    tables = generate_edge_case_tables()
    for run_index in range(3):
        sources.add(**slice_input_third(tables, run_index))
        result = sources.start(job).result()
    assert_matches_batch_result(result, job, sources)


@pytest.mark.parametrize(
    "job",
    [
        "exact scope",
        "sessions",
        "today",
        "newcomers",
        "replays",
        "two feeds",
        "servers",
    ],
)
def test_batch_replay_after_post_write_failure_is_idempotent(
    spark, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables()
    sources = StreamingSources(spark, tmp_path, **slice_input_third(tables, 0))
    original_append = IncrementalTable.append

    def write_then_fail(*args):
        original_append(*args)
        raise OSError("made to fail")

    expected_failure = pytest.raises(StreamingQueryException, match="made to fail")
    with monkeypatch.context() as patch, expected_failure:
        patch.setattr(IncrementalTable, "append", write_then_fail)
        sources.start(job).wait()
    sources.add(visit_messages=tables["visit_messages"])
    assert_matches_batch_result(sources.start(job).result(), job, sources)


@pytest.mark.parametrize(
    "job", ["exact scope", "sessions", "today", "replays", "floods", "servers"]
)
def test_watermark_evicts_old_state_and_keeps_rows_within_allowed_lateness(
    spark, tmp_path, job
):
    sources = StreamingSources(spark, tmp_path)
    later = NOON + 5 * 86400
    batches = [
        [NOON + n for n in range(40)] + [later],
        [later - 500, later],
        [later + 1],
    ]
    for batch_index, seconds in enumerate(batches):
        sources.add(
            access_log_lines=[
                line_row(batch_index * 10**10 + s, s, user=str(s)) for s in seconds
            ],
            visit_messages=[message_row(s, s, str(s)) for s in seconds],
        )
        result = sources.start(job, StreamOptions(lateness_s=600)).result()
    assert_matches_batch_result(result, job, sources)
    operators = list(Path(sources.job_dir).glob("**/checkpoint/state/*"))
    assert bool(operators) == (job != "floods")
    for operator in operators:
        state = spark.read.load(
            str(operator.parents[1]), "statestore", operatorId=operator.name
        )
        assert 0 < state.count() <= 6


def read_state_store(sources):
    return sources.spark.read.load(
        f"{sources.job_dir}/checkpoint", "statestore"
    ).collect()


@pytest.mark.parametrize("job", ["exact hour", "today"])
def test_repeat_visit_in_same_period_leaves_state_unchanged(spark, tmp_path, job):
    sources = StreamingSources(spark, tmp_path)
    states = []
    for second in range(2):
        sources.add(visit_messages=[message_row(second, NOON + second, "a")])
        sources.start(job).wait()
        states.append(read_state_store(sources))
    assert states[0] == states[1] != []


def test_live_visitor_is_stored_once_per_period(spark, tmp_path, monkeypatch):
    sources = StreamingSources(spark, tmp_path)
    states = []
    # Batch time (seconds after noon) -> visits from that minute, plus some early or late ones.
    batches = {
        5: [(1, "a"), (121, "b")],
        30: [(29, "a")],
        125: [(59, "a"), (70, "a"), (124, "a"), (122, "b"), (123, "c")],
    }
    for now, visits in batches.items():
        clock = F.lit(1000 * (NOON + now))
        monkeypatch.setattr(
            "footfall.streaming.state._batch_ms", lambda clock=clock: clock
        )
        sources.add(
            visit_messages=[message_row(s, NOON + s, visitor) for s, visitor in visits]
        )
        job = scope_counts.start_window_counts(
            sources.visits, Scope("live", 120, 60), sources.job_dir
        )
        result = job.result()
        states.append({row.key: row.value for row in read_state_store(sources)})
    assert states[0] == states[1] != states[2]
    counts = dict(collect_rows(result.select("window_end", "unq_count")))
    assert counts == {
        at(NOON + s): n for s, n in [(60, 1), (120, 1), (180, 3), (240, 3)]
    }


def set_batch_time(monkeypatch, epoch_s):
    monkeypatch.setattr(
        "footfall.streaming.state._batch_ms", lambda: F.lit(1000 * epoch_s)
    )


def test_visitor_in_both_feeds_uses_one_state_row_across_hours(spark, tmp_path):
    seconds = range(NOON, NOON + 3 * HOUR, 600)
    lines = [line_row(second, second) for second in seconds]
    messages = [message_row(second, second + 60, DEFAULT_VISITOR) for second in seconds]
    sources = StreamingSources(
        spark, tmp_path, access_log_lines=lines, visit_messages=messages
    )
    assert_matches_batch_result(
        sources.start("two feeds").result(), "two feeds", sources
    )
    assert len(read_state_store(sources)) == 1


def test_page_visitor_uses_one_state_row_across_hours(spark, tmp_path):
    lines = [line_row(second, second) for second in range(NOON, NOON + 3 * HOUR, 2400)]
    sources = StreamingSources(spark, tmp_path, access_log_lines=lines)
    assert_matches_batch_result(
        sources.start("top pages").result(), "top pages", sources
    )
    assert len(read_state_store(sources)) == 1


def test_watermark_evicts_two_feed_state_hourly(spark, tmp_path):
    sources = StreamingSources(spark, tmp_path, access_log_lines=[line_row(1, NOON)])
    for offset in range(2):
        sources.add(visit_messages=[message_row(offset, NOON + 3 * HOUR, "recent")])
        result = sources.start("two feeds", StreamOptions(lateness_s=600)).result()
    assert_matches_batch_result(result, "two feeds", sources)
    assert {row.key.visitor_id for row in read_state_store(sources)} == {"recent"}


def test_live_visitor_is_counted_in_feed_lagging_by_one_batch(
    spark, tmp_path, monkeypatch
):
    sources = StreamingSources(spark, tmp_path)
    states = []
    line = {"access_log_lines": [line_row(1, NOON + 1)]}
    message = {"visit_messages": [message_row(1, NOON + 2, DEFAULT_VISITOR)]}
    for now, rows in {5: message, 10: line, 15: line | message}.items():
        set_batch_time(monkeypatch, NOON + now)
        sources.add(**rows)
        assert_matches_batch_result(
            sources.start("two feeds").result(), "two feeds", sources
        )
        states.append(read_state_store(sources))
    assert states[0] != states[1] == states[2]


def test_backlog_uses_one_state_row_per_visitor_across_servers(spark, tmp_path):
    lines = [
        line_row(
            n, NOON + 40 * n, server=f"web-{n % 7}", status="200" if n % 3 else "503"
        )
        for n in range(60)
    ]
    sources = StreamingSources(spark, tmp_path, access_log_lines=lines)
    assert_matches_batch_result(sources.start("servers").result(), "servers", sources)
    assert len(read_state_store(sources)) == 1


def test_early_live_and_late_lines_count_once_per_server(spark, tmp_path, monkeypatch):
    sources = StreamingSources(spark, tmp_path)
    rng = random.Random(6)
    choices = {
        "user": "abcdef",
        "server": ["web-1", "web-2", ""],
        "status": ["200", "500"],
    }
    # Run batches before, at and after the hour boundaries where the lines' state rows end.
    for now in (-70, -30, -1, 0, 20, HOUR - 1, HOUR, DAY):
        set_batch_time(monkeypatch, NOON + now)
        fields = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(16)
        ]
        seconds = [
            NOON + rng.choice([-400, -65, -5, -5, 5, 5, 130, 500]) for _ in fields
        ]
        sources.add(
            access_log_lines=[
                line_row(n, s, **fields[n]) for n, s in enumerate(seconds)
            ]
        )
        result = sources.start("servers").result()
    assert_matches_batch_result(result, "servers", sources)


def test_live_visitor_is_stored_once_per_server_and_period(
    spark, tmp_path, monkeypatch
):
    sources = StreamingSources(spark, tmp_path)
    states = []
    for now in (NOON + 5, NOON + 30):
        set_batch_time(monkeypatch, now)
        sources.add(
            access_log_lines=[
                line_row(now + n, now, server=f"web-{n}") for n in range(3)
            ]
        )
        sources.start("servers").wait()
        states.append({row.key: row.value for row in read_state_store(sources)})
    assert states[0] == states[1] != {}


def test_null_server_is_counted_separately_and_wildcard_merges_into_site_total(
    spark, tmp_path
):
    visits = [
        (None, "a", "500"),
        (None, "b", "200"),
        ("", "a", "200"),
        ("*", "c", "200"),
    ]
    lines = [
        line_row(n, NOON, server=server, user=user, status=status)
        for n, (server, user, status) in enumerate(visits)
    ]
    result = (
        StreamingSources(spark, tmp_path, access_log_lines=lines)
        .start("servers")
        .result()
    )
    counts = collect_rows(
        result.groupBy("server_name", "visitors", "error_visitors").count()
    )
    assert set(counts) == {(None, 2, 1, 5), ("", 1, 0, 5), ("*", 3, 1, 5)}


@pytest.mark.parametrize("job", ["two feeds", "top pages", "servers"])
def test_edge_case_rows_count_once_and_null_timestamps_are_ignored(
    spark, tmp_path, job
):
    # The malformed lines are synthetic.
    lines = [
        line_row(1, NOON),
        line_row(2, -1, status="503"),
        line_row(3, NOON, text=""),
        line_row(4, NOON, client="::1", agent="", request=""),
        line_row(5, NOON, request="GET ?q HTTP/1.1"),
        (6, "web-1", at(NOON), None),
    ]
    visits = [(NOON, ""), (NOON, None), (NOON + 1800, DEFAULT_VISITOR)]
    messages = [message_row(offset, *visit) for offset, visit in enumerate(visits)]
    sources = StreamingSources(
        spark, tmp_path, access_log_lines=lines * 2, visit_messages=messages * 2
    )
    result = sources.start(job).result()
    assert_matches_batch_result(result, job, sources)
    sources.add(
        access_log_lines=[*lines, (99, "web-1", None, log_line(user="untimed"))],
        visit_messages=[*messages, message_row(99, None, "untimed")],
    )
    assert_df_equal(sources.start(job).result(), result)


def test_rejects_checkpoint_with_different_span_length(spark, tmp_path):
    sources = StreamingSources(
        spark, tmp_path, visit_messages=[message_row(1, NOON, "a")]
    )
    sources.start("exact scope").wait()
    sources.add(visit_messages=[message_row(2, NOON, "a")])
    with pytest.raises(StreamingQueryException, match="KEY_SCHEMA_NOT_COMPATIBLE"):
        scope_counts.start_window_counts(
            sources.visits, LAST_30_MINUTES, sources.job_dir, long_spans=True
        ).wait()


@pytest.mark.parametrize("job, state_rows", [("replays", 50), ("sessions", 1)])
def test_state_store_contains_no_log_text(spark, tmp_path, job, state_rows):
    lines = [line_row(n, NOON + n, agent="Telltale") for n in range(50)]
    messages = [message_row(n, NOON + n, f"Telltale {n}") for n in range(50)]
    sources = StreamingSources(
        spark, tmp_path, access_log_lines=lines, visit_messages=messages
    )
    assert sources.start(job).result().count() == 50
    state = read_state_store(sources)
    assert len(state) == state_rows and "Telltale" not in str(state)


def test_identical_messages_without_offsets_are_not_deduplicated(spark, tmp_path):
    sources = StreamingSources(
        spark, tmp_path, visit_messages=[message_row(None, NOON, "a")] * 2
    )
    assert collect_rows(sources.start("sessions").result()) == [
        ("a", at(NOON), at(NOON), 2)
    ]


def test_week_long_window_supports_one_second_slide(spark, tmp_path):
    messages = [message_row(1, NOON, "a"), message_row(2, NOON + DAY, "a")]
    sources = StreamingSources(spark, tmp_path, visit_messages=messages)
    job = scope_counts.start_window_counts(
        sources.visits, Scope("week", 7 * DAY, 1), sources.job_dir
    )
    assert collect_rows(job.result().groupBy("unq_count").count()) == [(1, 8 * DAY)]


def test_multi_file_backlog_is_split_into_batches(spark, tmp_path):
    with configured(spark, BYTES_PER_BATCH, 1):
        sources = StreamingSources(
            spark, tmp_path, **slice_input_third(generate_edge_case_tables(), 0)
        )
    sources.add(**slice_input_third(generate_edge_case_tables(), 1))
    job = sources.start("exact scope")
    assert_matches_batch_result(job.result(), "exact scope", sources)
    assert job.queries[0].lastProgress.batchId == 1


@pytest.mark.parametrize(
    "job", ["top pages", "estimated scope", "today", "floods", "replays"]
)
def test_only_affected_day_partitions_are_republished(spark, tmp_path, job):
    sources = StreamingSources(spark, tmp_path)
    midnight = NOON + DAY // 2
    for midpoint in (midnight, NOON + 9 * DAY):
        seconds = range(midpoint - 30, midpoint + 30)
        sources.add(
            access_log_lines=[line_row(second, second) for second in seconds],
            visit_messages=[
                message_row(second, second, str(second % 7)) for second in seconds
            ],
        )
        running_job = sources.start(job)
        running_job.wait(on_change=running_job.publisher(f"{tmp_path}/published"))
    schema = running_job.read().withColumn("day", F.current_date()).schema
    assert_matches_batch_result(
        DailyTable(spark, tmp_path / "published", schema).read(), job, sources
    )
    latest_day = at(NOON + 9 * DAY).date()
    assert (
        min(f.name for f in (tmp_path / "published/version=1").glob("day=*"))
        == f"day={latest_day}"
    )
    assert all(
        f"day={latest_day}" in file
        for file in running_job.read([latest_day]).inputFiles()
    )


def test_publishing_multi_day_session_reads_only_recent_partitions(
    spark, tmp_path, monkeypatch
):
    sources = StreamingSources(spark, tmp_path)
    path = f"{tmp_path}/published"
    midnight = NOON + 7 * DAY // 2
    probe_visits = [(second, "probe") for second in range(NOON, midnight, 1800)]
    first_batch = [
        *probe_visits,
        (NOON, "guest"),
        (midnight - DAY - 1, "guest"),
        (midnight - 60, "owl"),
    ]
    second_batch = [
        (midnight, "probe"),
        (midnight + 900, "owl"),
        (midnight + 9000, "owl"),
    ]
    days_read = []
    original_read = IncrementalTable.read
    monkeypatch.setattr(
        IncrementalTable,
        "read",
        lambda *args: days_read.append(args[1]) or original_read(*args),
    )
    for batch_index, visits in enumerate([first_batch, second_batch]):
        indexed_visits = enumerate(visits, start=1000 * batch_index)
        sources.add(
            visit_messages=[
                message_row(offset, *visit) for offset, visit in indexed_visits
            ]
        )
        running_job = sources.start("sessions")
        running_job.wait(on_change=running_job.publisher(path))
        assert_matches_batch_result(
            SessionTable(spark, path, 1800).read(), "sessions", sources
        )
    assert set(days_read[-1]) == {at(midnight - 1).date(), at(midnight).date()}


def test_new_visitor_is_retracted_when_archive_record_arrives(spark, tmp_path):
    known_id = "10.0.0.1-Agent/1.0"
    sources = StreamingSources(
        spark,
        tmp_path,
        visit_messages=[message_row(1, 5, known_id), message_row(2, 6, "")],
    )
    assert sorted(collect_rows(sources.start("newcomers").result())) == [
        ("", at(6)),
        (known_id, at(5)),
    ]
    sources.add(
        access_records=[record_row(1, None)], visit_messages=[message_row(3, 2, "")]
    )
    assert collect_rows(sources.start("newcomers").result()) == [("", at(2))]


def test_late_visit_moves_new_visitor_to_earlier_day(spark, tmp_path):
    sources = StreamingSources(
        spark, tmp_path, visit_messages=[message_row(1, NOON, "a")]
    )
    sources.start("newcomers").wait()
    sources.add(visit_messages=[message_row(2, NOON - 3 * DAY, "a")])
    job = sources.start("newcomers")
    job.wait()
    assert collect_rows(job.read([at(NOON).date()])) == []
    assert collect_rows(job.read([at(NOON - 3 * DAY).date()])) == [
        ("a", at(NOON - 3 * DAY))
    ]


def test_lines_outside_time_tolerance_are_quarantined_with_reason(spark, tmp_path):
    noon = "05/03/2024:12:00:00 +0000"
    delays = [600, 600.001, -600, -600.001]
    lines = [
        line_row(n, NOON + delay, time=noon, user=str(n))
        for n, delay in enumerate(delays)
    ]
    lines.append(line_row(4, NOON + 601, time=noon, agent="Agent/1.0 [en]"))
    sources = StreamingSources(spark, tmp_path, access_log_lines=lines)
    assert {
        count for _, count in collect_rows(sources.start("logged time").result())
    } == {2}
    stored_df = spark.read.parquet(f"{sources.job_dir}/quarantine/output")
    quarantine_df = stored_df.drop("ts", "batches", "day")
    reasons = {1: "too_late", 3: "clock_ahead", 4: "too_late"}
    assert sorted(collect_rows(quarantine_df)) == [
        (*lines[n], reason) for n, reason in reasons.items()
    ]


def test_graceful_stop_drains_pending_input(spark, tmp_path):
    sources = StreamingSources(spark, tmp_path, access_log_lines=[line_row(1, NOON)])
    job = sources.start("producer", StreamOptions(interval_s=2))
    job.catch_up()
    sources.add(access_log_lines=[line_row(2, NOON)])
    stop_requested = threading.Event()
    stop_requested.set()
    job.wait(stop_requested)
    assert job.read().count() == 2
    assert spark.streams.active == []


def test_wait_calls_on_change_after_each_batch(spark, tmp_path):
    sources = StreamingSources(spark, tmp_path, access_log_lines=[line_row(0, NOON)])
    row_counts, stop_requested = [], threading.Event()

    def on_change():
        row_counts.append(job.read().count())
        if len(row_counts) < 3:
            sources.add(access_log_lines=[line_row(len(row_counts), NOON)])
        else:
            stop_requested.set()

    job = sources.start("producer", StreamOptions(interval_s=0.2))
    job.wait(stop_requested, on_change)
    assert row_counts == [1, 2, 3]


def test_running_job_emits_rate_alert_for_request_burst(spark, tmp_path):
    sources = StreamingSources(spark, tmp_path)
    job = sources.start("floods", StreamOptions(interval_s=0.5))
    try:
        sources.add(access_log_lines=[line_row(n, NOON) for n in range(20)])
    finally:
        job.stop()
    assert collect_rows(job.read()) == [("10.0.0.1", at(NOON), 20, 1)]


def test_query_failure_stops_all_job_queries(spark, tmp_path):
    sources = StreamingSources(spark, tmp_path, access_log_lines=[line_row(1, NOON)])
    options = StreamOptions(interval_s=0.5)
    failing_df = sources.lines.filter(
        F.assert_true(F.col("line_id") < 0, "made to fail").isNull()
    )
    job = sources.start("producer", options).along_with(
        lambda: start_append_job(
            with_day(failing_df, "received_at"), f"{tmp_path}/other", options
        )
    )
    with pytest.raises(StreamingQueryException, match="made to fail"):
        job.wait()
    assert spark.streams.active == []


def test_starting_job_leaves_spark_conf_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    StreamingSources(spark, tmp_path).start("silences").wait()
    assert spark.conf.getAll == original_conf
