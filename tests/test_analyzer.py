"""Tests for the analyzer with late data, idle periods, restarts, failures and real-time clocks."""

import time
from functools import partial

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from footfall.scopes import (
    ESTIMATED_SCOPES,
    EXACT_SCOPES,
    LAST_5_SECONDS,
    SCOPES,
    Scope,
)
from footfall.settings import BYTES_PER_BATCH
from footfall.sinks.counts import ParquetCountsTable, build_initial_counts
from footfall.sinks.history import CountHistory, UpsertedHistory
from footfall.sinks.jdbc import JdbcCountsTable, create_in_memory_database
from footfall.sources.tables import ACCESS_LOG_LINES, VISIT_MESSAGES
from footfall.sources.topics import FolderTopic
from footfall.streaming import services
from footfall.streaming.analyzer import Clock, start_analyzer, subscribe_to_visits
from footfall.streaming.producer import start_producer
from footfall.streaming.runner import UNTIL_CAUGHT_UP, StreamOptions
from footfall.streaming.tally import RunningTotals, to_running_total_rows
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOON,
    add_parquet_file,
    assert_estimates_close,
    assert_df_equal,
    configured,
    at,
    line_row,
    message_row,
    collect_rows,
    run_sql,
    write_tables,
)


class AnalyzerHarness:
    """Connects a topic to a counts table through an analyzer that tests can start and stop."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.job_dir = f"{folder}/job"
        self.topic = FolderTopic(f"{folder}/topic")
        self.table = ParquetCountsTable(spark, f"{folder}/table")
        self.table.create(build_initial_counts(spark))
        self.history = CountHistory(spark, f"{self.job_dir}/history")

    def send(self, *visits):
        messages = [message_row(0, *visit) for visit in visits]
        add_parquet_file(self.topic.path, messages, VISIT_MESSAGES.schema)

    def start(self, options=UNTIL_CAUGHT_UP, from_newest=False, **settings):
        visits = subscribe_to_visits(self.spark, self.topic, self.job_dir, from_newest)
        return start_analyzer(
            visits, self.job_dir, options, table=self.table, **settings
        )

    def counts(self):
        return [row[2] for row in sorted(collect_rows(self.table.read()))]

    def counts_after(self, *visits, **settings):
        self.send(*visits)
        self.start(**settings).wait()
        return self.counts()

    def remembered_visitors(self):
        state_df = self.spark.read.format("statestore").load(
            f"{self.job_dir}/checkpoint"
        )
        return {
            visitor for (visitor,) in collect_rows(state_df.select("key.visitor_id"))
        }


@pytest.fixture
def site(spark, tmp_path):
    return AnalyzerHarness(spark, tmp_path)


def assert_scope_counts_match(actual, expected):
    """The estimated scopes are close to the truth, and the others are equal to it."""
    actual = actual.toArrow()
    is_estimated = pc.field("scope_name").isin(
        [scope.name for scope in ESTIMATED_SCOPES]
    )
    assert_estimates_close(actual.filter(is_estimated), expected.filter(is_estimated))
    assert_df_equal(actual.filter(~is_estimated), expected.filter(~is_estimated))


def test_counts_table_from_messages(spark, data_dir):
    counts_df = services.monitor_unique_visitors(spark, data_dir).drop(
        "last_update_date"
    )
    assert_scope_counts_match(
        counts_df, run_sql(services.EXACT_COUNTS_FROM_MESSAGES_SQL, data_dir)
    )


def test_jdbc_counts_table_from_messages(spark, awkward_dir):
    counts_df = services.monitor_into_database(spark, awkward_dir).drop(
        "last_update_date"
    )
    assert_df_equal(
        counts_df, run_sql(services.EXACT_COUNTS_FROM_MESSAGES_SQL, awkward_dir)
    )


def test_counts_table_from_log_lines(spark, data_dir):
    counts_df = services.logs_to_visits_count(spark, data_dir).drop("last_update_date")
    assert_scope_counts_match(
        counts_df, run_sql(services.EXACT_COUNTS_FROM_LINES_SQL, data_dir)
    )


def test_history_matches_reference_sql(spark, data_dir):
    history_df = services.count_history_sink(spark, data_dir)
    assert_scope_counts_match(history_df, run_sql(services.EXACT_HISTORY_SQL, data_dir))


def test_results_are_independent_of_order_batching_and_restarts(
    spark, site, awkward_dir
):
    messages = generate_edge_case_tables()["visit_messages"]
    by_time = sorted(messages, key=lambda message: message[5])
    site.topic = FolderTopic(site.topic.path, files_per_batch=1)
    site.table = services.create_seeded_counts_table(spark, awkward_dir, site.job_dir)
    runs = (
        [[], by_time[150:250]],
        [by_time[100:300:2], messages[:200]],
        [messages[200:]],
    )
    for batches in runs:
        for rows in batches:
            add_parquet_file(site.topic.path, rows, VISIT_MESSAGES.schema)
        site.start(keep_history=True).wait()

    assert_df_equal(
        site.history.read(), run_sql(services.EXACT_HISTORY_SQL, awkward_dir)
    )
    expected_counts = run_sql(services.EXACT_COUNTS_FROM_MESSAGES_SQL, awkward_dir)
    assert_df_equal(site.table.read().drop("last_update_date"), expected_counts)
    on_time_df = site.history.entries().filter("NOT is_late")
    windows_df = site.history.read().drop("unq_count")
    assert_df_equal(on_time_df.select(windows_df.columns), windows_df)


def test_counts_advance_with_event_time_and_include_late_visits(site):
    initial_visits = [(NOON - 3, "a"), (NOON - 2, "b"), (NOON - 1, "a")]
    assert site.counts_after(*initial_visits) == [2, 0, 0, 0, 0, 0]
    assert site.counts_after((NOON, "c")) == [2, 2, 2, 2, 2, 2]
    late_visits = [
        (NOON - 4, "a"),
        (NOON - 1800, "d"),
        (NOON - 1801, "e"),
        (NOON - 86400, "f"),
    ]
    assert site.counts_after(*late_visits, (NOON - 86401, "too old")) == [
        2,
        2,
        2,
        3,
        4,
        5,
    ]
    assert site.counts_after((NOON + 600, "g")) == [0, 0, 0, 3, 5, 5]


def test_evicts_expired_visitor_state_when_history_is_disabled(site):
    for visit in [(NOON, "a"), (NOON + 4 * 3600, "b"), (NOON + 4 * 3600 + 1, "c")]:
        counts = site.counts_after(visit)
    assert counts == [1, 0, 0, 0, 0, 1]
    assert site.remembered_visitors() == {"b", "c"}


def test_history_accepts_visits_within_allowed_lateness_and_evicts_older_state(site):
    options = StreamOptions(lateness_s=600)
    settings = {"options": options, "keep_history": True, "scopes": [LAST_5_SECONDS]}
    for visits in (
        [(0, "a"), (20_000, "b")],
        [(20_001, "b")],
        [(0, "a"), (19_401, "late")],
    ):
        site.counts_after(*visits, **settings)
    counts = {end: count for _, end, count in collect_rows(site.history.read())}
    assert (counts[at(1)], counts[at(19_402)]) == (1, 1)
    assert site.remembered_visitors() == {"b", "late"}


@pytest.mark.parametrize(
    "sink, method", [(ParquetCountsTable, "apply"), (CountHistory, "append")]
)
def test_batch_replay_after_post_write_failure_is_idempotent(
    site, monkeypatch, sink, method
):
    settings = {"keep_history": True, "scopes": [LAST_5_SECONDS]}
    site.counts_after((100, "a"), (101, "a"), (101, "b"), **settings)
    original_write = getattr(sink, method)

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("made to fail")

    expect_failure = pytest.raises(StreamingQueryException, match="made to fail")
    with monkeypatch.context() as patch, expect_failure:
        patch.setattr(sink, method, write_then_fail)
        site.counts_after((103, "a"), **settings)
    site.counts_after((103, "a"), (110, "c"), **settings)
    entries = sorted(
        collect_rows(site.history.entries().select("window_end", "unq_count"))
    )
    expected_counts = [1, 2, 2, 2, 2, 2, 1, 1, 0, 0]
    assert entries == [
        (at(end), count) for end, count in enumerate(expected_counts, start=101)
    ]


def test_upsert_history_stores_each_window_once(spark, site, awkward_dir, monkeypatch):
    by_offset = sorted(
        generate_edge_case_tables()["visit_messages"], key=lambda message: message[0]
    )
    settings = {
        "keep_history": True,
        "history_type": partial(UpsertedHistory, retention_s=0),
    }
    original_append = UpsertedHistory.append

    def write_then_fail(*args):
        original_append(*args)
        raise OSError("made to fail")

    add_parquet_file(
        site.topic.path, by_offset[: len(by_offset) // 2], VISIT_MESSAGES.schema
    )
    site.start(**settings).wait()
    add_parquet_file(
        site.topic.path, by_offset[len(by_offset) // 2 :], VISIT_MESSAGES.schema
    )
    expect_failure = pytest.raises(StreamingQueryException, match="made to fail")
    with monkeypatch.context() as patch, expect_failure:
        patch.setattr(UpsertedHistory, "append", write_then_fail)
        site.start(**settings).wait()
    site.start(**settings).wait()

    stored_df = spark.read.parquet(f"{site.job_dir}/history").drop(
        "sketch", "version", "day"
    )
    assert_df_equal(stored_df, run_sql(services.EXACT_HISTORY_SQL, awkward_dir))


def test_backlog_sketches_are_merged_with_two_stage_aggregation(
    spark, tmp_path, capsys
):
    columns = (
        "1L first",
        "2L last",
        "'day' scope_name",
        "1 slide_s",
        "id visitor_hash",
        "now() ts",
    )
    changes_df = to_running_total_rows(spark.range(9).selectExpr(*columns))
    salted_df, unsalted_df = (
        RunningTotals(spark, tmp_path).added_to(changes_df, -1, salted)
        for salted in (True, False)
    )
    assert_df_equal(
        salted_df.drop("earliest", "latest"), unsalted_df.drop("earliest", "latest")
    )
    RunningTotals(spark, tmp_path).added_to(changes_df, -1, in_lanes=True).explain()
    outer_exchange, inner_exchange = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert "lane" in inner_exchange and "lane" not in outer_exchange


def test_all_scopes_track_wall_clock_when_analyzer_starts_before_data_arrives(site):
    job = site.start(StreamOptions(interval_s=1))
    try:
        job.catch_up()
        now = int(time.time())
        visits = [
            (now - age, f"visitor {age}")
            for age in (1, 20, 150, 1000, 3000, 8000, 99_000)
        ]
        site.send(*visits)
        job.catch_up()
    finally:
        job.stop()
    for scope, (_, _, count, end, _) in zip(
        SCOPES, sorted(collect_rows(job.read())), strict=True
    ):
        assert scope.last_end(now) <= end.timestamp() <= time.time()
        assert count == sum(
            0 < end.timestamp() - ts <= scope.length_s for ts, _ in visits
        )


@pytest.mark.parametrize(
    "scopes", [EXACT_SCOPES, ESTIMATED_SCOPES], ids=["exact", "estimated"]
)
def test_writes_subset_of_scopes_to_jdbc_table(spark, site, scopes):
    site.table = JdbcCountsTable(spark, create_in_memory_database(spark))
    site.table.create(build_initial_counts(spark, scopes))
    assert site.counts_after((NOON - 1, ""), (NOON, "a"), scopes=scopes) == [1] * len(
        scopes
    )


def test_from_newest_skips_backlog_only_on_first_start(site):
    assert site.counts_after((NOON - 2, "backlog"), from_newest=True) == [0] * 6
    assert (
        site.counts_after((NOON - 1, "missed"), (NOON, "a"), from_newest=True)
        == [1] * 6
    )


@pytest.mark.parametrize("clock, visitors", [(Clock.WALL, 2), (Clock.ARRIVAL, 3)])
def test_real_time_counts_rise_then_return_to_zero(site, clock, visitors):
    site.send()
    options = StreamOptions(interval_s=1, lateness_s=60)
    job = site.start(
        options, keep_history=True, scopes=[LAST_5_SECONDS], clock=clock, lag_s=1
    )
    try:
        job.catch_up()
        now = time.time()
        site.send(
            (now - 30, "old"), (now + 3600, "fast clock"), (now + 10**8, "wrong year")
        )
        job.catch_up()
        time.sleep(7)
    finally:
        job.stop()
    series = [count for *_, count in sorted(collect_rows(site.history.read()))]
    assert [count for count in series if count][-5:] == [visitors] * 5
    assert series[-1] == site.counts()[0] == 0


def test_live_table_is_written_asynchronously_and_write_errors_fail_the_job(
    site, monkeypatch
):
    def fail(*_):
        raise OSError("made to fail")

    site.send((NOON, "a"))
    job = site.start(
        StreamOptions(1), scopes=[Scope("last 1 hour", 3600, 1)], clock=Clock.ARRIVAL
    )
    job.catch_up()
    counts = [row[2] for row in sorted(collect_rows(job.read()))]
    monkeypatch.setattr(ParquetCountsTable, "apply", fail)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        job.wait()
    assert counts == [0, 0, 0, 0, 1, 0]


def test_drain_reads_past_empty_files_and_terminates_despite_clock_ticks(spark, site):
    for visits in ([(NOON, "a")], [], [], [(NOON, "b")], [(NOON, "c")]):
        site.send(*visits)
        time.sleep(0.02)
    scopes = [Scope("last 1 hour", 3600, 1)]
    with configured(spark, BYTES_PER_BATCH, 1):
        job = site.start(StreamOptions(0.2), scopes=scopes, clock=Clock.ARRIVAL)
    try:
        job.drain()
        assert site.counts() == [0, 0, 0, 0, 3, 0]
    finally:
        job.stop()


def test_producer_and_analyzer_restart_independently(spark, site, tmp_path):
    def append_and_stream_lines(*rows):
        data_dir = write_tables(tmp_path / "data", access_log_lines=rows)
        return ACCESS_LOG_LINES.stream(spark, data_dir)

    lines_df = append_and_stream_lines(
        line_row(1, NOON - 2, user="a"), line_row(2, NOON - 2, text="malformed")
    )
    services.start_producer_and_analyzer(
        lines_df, site.topic, site.job_dir, table=site.table
    ).wait()
    lines_df = append_and_stream_lines(
        line_row(3, NOON - 1, user="a"), line_row(4, NOON - 1), line_row(5, NOON)
    )
    assert (
        start_producer(lines_df, site.topic, f"{site.job_dir}/producer")
        .result()
        .count()
        == 4
    )
    assert site.counts() == [0] * 6
    site.job_dir += "/analyzer"
    site.start().wait()
    assert site.counts() == [2] * 6


def test_rejects_invalid_settings(site):
    site.send()
    with pytest.raises(ValueError, match="multiple of its slide"):
        site.start(scopes=[Scope("uneven", 5, 2)])
    site.table = None
    with pytest.raises(ValueError, match="result table or a history"):
        site.start()
