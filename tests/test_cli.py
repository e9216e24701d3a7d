import time

import pytest

from footfall.catalog import QUERIES, STREAMS
from footfall.cli import main
from footfall.scopes import DAY, HOUR
from footfall.sinks.counts import build_initial_counts
from footfall.sinks.history import CountHistory
from footfall.sinks.jdbc import PlainCountsTable, create_in_memory_database
from footfall.sources.tables import ACCESS_LOG_LINES, ACCESS_RECORDS, VISIT_MESSAGES
from footfall.sources.topics import lines_to_messages
from tests.support import (
    NOON,
    add_parquet_file,
    assert_df_equal,
    at,
    make_df,
    line_row,
    message_row,
    record_row,
    collect_rows,
    write_tables,
)

LINES = [
    line_row(1, NOON - 70, user="a"),
    line_row(2, NOON - 1, user="b"),
    line_row(3, NOON),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that substitutes the ``{tmp}``, ``{lines}`` and ``{records}`` paths."""
    records = [record_row(1, NOON)]
    data_dir = write_tables(
        tmp_path / "data", access_log_lines=LINES, access_records=records
    )
    (tmp_path / "logs" / "web-1").mkdir(parents=True)
    (tmp_path / "logs" / "web-1" / "access.log").write_text(
        "\n".join(line[3] for line in LINES)
    )
    paths = {
        "lines": ACCESS_LOG_LINES.path(data_dir),
        "records": ACCESS_RECORDS.path(data_dir),
    }
    return lambda command: main(command.format(tmp=tmp_path, **paths).split(), spark)


def read_written_counts(spark, tmp_path):
    counts_df = spark.read.parquet(str(tmp_path / "out")).select("unq_count")
    return sorted(count for (count,) in collect_rows(counts_df))


def test_producer_and_analyzer_as_separate_commands(spark, tmp_path, run):
    topic_args = "--topic-dir {tmp}/topic --topic clicks"
    assert run("produce --lines {lines} --job-dir {tmp}/producer " + topic_args) == 0
    assert (
        run(
            "analyze --table-dir {tmp}/table --history --job-dir {tmp}/analyzer "
            + topic_args
        )
        == 0
    )
    assert run("show --table-dir {tmp}/table --output {tmp}/out") == 0
    assert read_written_counts(spark, tmp_path) == [1, 1, 2, 2, 2, 2]
    assert CountHistory(spark, tmp_path / "analyzer" / "history").read().count() == 90


def test_monitor_writes_counts_to_jdbc_table(spark, tmp_path, run):
    table_args = (
        f"--jdbc-url {create_in_memory_database(spark).url} --jdbc-table site.counts"
    )
    assert (
        run(
            "monitor --lines {lines} --topic-dir {tmp}/topic --job-dir {tmp}/job "
            + table_args
        )
        == 0
    )
    assert run("show --output {tmp}/out " + table_args) == 0
    assert read_written_counts(spark, tmp_path) == [1, 1, 2, 2, 2, 2]


@pytest.mark.parametrize("source", ["--lines {lines}", "--log-files {tmp}/logs"])
def test_report_writes_counts_as_of_timestamp(spark, tmp_path, run, source):
    assert (
        run("report --as-of 2024-03-05T14:00+02:00 --output {tmp}/out " + source) == 0
    )
    assert read_written_counts(spark, tmp_path) == [1, 1, 2, 2, 2, 2]


@pytest.mark.parametrize(
    "command, shown",
    [
        ("backfill --log-files {tmp}/logs", "unq_count"),
        ("archive --lines {lines}", "|2024-03-05|stored |3 "),
        ("correct --lines {lines} --timed-by logged --load monday", "|NULL     |3 "),
        ("register --records {records} --load monday", "inserted"),
        ("sketch --records {records}", "|month|2024-03-01 "),
    ],
)
def test_store_commands_print_results(run, capsys, command, shown):
    assert run(command + " --store {tmp}/store") == 0
    assert shown in capsys.readouterr().out


def test_query_does_not_overwrite_existing_output(spark, tmp_path, run, caplog):
    command = "query visitor_ids --data-dir {tmp}/data --output {tmp}/out"
    assert (run(command), run(command)) == (0, 1)
    assert "query failed" in caplog.text
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


@pytest.mark.parametrize("name", STREAMS)
def test_published_stream_output_matches_query_result(spark, tmp_path, run, name):
    dir_args = "--data-dir {tmp}/data --job-dir {tmp}/job --publish {tmp}/result"
    assert run(f"stream {name} {dir_args}") == 0
    expected_df = QUERIES[name](spark, f"{tmp_path}/data", folder=f"{tmp_path}/job")
    published_df = spark.read.schema(expected_df.schema).parquet(
        f"{tmp_path}/result/version=0"
    )
    assert_df_equal(published_df.drop("day"), expected_df)


def test_monitor_counts_topic_lines_by_event_time_into_plain_table(
    spark, tmp_path, run
):
    delayed_lines = [(*line[:2], at(NOON + 900), line[3]) for line in LINES]
    messages_df = lines_to_messages(
        make_df(spark, delayed_lines, ACCESS_LOG_LINES.schema)
    )
    messages_df.write.parquet(f"{tmp_path}/raw")
    database = create_in_memory_database(spark)
    PlainCountsTable(spark, database, tmp_path / "unused").create(
        build_initial_counts(spark)
    )
    table_args = f" --jdbc-url {database.url} --plain-table"
    source_args = "--line-topic-dir {tmp}/raw --timed-by logged --topic-dir {tmp}/topic"
    assert run("monitor --job-dir {tmp}/job " + source_args + table_args) == 0
    assert run("show --output {tmp}/out" + table_args) == 0
    assert read_written_counts(spark, tmp_path) == [1, 1, 2, 2, 2, 2]


def test_far_future_timestamp_does_not_reset_live_counts(tmp_path, run, monkeypatch):
    def send_while_running(job):
        try:
            now = time.time()
            for visits in (
                [(now + 365 * DAY, "fast clock")],
                [(now - 2 * HOUR, "later")],
            ):
                messages = [message_row(0, *visit) for visit in visits]
                add_parquet_file(tmp_path / "topic", messages, VISIT_MESSAGES.schema)
                job.catch_up()
        finally:
            job.stop()
        rows_by_scope = {
            name: (count, end) for _, name, count, end, _ in collect_rows(job.read())
        }
        assert rows_by_scope["last 1 day"][0] == 1
        assert at(now - 1) <= rows_by_scope["last 5 seconds"][1] <= at(time.time())

    monkeypatch.setattr("footfall.cli._run", send_while_running)
    dir_args = "--topic-dir {tmp}/topic --table-dir {tmp}/table --job-dir {tmp}/job"
    assert run("analyze --interval 1 " + dir_args) == 0


def test_help_describes_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    help_text = capsys.readouterr().out
    for name, query in QUERIES.items():
        assert query.__doc__
        assert f"{name}\n    {query.__doc__}" in help_text
