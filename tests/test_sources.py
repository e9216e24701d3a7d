import gzip

import pytest
from pyspark.sql import functions as F

from footfall.operators.visits import visits_to_messages, visits_from_messages
from footfall.sinks.daily import with_day
from footfall.sources.log_files import read_log_files, stream_log_files, write_log_files
from footfall.sources.topics import KafkaTopic, from_kafka, to_kafka
from footfall.streaming.runner import UNTIL_CAUGHT_UP, start_append_job
from tests.support import at, make_df, collect_rows, make_visits_df

# Synthetic lines that a naive reader would trim, unquote, split or drop.
EDGE_CASE_LINES = [
    "",
    " ",
    'a "b" \\ c\td',
    "é🌿 x",
    "lone\rreturn",
    "x" * 100_000,
    "twice",
    "twice",
]
SERVER_NAME_BY_DIR = {
    "web-1": "web-1",
    "web 2+%41": "web 2+%41",
    "server_name=web%3A3": "web:3",
}


def write_logs(root):
    for server_dir in SERVER_NAME_BY_DIR:
        (root / server_dir).mkdir(parents=True)
        (root / server_dir / "access.log").write_bytes(
            "\n".join(EDGE_CASE_LINES).encode()
        )
        (root / server_dir / "access.log.1.gz").write_bytes(
            gzip.compress(b"old\r\n\r\n")
        )
        (root / server_dir / "access.log.2").touch()
    lines = [*EDGE_CASE_LINES, "old", ""]
    return sorted(
        (server, line) for server in SERVER_NAME_BY_DIR.values() for line in lines
    )


def test_read_log_files_preserves_every_line(spark, tmp_path):
    expected = write_logs(tmp_path)
    assert (
        sorted(collect_rows(read_log_files(spark, str(tmp_path)).drop("received_at")))
        == expected
    )


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_log_file_round_trip_preserves_non_null_lines(spark, tmp_path, compression):
    lines = ["\ufefffirst", "\ufeff", *EDGE_CASE_LINES]
    rows = [(server, line) for server in ("", "web:1/%") for line in lines]
    lines_df = make_df(
        spark, [*rows, ("", None)], "server_name STRING, log_line STRING"
    )
    write_log_files(lines_df, str(tmp_path), compression)
    assert sorted(
        collect_rows(read_log_files(spark, str(tmp_path)).drop("received_at"))
    ) == sorted(rows)


def test_log_files_are_streamed_exactly_once(spark, tmp_path):
    def run_until_caught_up():
        lines_df = stream_log_files(spark, str(tmp_path / "logs"), files_per_batch=5)
        job = start_append_job(
            with_day(lines_df, "received_at"), f"{tmp_path}/job", UNTIL_CAUGHT_UP
        )
        return sorted(collect_rows(job.result().drop("received_at")))

    expected = write_logs(tmp_path / "logs")
    assert run_until_caught_up() == expected
    (tmp_path / "logs" / "web-1" / "access.log.3").write_text("new\n")
    assert run_until_caught_up() == sorted([*expected, ("web-1", "new")])


def test_visits_round_trip_through_kafka_schema(spark):
    visitors = ["", " a ", "é🌿"]
    sent_df = to_kafka(
        visits_to_messages(make_visits_df(spark, [(1, v) for v in visitors]), "clicks")
    )
    assert dict(sent_df.dtypes) == {
        "topic": "string",
        "key": "binary",
        "value": "binary",
        "headers": "array<struct<key:string,value:binary>>",
    }
    no_headers_df = sent_df.withColumn("headers", F.lit(None))
    received_df = sent_df.union(no_headers_df).selectExpr(
        "*",
        "0L offset",
        "0 partition",
        "timestamp_seconds(2) timestamp",
        "0 timestampType",
    )
    visits_df = visits_from_messages(from_kafka(received_df), topic="clicks")
    assert collect_rows(visits_df) == [
        (at(second), visitor) for second in (1, 2) for visitor in visitors
    ]


def test_kafka_options():
    topic = KafkaTopic(
        "broker.example:9092", "clicks", {"kafka.security.protocol": "SSL"}
    )
    common = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topic.sink_options().items() >= common.items()
    assert topic.source_options().items() >= {**common, "subscribe": "clicks"}.items()
    assert topic.source_options()["includeHeaders"] == "true"
    assert topic.source_options()["startingOffsets"] == "earliest"
    assert topic.source_options(since_ms=5)["startingTimestamp"] == "5"
    assert "startingOffsets" not in topic.source_options(since_ms=5)
