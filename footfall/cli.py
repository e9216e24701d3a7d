"""Count a site's unique visitors from its access logs."""

import argparse
import logging
import os
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.catalog import QUERIES, STREAMS, start_stream
from footfall.operators.visits import arrival_visits, logged_visits, visits_from_records
from footfall.plans.counts import compute_counts_as_of
from footfall.session import build_session, new_work_dir, release_work_dirs
from footfall.settings import BYTES_PER_BATCH, RETENTION_S
from footfall.sinks.counts import CountsTable, ParquetCountsTable, build_initial_counts
from footfall.sinks.history import CountHistory, UpsertedHistory
from footfall.sinks.jdbc import Database, JdbcCountsTable, PlainCountsTable
from footfall.sources.log_files import read_log_files, stream_log_files
from footfall.sources.tables import (
    ACCESS_LOG_LINES,
    ACCESS_RECORDS,
    VISITS_COUNT,
    stream_parquet,
)
from footfall.sources.topics import (
    LINE_TOPIC,
    VISIT_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
    subscribe_to_lines,
)
from footfall.stores.archive import LogArchive
from footfall.stores.backfill import BackfilledHistory
from footfall.stores.corrections import CorrectableCounts
from footfall.stores.expiry import ExpiringArchive
from footfall.stores.registry import VisitorRegistry
from footfall.stores.sketches import HourlySketches
from footfall.streaming.analyzer import Clock, start_analyzer, subscribe_to_visits
from footfall.streaming.producer import start_producer
from footfall.streaming.runner import RunningJob, StreamOptions
from footfall.streaming.services import start_producer_and_analyzer

log = logging.getLogger(__name__)

PASSWORD_VARIABLE = "FOOTFALL_JDBC_PASSWORD"
MAX_DISPLAY_ROWS = 50

Parser = argparse.ArgumentParser
Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, and return the exit status.

    Without a session of the caller's, the intermediate tables are removed after a success.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        session = spark or build_session()
        for setting in (BYTES_PER_BATCH, RETENTION_S):
            if (value := getattr(args, setting.name)) is not None:
                session.conf.set(setting.name, value)
        result = args.command(session, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
        if spark is None:
            release_work_dirs(session)
    except Exception:
        log.exception("%s failed", args.command.__name__)
        return 1
    return 0


def produce(spark: SparkSession, args: Arguments) -> None:
    """Publish a visit message for every well-formed log line."""
    lines = _read_line_stream(spark, args)
    settings = (args.id_separator, args.timed_by == "logged")
    _run(
        start_producer(
            lines,
            _build_topic(args),
            args.job_dir,
            _build_stream_options(args),
            *settings,
        )
    )


def analyze(spark: SparkSession, args: Arguments) -> None:
    """Keep the unique visitors of all six scopes up to date from the visit topic."""
    visits = subscribe_to_visits(
        spark, _build_topic(args), args.job_dir, args.from_newest
    )
    _run(
        start_analyzer(
            visits,
            args.job_dir,
            _build_stream_options(args),
            **_build_analyzer_settings(spark, args),
        )
    )


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Run the producer and the analyzer together."""
    lines = _read_line_stream(spark, args)
    settings = _build_analyzer_settings(spark, args)
    settings["by_logged_time"] = args.timed_by == "logged"
    _run(
        start_producer_and_analyzer(
            lines,
            _build_topic(args),
            args.job_dir,
            _build_stream_options(args),
            **settings,
        )
    )


def show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the result table."""
    return _table(spark, args).read().orderBy("id")


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count all six scopes exactly at one moment, straight from log lines."""
    return compute_counts_as_of(_read_visits(spark, args), args.as_of)


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the exact history of all six scopes from old log lines."""
    history = BackfilledHistory(spark, args.store)
    history.rebuild(_read_lines(spark, args))
    return history.read()


def archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store valid lines as records by date, and quarantine the rest."""
    store = LogArchive(spark, args.store)
    store.load(spark.read.schema(ACCESS_LOG_LINES.schema).parquet(args.lines))
    return store.summary()


def expire(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reduce the archived records before a date to each day's hits and unique visitors."""
    store = ExpiringArchive(spark, args.store)
    for load, path in args.add:
        store.load(spark.read.schema(ACCESS_RECORDS.schema).parquet(path), load)
    store.expire(args.cutoff)
    return store.summary()


def correct(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a load into stored five-minute counts, and show the windows that changed."""
    return CorrectableCounts(spark, args.store).merge(
        _read_visits(spark, args), args.load
    )


def register(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a load into the registry of all visitors."""
    registry = VisitorRegistry(spark, args.store)
    registry.merge(_read_visits(spark, args), args.load)
    return registry.read()


def sketch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add a load to the hourly sketches, and estimate days, weeks and months from them."""
    store = HourlySketches(spark, args.store)
    store.load(_read_visits(spark, args))
    return store.calendar_estimates()


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a report or job by name on a folder of standard tables."""
    resume = {"folder": args.job_dir} if args.job_dir else {}
    return QUERIES[args.name](spark, args.data_dir, **resume)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a streaming report running on a folder of standard tables."""
    job = start_stream(
        spark, args.name, args.data_dir, args.job_dir, _build_stream_options(args)
    )
    _run(job, job.publisher(args.publish) if args.publish else None)


def _run(job: RunningJob, on_change: Callable[[], None] | None = None) -> None:
    """Wait for a job. SIGTERM lets it deliver what is pending, and then stops it."""
    stop_requested = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous = {
        kind: signal.signal(kind, lambda *_: stop_requested.set()) for kind in signals
    }
    try:
        job.wait(stop_requested, on_change)
    finally:
        for kind, handler in previous.items():
            signal.signal(kind, handler)


def _read_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.log_files:
        return read_log_files(spark, args.log_files)
    return spark.read.schema(ACCESS_LOG_LINES.schema).parquet(args.lines)


def _read_line_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.line_kafka:
        topic = KafkaTopic(args.line_kafka, args.line_topic, dict(args.kafka_option))
        return subscribe_to_lines(spark, topic)
    if args.line_topic_dir:
        topic = FolderTopic(args.line_topic_dir, args.line_topic, args.files_per_batch)
        return subscribe_to_lines(spark, topic)
    if args.log_files:
        return stream_log_files(spark, args.log_files, args.files_per_batch)
    return stream_parquet(
        spark, args.lines, ACCESS_LOG_LINES.schema, args.files_per_batch
    )


def _read_visits(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.records:
        return visits_from_records(
            spark.read.schema(ACCESS_RECORDS.schema).parquet(args.records)
        )
    timed_by = args.timed_by or ("logged" if args.log_files else "arrival")
    return (logged_visits if timed_by == "logged" else arrival_visits)(
        _read_lines(spark, args)
    )


def _build_topic(args: Arguments) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, dict(args.kafka_option))
    return FolderTopic(args.topic_dir, args.topic, args.files_per_batch)


def _build_stream_options(args: Arguments) -> StreamOptions:
    return StreamOptions(args.interval, getattr(args, "lateness", None))


def _table(spark: SparkSession, args: Arguments) -> CountsTable:
    if args.table_dir:
        return ParquetCountsTable(spark, args.table_dir)
    properties = dict(args.jdbc_property)
    if PASSWORD_VARIABLE in os.environ:
        properties["password"] = os.environ[PASSWORD_VARIABLE]
    database = Database(args.jdbc_url, properties)
    if args.plain_table:
        folder = getattr(args, "job_dir", None) or new_work_dir(spark, "table")
        return PlainCountsTable(spark, database, f"{folder}/updates", args.jdbc_table)
    return JdbcCountsTable(spark, database, args.jdbc_table)


def _build_analyzer_settings(spark: SparkSession, args: Arguments) -> dict[str, object]:
    table = _table(spark, args)
    if not isinstance(table, PlainCountsTable):
        reader = spark.read.schema(VISITS_COUNT.schema)
        table.create(
            reader.parquet(args.seed) if args.seed else build_initial_counts(spark)
        )
    return {
        "table": table,
        "keep_history": args.history is not None,
        "history_type": UpsertedHistory if args.history == "upsert" else CountHistory,
        "clock": args.clock and Clock(args.clock),
        "lag_s": args.lag,
    }


def _build_parser() -> Parser:
    parser = Parser(prog="footfall", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *option_sets: Callable[[Parser], None]) -> Parser:
        purpose = command.__doc__
        sub = commands.add_parser(command.__name__, help=purpose, description=purpose)
        sub.set_defaults(command=command)
        for add_options in (*option_sets, _limit_options):
            add_options(sub)
        return sub

    add(produce, _line_stream_options, _service_options).add_argument(
        "--id-separator",
        default="",
        metavar="TEXT",
        help="put between the parts of a visitor ID",
    )
    add(analyze, _service_options, _table_options, _analyzer_options).add_argument(
        "--from-newest",
        action="store_true",
        help="skip what the topic holds at the first start",
    )
    add(
        monitor,
        _line_stream_options,
        _service_options,
        _table_options,
        _analyzer_options,
    )
    add(show, _table_options, _output_options)
    add(report, _visit_options, _output_options).add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="ISO time; UTC unless it says",
    )
    add(backfill, _line_options, _store_options)
    add(archive, _store_options).add_argument(
        "--lines", required=True, metavar="PATH", help="Parquet table of raw lines"
    )
    add(expire, _expiry_options, _store_options)
    for command in (correct, register):
        add(command, _visit_options, _store_options).add_argument(
            "--load",
            required=True,
            metavar="NAME",
            help="a retry under this name counts once",
        )
    add(sketch, _visit_options, _store_options)
    add(query, _query_options, _output_options)
    add(stream, _stream_options)
    return parser


def _limit_options(parser: Parser) -> None:
    limits = (
        (
            "--bytes-per-batch",
            BYTES_PER_BATCH,
            "N",
            "how much of a backlog a micro-batch reads",
        ),
        (
            "--retention",
            RETENTION_S,
            "SECONDS",
            "how long replaced parts of tables stay readable",
        ),
    )
    for flag, setting, unit, purpose in limits:
        description = f"{purpose} (default: {setting.default})"
        parser.add_argument(
            flag, dest=setting.name, type=int, metavar=unit, help=description
        )


def _line_options(parser: Parser, *other_sources: tuple[str, str, str]) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", metavar="PATH", help="Parquet table of raw lines")
    source.add_argument(
        "--log-files", metavar="DIR", help="log files, in a folder per server"
    )
    for flag, value, description in other_sources:
        source.add_argument(flag, metavar=value, help=description)


def _line_stream_options(parser: Parser) -> None:
    _line_options(
        parser,
        ("--line-topic-dir", "DIR", "folder that serves as a topic of raw lines"),
        ("--line-kafka", "SERVERS", "Kafka servers with a topic of raw lines"),
    )
    parser.add_argument(
        "--line-topic", default=LINE_TOPIC, help="its name (default: %(default)s)"
    )
    parser.add_argument(
        "--timed-by",
        choices=("arrival", "logged"),
        default="arrival",
        help="which time of a line counts; never one after its arrival (default: %(default)s)",
    )


def _visit_options(parser: Parser) -> None:
    _line_options(parser, ("--records", "PATH", "Parquet table of parsed records"))
    parser.add_argument(
        "--timed-by",
        choices=("arrival", "logged"),
        help="which time of a line counts (default: arrival for --lines, logged for --log-files)",
    )


def _service_options(parser: Parser) -> None:
    broker = parser.add_mutually_exclusive_group(required=True)
    broker.add_argument(
        "--topic-dir", metavar="DIR", help="folder that serves as the topic"
    )
    broker.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    parser.add_argument(
        "--topic", default=VISIT_TOPIC, help="topic name (default: %(default)s)"
    )
    _add_key_value_option(parser, "--kafka-option", "option of Spark's Kafka connector")
    parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="limit on input files"
    )
    _add_job_options(parser)


def _add_job_options(parser: Parser) -> None:
    parser.add_argument(
        "--job-dir",
        required=True,
        metavar="DIR",
        help="shared folder that a restart resumes from",
    )
    parser.add_argument(
        "--interval",
        type=float,
        metavar="SECONDS",
        help="keep running, with a micro-batch this often (default: catch up, then end)",
    )


def _add_lateness_option(parser: Parser) -> None:
    parser.add_argument(
        "--lateness",
        type=int,
        metavar="SECONDS",
        help="how long past windows take late input (default: for ever, with growing state)",
    )


def _table_options(parser: Parser) -> None:
    table = parser.add_mutually_exclusive_group(required=True)
    table.add_argument(
        "--table-dir", metavar="DIR", help="keep the result table as Parquet"
    )
    table.add_argument(
        "--jdbc-url",
        metavar="URL",
        help=f"keep it in a database; password in ${PASSWORD_VARIABLE}",
    )
    parser.add_argument("--jdbc-table", default=VISITS_COUNT.name, metavar="NAME")
    parser.add_argument(
        "--plain-table",
        action="store_true",
        help="the database has the table already, as id, scope, unq_count and last_update_date",
    )
    _add_key_value_option(
        parser, "--jdbc-property", "connection property, such as user=NAME"
    )


def _analyzer_options(parser: Parser) -> None:
    parser.add_argument(
        "--seed", metavar="PATH", help="first rows of a new result table"
    )
    parser.add_argument(
        "--history",
        nargs="?",
        const="append",
        choices=("append", "upsert"),
        help="also keep every closed window; late visits append a correction or update its row",
    )
    _add_lateness_option(parser)
    parser.add_argument(
        "--clock",
        choices=[clock.value for clock in Clock],
        help="close windows by the newest visit, by the real time, or by the real time with "
        "visits counted when they are read (default: wall with --interval, else visits)",
    )
    parser.add_argument(
        "--lag",
        type=int,
        default=0,
        metavar="SECONDS",
        help="run this far behind the real time",
    )


def _expiry_options(parser: Parser) -> None:
    parser.add_argument(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="first UTC date that is kept",
    )
    _add_key_value_option(
        parser, "--add", "name and path of a table of records to store first"
    )


def _store_options(parser: Parser) -> None:
    parser.add_argument(
        "--store", required=True, metavar="DIR", help="folder of the stored table"
    )
    _output_options(parser)


def _output_options(parser: Parser) -> None:
    parser.add_argument(
        "--output", metavar="DIR", help="write the result to a new Parquet folder"
    )


def _query_options(parser: Parser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the names below"
    )
    parser.add_argument(
        "--data-dir", required=True, metavar="DIR", help="folder of the tables"
    )
    parser.add_argument(
        "--job-dir", metavar="DIR", help="for a stream or store: folder to resume"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in QUERIES.items()
    )


def _stream_options(parser: Parser) -> None:
    parser.add_argument(
        "name", choices=STREAMS, metavar="NAME", help="one of %(choices)s"
    )
    parser.add_argument(
        "--data-dir", required=True, metavar="DIR", help="folder of the tables"
    )
    parser.add_argument(
        "--publish",
        metavar="DIR",
        help="keep the result here, replacing the days that change",
    )
    _add_job_options(parser)
    _add_lateness_option(parser)


def _add_key_value_option(parser: Parser, flag: str, description: str) -> None:
    def setting(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=setting,
        metavar="KEY=VALUE",
        help=description,
    )
