"""Entry points that run the analyzer on the standard tables, alone or with the producer."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from footfall import sql
from footfall.operators.visits import visits_from_messages
from footfall.session import new_work_dir
from footfall.sinks.counts import CountsTable, ParquetCountsTable
from footfall.sinks.jdbc import Database, JdbcCountsTable, create_in_memory_database
from footfall.sources.tables import ACCESS_LOG_LINES, VISIT_MESSAGES, VISITS_COUNT
from footfall.sources.topics import VISIT_TOPIC, FolderTopic, Topic
from footfall.streaming.analyzer import start_analyzer, subscribe_to_visits
from footfall.streaming.producer import start_producer
from footfall.streaming.runner import UNTIL_CAUGHT_UP, RunningJob, StreamOptions


def start_producer_and_analyzer(
    lines: DataFrame,
    topic: Topic,
    folder: str,
    options: StreamOptions = UNTIL_CAUGHT_UP,
    by_logged_time: bool = False,
    **analyzer_kwargs: Any,
) -> RunningJob:
    """Run the producer in ``<folder>/producer`` and the analyzer in ``<folder>/analyzer``.

    The services share only the topic, so each can be restarted independently from its own folder.
    ``by_logged_time`` is passed to ``start_producer`` and ``analyzer_kwargs`` to
    ``start_analyzer``.
    """
    analyzer_folder = f"{folder}/analyzer"

    def start_analyzer_job() -> RunningJob:
        visits = subscribe_to_visits(lines.sparkSession, topic, analyzer_folder)
        return start_analyzer(visits, analyzer_folder, options, **analyzer_kwargs)

    producer = start_producer(
        lines, topic, f"{folder}/producer", options, by_logged_time=by_logged_time
    )
    return producer.feeding(start_analyzer_job, options)


def create_seeded_counts_table(
    spark: SparkSession, data_dir: str, folder: str
) -> CountsTable:
    """Create a result table in the job folder, seeded from the standard ``visits_count`` table."""
    table = ParquetCountsTable(spark, f"{folder}/visits_count")
    table.create(VISITS_COUNT.read(spark, data_dir))
    return table


def monitor_unique_visitors(
    spark: SparkSession,
    data_dir: str,
    topic: str = VISIT_TOPIC,
    folder: str | None = None,
) -> DataFrame:
    """Maintain the six-row table of current unique visitor counts from the visit topic."""
    folder = folder or new_work_dir(spark, "analyzer")
    visits = visits_from_messages(VISIT_MESSAGES.stream(spark, data_dir), topic=topic)
    table = create_seeded_counts_table(spark, data_dir, folder)
    return start_analyzer(visits, folder, table=table).result()


def monitor_into_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Maintain the current unique visitor counts in a SQL database (in-memory by default)."""
    folder = folder or new_work_dir(spark, "analyzer")
    visits = visits_from_messages(VISIT_MESSAGES.stream(spark, data_dir))
    table = JdbcCountsTable(spark, database or create_in_memory_database(spark))
    table.create(VISITS_COUNT.read(spark, data_dir))
    return start_analyzer(visits, folder, table=table).result()


def logs_to_visits_count(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: raw log lines to visit messages to the six current counts."""
    folder = folder or new_work_dir(spark, "services")
    lines = ACCESS_LOG_LINES.stream(spark, data_dir)
    table = create_seeded_counts_table(spark, data_dir, folder)
    return start_producer_and_analyzer(
        lines, FolderTopic(f"{folder}/topic"), folder, table=table
    ).result()


def count_history_sink(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Record the count of every closed window of every scope in an append-only history."""
    folder = folder or new_work_dir(spark, "history")
    visits = visits_from_messages(VISIT_MESSAGES.stream(spark, data_dir))
    return start_analyzer(visits, folder, keep_history=True).result()


# These queries return exact counts, even for the two scopes that the analyzer approximates.
_LATEST_WINDOWS = f"""{sql.SCOPES}, windows AS (
    SELECT *, {sql.floor_time("(SELECT max(ts) FROM visits)", "slide_s")} AS window_end FROM scopes
), counts AS (
    SELECT scope_name, window_end, count(DISTINCT visitor_id) AS visitors
    FROM windows LEFT JOIN visits ON ts >= window_end - to_seconds(length_s) AND ts < window_end
    WHERE window_end IS NOT NULL GROUP BY ALL
)
SELECT id, scope_name, coalesce(visitors, unq_count) AS unq_count, window_end
FROM visits_count LEFT JOIN counts USING (scope_name)"""

EXACT_COUNTS_FROM_MESSAGES_SQL = f"WITH {sql.VISITS}, {_LATEST_WINDOWS}"

EXACT_COUNTS_FROM_LINES_SQL = f"""WITH {sql.LINES},
visits AS (SELECT arrival_ts AS ts, visitor_id FROM lines), {_LATEST_WINDOWS}"""

EXACT_COUNTS_BY_EVENT_TIME_SQL = f"""WITH {sql.LINES},
visits AS (SELECT least(logged_ts, arrival_ts) AS ts, visitor_id FROM lines), {_LATEST_WINDOWS}"""

EXACT_HISTORY_SQL = f"""WITH {sql.VISITS}, {sql.SCOPES}, windows AS (
    SELECT scope_name, unnest(generate_series(
        {sql.floor_time("earliest", "slide_s")} + to_seconds(slide_s), latest, to_seconds(slide_s)
    )) AS window_end
    FROM scopes, (SELECT min(ts) AS earliest, max(ts) AS latest FROM visits)
)
SELECT scope_name, window_end, count(DISTINCT visitor_id) AS unq_count
FROM windows LEFT JOIN (
    SELECT scope_name, visitor_id, {sql.window_ends("ts", "length_s", "slide_s")}
    FROM visits, scopes
) USING (scope_name, window_end)
GROUP BY ALL"""
