"""Producer service that converts log lines to visit messages, plus helpers to decode them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.operators.visits import (
    arrival_visits,
    visits_to_messages,
    visits_from_messages,
    reported_visits,
)
from footfall.session import new_work_dir
from footfall.sinks.daily import with_day
from footfall.sources.tables import ACCESS_LOG_LINES, VISIT_MESSAGES
from footfall.sources.topics import VISIT_TOPIC, FolderTopic, Topic
from footfall.streaming.runner import (
    UNTIL_CAUGHT_UP,
    RunningJob,
    StreamOptions,
    start_append_job,
    start_query,
)


def start_producer(
    lines: DataFrame,
    topic: Topic,
    folder: str,
    options: StreamOptions = UNTIL_CAUGHT_UP,
    id_separator: str = "",
    by_logged_time: bool = False,
) -> RunningJob:
    """Publish one message per well-formed log line. The query is stateless and has no shuffle.

    The message timestamp is the line's arrival time. With ``by_logged_time``, it is the earlier of
    the logged time and the arrival time.
    """
    spark = lines.sparkSession
    visits = (reported_visits if by_logged_time else arrival_visits)(
        lines, separator=id_separator
    )
    messages = visits_to_messages(visits, topic.name)
    query = start_query(spark, topic.writer(messages), folder, options)
    return RunningJob([query], lambda: topic.read(spark))


def publish_visits(
    spark: SparkSession,
    data_dir: str,
    topic: str = VISIT_TOPIC,
    folder: str | None = None,
) -> DataFrame:
    """Run the producer on the raw log lines and return the published messages as strings."""
    folder = folder or new_work_dir(spark, "producer")
    destination = FolderTopic(f"{folder}/topic", topic)
    lines = ACCESS_LOG_LINES.stream(spark, data_dir)
    messages = start_producer(lines, destination, folder).result()
    string_cols = [F.col(name).cast("string") for name in ("msg_key", "msg_value")]
    return messages.select("topic", *string_cols, "msg_ts")


PUBLISHED_MESSAGES_SQL = f"""WITH {sql.LINES}
SELECT 'apache_access_logs' AS topic, 'unique_visitors' AS msg_key, visitor_id AS msg_value,
    arrival_ts AS msg_ts
FROM lines"""


def decode_topic_messages(messages: DataFrame, topic: str = VISIT_TOPIC) -> DataFrame:
    """Decode a topic's messages into visits with their partition, offset and string key."""
    position_cols = ("msg_partition", "msg_offset")
    visits = visits_from_messages(
        messages, *position_cols, F.col("msg_key").cast("string"), topic=topic
    )
    return visits.select(*position_cols, "msg_key", "visitor_id", "ts")


def read_visits(
    spark: SparkSession,
    data_dir: str,
    topic: str = VISIT_TOPIC,
    folder: str | None = None,
) -> DataFrame:
    """Consume the visit topic and decode its binary messages into timestamped visitor IDs."""
    folder = folder or new_work_dir(spark, "visits")
    visits = decode_topic_messages(VISIT_MESSAGES.stream(spark, data_dir), topic)
    return start_append_job(with_day(visits, "ts"), folder, UNTIL_CAUGHT_UP).result()


DECODED_MESSAGES_SQL = f"""WITH {sql.VISITS}
SELECT msg_partition, msg_offset, decode(msg_key) AS msg_key, visitor_id, ts FROM visits"""
