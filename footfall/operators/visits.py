"""Convert log lines, records and messages to the visit schema ``(ts, visitor_id)`` for counting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clients import visitor_id
from footfall.functions.requests import is_asset, request_path
from footfall.operators.frames import with_computed
from footfall.operators.parsing import parse_valid_lines, with_logged_time
from footfall.sources.topics import VISIT_KEY, VISIT_TOPIC


def arrival_visits(
    lines: DataFrame, *extra_cols: Column | str, separator: str = ""
) -> DataFrame:
    """Return one visit per well-formed line, using its arrival time as ``ts``."""
    ts = F.col("received_at").alias("ts")
    return parse_valid_lines(lines).select(ts, visitor_id(separator), *extra_cols)


def logged_visits(lines: DataFrame) -> DataFrame:
    """Return one visit per well-formed line with a valid logged time, using that time as ``ts``."""
    timestamped = with_logged_time(parse_valid_lines(lines)).filter(
        F.col("logged_ts").isNotNull()
    )
    return timestamped.select(F.col("logged_ts").alias("ts"), visitor_id())


def reported_visits(lines: DataFrame, separator: str = "") -> DataFrame:
    """Return one visit per well-formed line, using its logged time as ``ts``.

    Falls back to the arrival time if the logged time is missing or later than the arrival time.
    """
    ts = F.least("logged_ts", "received_at").alias("ts")
    return with_logged_time(parse_valid_lines(lines)).select(ts, visitor_id(separator))


def visits_from_records(records: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one visit per record with a non-null timestamp."""
    return records.filter(F.col("ts").isNotNull()).select(
        "ts", visitor_id(), *extra_cols
    )


def visits_from_messages(
    messages: DataFrame, *extra_cols: Column | str, topic: str = VISIT_TOPIC
) -> DataFrame:
    """Return one visit per message in ``topic`` with a non-null value, regardless of its key."""
    is_visit = (F.col("topic") == topic) & F.col("msg_value").isNotNull()
    return messages.filter(is_visit).select(
        F.col("msg_ts").alias("ts"),
        F.col("msg_value").cast("string").alias("visitor_id"),
        *extra_cols
    )


def visits_to_messages(
    visits: DataFrame, topic: str = VISIT_TOPIC, key: str = VISIT_KEY
) -> DataFrame:
    """Serialize each visit as a message with a UTF-8 encoded key and value."""
    return visits.select(
        F.lit(topic).alias("topic"),
        F.lit(key).cast("binary").alias("msg_key"),
        F.col("visitor_id").cast("binary").alias("msg_value"),
        F.col("ts").alias("msg_ts"),
    )


def with_path(requests: DataFrame) -> DataFrame:
    """Add the ``path`` extracted from ``request``, or null if there is none."""
    return with_computed(requests, "path", request_path(F.col("request")))


def page_views(requests: DataFrame) -> DataFrame:
    """Add ``path`` and filter to page requests, excluding static assets."""
    return with_path(requests).filter(~is_asset(F.col("path")))
