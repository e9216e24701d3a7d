"""Row-level transformations from log lines to records to visits. None requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.clients import visitor_id
from footfall.functions.requests import parse_request
from footfall.operators.parsing import (
    RECORD_FIELDS,
    parse_valid_lines,
    with_fields,
    with_logged_time,
    with_record_time,
)
from footfall.sources.tables import ACCESS_LOG_LINES, ACCESS_RECORDS


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse combined-format lines into nine-field records, dropping those that do not match."""
    lines = ACCESS_LOG_LINES.read(spark, data_dir)
    return with_record_time(parse_valid_lines(lines)).select("line_id", *RECORD_FIELDS)


PARSED_RECORDS_SQL = f"""WITH {sql.LINES}
SELECT line_id, client_ip, ident, remote_user, ts, request, status, bytes_sent, referer, user_agent
FROM lines"""


def parse_access_log_keep_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines, keeping each failure as an empty record so that it can be counted or routed."""
    lines = ACCESS_LOG_LINES.read(spark, data_dir).filter(F.col("log_line").isNotNull())
    return with_record_time(with_fields(lines)).select(
        "line_id", "parsed", *RECORD_FIELDS
    )


RECORDS_AND_FAILURES_SQL = f"""WITH {sql.LINES}
SELECT line_id, true AS parsed, client_ip, ident, remote_user, ts, request, status, bytes_sent,
    referer, user_agent
FROM lines
UNION ALL
SELECT line_id, false, '', '', '', NULL, '', '', '', '', ''
FROM access_log_lines ANTI JOIN lines USING (line_id)
WHERE log_line IS NOT NULL"""


def log_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's timestamp both leniently (``ts``) and strictly (``logged_ts``)."""
    parsed_lines = parse_valid_lines(ACCESS_LOG_LINES.read(spark, data_dir))
    timestamped_lines = with_record_time(with_logged_time(parsed_lines))
    return timestamped_lines.select("line_id", "time_text", "ts", "logged_ts")


LINE_TIMES_SQL = f"WITH {sql.LINES} SELECT line_id, time_text, ts, logged_ts FROM lines"


def with_request_parts(records: DataFrame) -> DataFrame:
    """Add ``http_method``, ``uri`` and ``http_version``; all null if the request is malformed."""
    return records.withColumns(parse_request(F.col("request"))._asdict())


def split_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record's request into method, URI and protocol version."""
    records = with_request_parts(ACCESS_RECORDS.read(spark, data_dir))
    return records.select("record_id", "http_method", "uri", "http_version")


REQUEST_PARTS_SQL = f"""WITH {sql.RECORDS}
SELECT record_id, parts[1] AS http_method, parts[2] AS uri, parts[3] AS http_version
FROM records"""


def visitor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's visitor ID from its client IP, remote user and user agent."""
    return ACCESS_RECORDS.read(spark, data_dir).select("record_id", "ts", visitor_id())


VISITOR_IDS_SQL = f"WITH {sql.RECORDS} SELECT record_id, ts, visitor_id FROM records"
