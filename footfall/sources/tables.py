"""Standard input tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from footfall.files import Location
from footfall.settings import BYTES_PER_BATCH


@dataclass(frozen=True)
class Table:
    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_parquet(spark, self.path(data_dir), self.schema)


ACCESS_LOG_LINES = Table(
    "access_log_lines",
    "line_id BIGINT, server_name STRING, received_at TIMESTAMP, log_line STRING",
)
ACCESS_RECORDS = Table(
    "access_records",
    "record_id BIGINT, client_ip STRING, ident STRING, remote_user STRING, ts TIMESTAMP, "
    "request STRING, status STRING, bytes_sent STRING, referer STRING, user_agent STRING",
)
EDGE_RECORDS = Table("edge_records", ACCESS_RECORDS.schema)
VISIT_MESSAGES = Table(
    "visit_messages",
    "msg_offset BIGINT, topic STRING, msg_partition INT, msg_key BINARY, msg_value BINARY, "
    "msg_ts TIMESTAMP, ts_type INT",
)
COUNT_UPDATES = Table(
    "count_updates",
    "update_id BIGINT, scope_name STRING, window_end TIMESTAMP, unq_count BIGINT, "
    "computed_at TIMESTAMP",
)
VISITS_COUNT = Table(
    "visits_count",
    "id BIGINT, scope_name STRING, unq_count BIGINT, last_update_date TIMESTAMP",
)
ROBOT_LABELS = Table(
    "robot_labels",
    "label_id BIGINT, client_ip STRING, remote_user STRING, user_agent STRING, is_robot BOOLEAN, "
    "reviewed_at TIMESTAMP",
)
# Event timestamps have no time zone. Declaring ``ts`` as TIMESTAMP interprets them as UTC.
EVENTS = Table("events", "event_id BIGINT, ts TIMESTAMP, user_id BIGINT")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that caps batches at ``files_per_batch``, or ``BYTES_PER_BATCH`` if unset."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH.get(spark))


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new files in a directory."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(schema)
    location = Location(spark, path)
    if location.is_file():
        # The streaming file source rejects a file path, so use a glob that matches only that file.
        return reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", location.path))
    return reader.parquet(location.path)
