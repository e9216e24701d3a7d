"""Topics that deliver raw log lines to the producer and visit messages to the analyzer."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.files import Location
from footfall.sources.tables import VISIT_MESSAGES, stream_parquet

# Default topic name and the message key shared by all visit messages.
VISIT_TOPIC = "apache_access_logs"
VISIT_KEY = "unique_visitors"
LINE_TOPIC = "raw_log_lines"
# Spark's Kafka sink cannot set the record timestamp, so it is sent in this header (microseconds).
TIME_HEADER = "msg_ts_us"

# Maps message columns to Kafka connector columns.
KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "topic": "topic",
    "msg_partition": "partition",
    "msg_key": "key",
    "msg_value": "value",
    "msg_ts": "timestamp",
    "ts_type": "timestampType",
}


class Topic(ABC):
    """A durable message stream with the ``VISIT_MESSAGES`` schema."""

    name: str

    @abstractmethod
    def subscribe(self, spark: SparkSession, since_ms: int | None = None) -> DataFrame:
        """Stream all messages, or only those published at or after ``since_ms`` (epoch millis)."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of ``(topic, msg_key, msg_value, msg_ts)``."""


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A Parquet-backed topic with exactly-once delivery from a single producer.

    Published messages have no partition or offset. A subscriber may start before the producer.
    """

    path: str
    name: str = VISIT_TOPIC
    files_per_batch: int | None = None

    def subscribe(self, spark: SparkSession, since_ms: int | None = None) -> DataFrame:
        folder = Location(spark, self.path)
        if not folder.exists():
            folder.make_folder()
        messages = stream_parquet(
            spark, self.path, VISIT_MESSAGES.schema, self.files_per_batch
        )
        if since_ms is None:
            return messages
        published_at = F.col("_metadata.file_modification_time")
        return messages.filter(published_at >= F.timestamp_millis(F.lit(since_ms)))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(VISIT_MESSAGES.schema).parquet(self.path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package.

    Delivery is at-least-once; duplicates do not affect unique-visitor counts. ``options`` are
    passed to the connector, for example security settings or ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str = VISIT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, since_ms: int | None = None) -> dict[str, str]:
        start_options = {"startingOffsets": "earliest"}
        if since_ms is not None:
            start_options = {
                "startingTimestamp": str(since_ms),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
            # Split reads of a skewed partition across multiple tasks.
            "maxRecordsPerPartition": "1000000",
            **start_options,
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            # All messages have the same key, and would otherwise go to the same partition.
            "kafka.partitioner.ignore.keys": "true",
            **self.options,
        }

    def subscribe(self, spark: SparkSession, since_ms: int | None = None) -> DataFrame:
        return from_kafka(
            spark.readStream.load(format="kafka", **self.source_options(since_ms))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(spark.read.load(format="kafka", **self.source_options()))

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, preferring the header timestamp over Kafka's own."""
    header_value = F.get(
        F.filter("headers", lambda header: header.key == TIME_HEADER), 0
    )["value"]
    header_ts = F.timestamp_micros(header_value.cast("string").try_cast("long"))
    timestamped = records.withColumn("timestamp", F.coalesce(header_ts, "timestamp"))
    return timestamped.select(
        [F.col(kafka_name).alias(name) for name, kafka_name in KAFKA_COLUMNS.items()]
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    columns = [
        F.col(name).alias(KAFKA_COLUMNS[name])
        for name in ("topic", "msg_key", "msg_value")
    ]
    encoded_ts = F.unix_micros("msg_ts").cast("string").cast("binary")
    header = F.struct(F.lit(TIME_HEADER).alias("key"), encoded_ts.alias("value"))
    return messages.select(*columns, F.array(header).alias("headers"))


def lines_to_messages(lines: DataFrame, topic: str = LINE_TOPIC) -> DataFrame:
    """Convert raw lines to log shipper messages, keyed by server and timestamped on arrival."""
    return lines.select(
        F.lit(topic).alias("topic"),
        F.col("server_name").cast("binary").alias("msg_key"),
        F.col("log_line").cast("binary").alias("msg_value"),
        F.col("received_at").alias("msg_ts"),
    )


def subscribe_to_lines(spark: SparkSession, topic: Topic) -> DataFrame:
    """Stream ``(server_name, received_at, log_line)`` from a topic of raw log lines."""
    messages = topic.subscribe(spark).filter(F.col("topic") == topic.name)
    return messages.select(
        F.col("msg_key").cast("string").alias("server_name"),
        F.col("msg_ts").alias("received_at"),
        F.col("msg_value").cast("string").alias("log_line"),
    )
