"""Archive of parsed log records, with a quarantine for invalid lines."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.clients import visitor_id
from footfall.functions.utc import utc_date
from footfall.operators.parsing import RECORD_FIELDS, with_fields, with_logged_time
from footfall.session import new_work_dir
from footfall.sinks.tables import AppendTable
from footfall.sources.tables import ACCESS_LOG_LINES

STORED_SCHEMA = (
    "line_id BIGINT, server_name STRING, received_at TIMESTAMP, outcome STRING, log_line STRING, "
    "client_ip STRING, ident STRING, remote_user STRING, ts TIMESTAMP, request STRING, "
    "status STRING, bytes_sent STRING, referer STRING, user_agent STRING, "
    "area STRING, log_date DATE"
)


class LogArchive:
    """Stores each loaded line exactly once, under ``area=records`` or ``area=quarantine``.

    Both areas are partitioned by date and populated by one atomic write after a single parsing
    pass. Valid records use their logged date; quarantined lines use their arrival date.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = AppendTable(
            spark, path, STORED_SCHEMA, partition_by=["area", "log_date"]
        )

    def load(self, lines: DataFrame) -> None:
        """Validate and store the lines whose ``line_id`` is not in the archive yet."""
        validated = _validate_lines(self._unseen(lines))
        # Distribute same-day records across tasks by ID range. Every input task also has a few
        # rejected lines and records from other dates; colocate those to avoid many small files.
        is_same_day = (F.col("area") == "records") & (
            F.col("log_date") == utc_date("received_at")
        )
        salted = validated.withColumn(
            "id_range", F.when(is_same_day, F.shiftright("line_id", 18))
        )
        rebalanced = salted.hint("rebalance", "log_date", "id_range")
        self._table.append(rebalanced, f"lines-{uuid.uuid4().hex}")

    def records(self) -> DataFrame:
        return self._area("records").select("line_id", *RECORD_FIELDS, "log_date")

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines, with the rejection reason in ``outcome``."""
        columns = (
            "line_id",
            "server_name",
            "received_at",
            "log_line",
            "outcome",
            "log_date",
        )
        return self._area("quarantine").select(*columns)

    def summary(self) -> DataFrame:
        """Count stored lines and unique visitors by date and outcome."""
        visitor = F.when(F.col("outcome").isin("stored", "no_time"), visitor_id())
        return (
            self._table.read()
            .groupBy("log_date", "outcome")
            .agg(
                F.count("*").alias("line_count"),
                F.count_distinct(visitor).alias("visitors"),
            )
        )

    def _area(self, name: str) -> DataFrame:
        return self._table.read().filter(F.col("area") == name)

    def _unseen(self, lines: DataFrame) -> DataFrame:
        if not self._table.exists():
            return lines
        # Filter on the load's ID range so the scan can skip files outside it.
        min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
        existing = self._table.read().filter(F.col("line_id").between(min_id, max_id))
        return lines.join(existing, "line_id", "left_anti")


def _validate_lines(lines: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.col("log_line").isNull(), "null_line")
        .when(~F.col("parsed"), "malformed")
        .when(F.col("ts").isNull(), "no_time")
        .otherwise("stored")
    )
    is_valid = F.col("ts").isNotNull()
    return (
        with_logged_time(with_fields(lines))
        .withColumnRenamed("logged_ts", "ts")
        .withColumns(
            {
                "outcome": outcome,
                "area": F.when(is_valid, "records").otherwise("quarantine"),
                "log_line": F.when(~is_valid, F.col("log_line")),
                "log_date": utc_date(F.coalesce("ts", "received_at")),
            }
        )
    )


def archive_access_logs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive valid lines by date, quarantine the rest, and return a summary of all lines."""
    folder = folder or new_work_dir(spark, "archive")
    archive = LogArchive(spark, folder)
    archive.load(ACCESS_LOG_LINES.read(spark, data_dir))
    return archive.summary()


ARCHIVE_SUMMARY_SQL = f"""WITH {sql.LINES}
SELECT coalesce(logged_ts, make_timestamp(epoch_us(raw.received_at)))::DATE AS log_date,
    CASE WHEN raw.log_line IS NULL THEN 'null_line' WHEN status IS NULL THEN 'malformed'
        WHEN logged_ts IS NULL THEN 'no_time' ELSE 'stored' END AS outcome,
    count(*) AS line_count, count(DISTINCT visitor_id) AS visitors
FROM access_log_lines raw LEFT JOIN lines USING (line_id)
GROUP BY ALL"""
