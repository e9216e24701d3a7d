"""Data quality of raw log lines: parse failures, arrival delays and their effect on counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.clients import visitor_id
from footfall.functions.requests import parse_request
from footfall.functions.utc import utc_date
from footfall.operators.parsing import parse_valid_lines, with_fields, with_logged_time
from footfall.operators.windows import (
    BLOCK_KEY,
    count_from_bitmasks,
    pivot_counts,
    with_window_bitmasks,
)
from footfall.scopes import LAST_5_MINUTES, Scope
from footfall.sources.tables import ACCESS_LOG_LINES

PERCENTILES = (50, 95, 99)
# Delays are ranked within log-scale buckets whose width is about 0.1% of the delay.
BUCKETS_PER_LOG_UNIT = 1000


def summarize_parse_quality(lines: DataFrame) -> DataFrame:
    """Count unparseable lines and lines with invalid fields per server and arrival date."""
    is_parsed = F.col("parsed")
    is_null = F.col("log_line").isNull()
    return (
        with_logged_time(with_fields(lines))
        .groupBy("server_name", utc_date("received_at").alias("log_date"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_null).alias("null_lines"),
            F.count_if(~is_parsed & ~is_null).alias("malformed"),
            F.count_if(is_parsed & F.col("client_ip").isNull()).alias("no_ip"),
            F.count_if(is_parsed & F.col("logged_ts").isNull()).alias("no_time"),
            F.count_if(is_parsed & parse_request(F.col("request")).uri.isNull()).alias(
                "bad_requests"
            ),
            (F.count_if(~is_parsed) / F.count("*")).alias("loss_rate"),
        )
    )


def parse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of dropped and partially parsed lines per server and day."""
    return summarize_parse_quality(ACCESS_LOG_LINES.read(spark, data_dir))


PARSE_QUALITY_SQL = f"""WITH {sql.LINES}
SELECT raw.server_name, make_timestamp(epoch_us(raw.received_at))::DATE AS log_date,
    count(*) AS line_count,
    count(*) - count(raw.log_line) AS null_lines,
    count(raw.log_line) - count(status) AS malformed,
    count(status) - count(client_ip) AS no_ip,
    count(status) - count(logged_ts) AS no_time,
    count(status) - count(parts) AS bad_requests,
    (count(*) - count(status)) / count(*) AS loss_rate
FROM access_log_lines raw LEFT JOIN lines USING (line_id)
GROUP BY ALL"""


def compute_delay_percentiles(lines: DataFrame) -> DataFrame:
    """Compute exact event-to-arrival delay percentiles in ms, per server and overall (``*``).

    Lines are counted per delay, then per log-scale bucket. Each sort covers only one server's
    buckets (fewer than 90,000) or the distinct delays in one bucket.
    """
    delay, count = F.col("delay"), F.col("count")
    delay_counts = (
        with_logged_time(parse_valid_lines(lines))
        .filter(F.col("logged_ts").isNotNull())
        .withColumn("delay", F.unix_millis("received_at") - F.unix_millis("logged_ts"))
        .groupingSets([["server_name", "delay"], ["delay"]], "server_name", "delay")
        .count()
        .select(F.struct("server_name").alias("server"), "delay", "count")
        .withColumn(
            "band",
            F.floor(F.signum(delay) * F.log1p(F.abs(delay)) * BUCKETS_PER_LOG_UNIT),
        )
    )
    server_window = Window.partitionBy("server")
    bucket_offsets = (
        delay_counts.groupBy("server", "band")
        .agg(F.sum(count).alias("count"))
        .withColumn("before", F.sum(count).over(server_window.orderBy("band")) - count)
        .select(
            "server",
            "band",
            "before",
            F.sum(count).over(server_window).alias("line_count"),
        )
    )
    cumulative_count = F.col("before") + F.sum(count).over(
        Window.partitionBy("server", "band").orderBy(delay)
    )
    percentiles = [
        F.min(F.when(100 * F.col("position") >= p * F.col("line_count"), delay)).alias(
            f"p{p}_ms"
        )
        for p in PERCENTILES
    ]
    return (
        delay_counts.join(bucket_offsets, ["server", "band"])
        .withColumn("position", cumulative_count)
        .groupBy("server.server_name", "line_count")
        .agg(*percentiles, F.max(delay).alias("max_ms"))
        .fillna({"server_name": "*"})
    )


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delay percentiles to help choose the allowed lateness for streams."""
    return compute_delay_percentiles(ACCESS_LOG_LINES.read(spark, data_dir))


SORTED_DELAYS_SQL = f"""WITH {sql.LINES}
SELECT server, list_sort(list(epoch_ms(arrival_ts) - epoch_ms(logged_ts))) AS delays_ms
FROM lines, unnest([server_name, '*']) servers(server)
WHERE logged_ts IS NOT NULL GROUP BY ALL"""


def count_by_arrival_and_event_time(
    lines: DataFrame, scope: Scope = LAST_5_MINUTES
) -> DataFrame:
    """Count the unique visitors in each window by arrival time, by event time, and by both."""
    timestamps = F.stack(
        F.lit(2), F.lit(True), "received_at", F.lit(False), "logged_ts"
    )
    parsed_lines = with_logged_time(parse_valid_lines(lines))
    visits = parsed_lines.select(visitor_id(), timestamps.alias("arrived", "ts"))
    arrival_time_mask = F.bit_or(F.when(F.col("arrived"), F.col("marks")).otherwise(0))
    event_time_mask = F.bit_or(F.when(~F.col("arrived"), F.col("marks")).otherwise(0))
    measures = {
        "by_arrival": arrival_time_mask,
        "by_logged_time": event_time_mask,
        "in_both": arrival_time_mask.bitwiseAND(event_time_mask),
    }
    bitmasks = (
        with_window_bitmasks(visits, [scope])
        .groupBy(*BLOCK_KEY, "visitor_id")
        .agg(*[mask.alias(name) for name, mask in measures.items()])
        .unpivot(list(BLOCK_KEY), list(measures), "measure", "marks")
    )
    return pivot_counts(
        count_from_bitmasks(bitmasks, ["measure"]), "measure", list(measures)
    )


def arrival_vs_logged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts by arrival time, which the monitor uses, with counts by event time."""
    return count_by_arrival_and_event_time(ACCESS_LOG_LINES.read(spark, data_dir))


COUNTS_BY_ARRIVAL_AND_EVENT_TIME_SQL = f"""WITH {sql.LINES}, arrived AS (
    SELECT DISTINCT visitor_id, {sql.window_ends("arrival_ts", 300, 60)}, 1 AS a FROM lines
), logged AS (
    SELECT DISTINCT visitor_id, {sql.window_ends("logged_ts", 300, 60)}, 1 AS l
    FROM lines WHERE logged_ts IS NOT NULL
)
SELECT window_end, count(a) AS by_arrival, count(l) AS by_logged_time, count(a + l) AS in_both
FROM arrived FULL JOIN logged USING (visitor_id, window_end)
GROUP BY ALL"""
