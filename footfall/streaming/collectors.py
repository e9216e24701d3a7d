"""Streaming jobs for log ingestion: deduplication, rate alerts and server inactivity detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.utc import period_number, period_start
from footfall.operators.frames import union_all
from footfall.operators.visits import arrival_visits
from footfall.scopes import MINUTE
from footfall.session import new_work_dir
from footfall.sinks.daily import with_day
from footfall.sources.tables import ACCESS_LOG_LINES
from footfall.streaming.runner import (
    UNTIL_CAUGHT_UP,
    RunningJob,
    StreamOptions,
    start_append_job,
    make_sum_transform,
)
from footfall.streaming.state import deduplicate_by_key


def start_dropping_replays(
    lines: DataFrame, folder: str, options: StreamOptions = UNTIL_CAUGHT_UP
) -> RunningJob:
    """Append each distinct ``(server_name, log_line)`` once, with the ID of one occurrence.

    State stores only a SHA-256 digest of each line. Output is partitioned by arrival date. If
    allowed lateness is set, each digest is retained only for that long. In that mode Spark's
    operator does no partial aggregation before the shuffle, so avoid very large micro-batches.
    """
    columns = ["server_name", "log_line", "line_id", "day"]
    hash_input = F.concat_ws(
        " ", F.octet_length("server_name"), "server_name", "log_line"
    )
    non_null_lines = with_day(
        lines.filter(F.col("log_line").isNotNull()), "received_at"
    )
    hashed_lines = non_null_lines.withColumn("digest", F.unhex(F.sha2(hash_input, 256)))
    if options.lateness_s is not None:
        watermarked = hashed_lines.withWatermark(
            "received_at", f"{options.lateness_s} seconds"
        )
        deduplicated = watermarked.dropDuplicatesWithinWatermark(["digest"]).select(
            columns
        )
        return start_append_job(deduplicated, folder, options)

    # Payloads bypass the state store and are matched to new digests within each micro-batch.
    def select_new_lines(df: DataFrame) -> DataFrame:
        by_digest = df.groupBy("digest").agg(
            F.min("line").alias("line"), F.max("new").alias("new")
        )
        return by_digest.filter("new").select("line.*")

    payloads = hashed_lines.select("digest", F.struct(*columns).alias("line"))
    new_digests = deduplicate_by_key(hashed_lines, ["digest"]).withColumn(
        "new", F.lit(True)
    )
    return start_append_job(
        union_all([payloads, new_digests]), folder, options, select_new_lines
    )


def stream_drop_replayed_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate log lines that collectors deliver more than once."""
    folder = folder or new_work_dir(spark, "replays")
    lines = ACCESS_LOG_LINES.stream(spark, data_dir)
    return start_dropping_replays(lines, folder).result()


# Selects the lowest ID, as the job does for duplicates within the same micro-batch.
DEDUPLICATED_LINES_SQL = """
SELECT server_name, log_line, min(line_id) AS line_id
FROM access_log_lines WHERE log_line IS NOT NULL GROUP BY ALL"""


def start_rate_alerts(
    lines: DataFrame,
    folder: str,
    options: StreamOptions = UNTIL_CAUGHT_UP,
    min_hits: int = 20,
) -> RunningJob:
    """Start a job that flags IP addresses with at least ``min_hits`` requests in a minute.

    The result is ``(client_ip, minute_start, hits, visitors)``. One visitor suggests a single
    client; many suggest a gateway. The job is stateless: it appends hits per visitor and minute,
    which are partially aggregated before the shuffle regardless of traffic volume.
    """
    group_keys = ["client_ip", "minute_start"]
    sum_hits = make_sum_transform("hits")
    visits = arrival_visits(lines, "client_ip").filter(F.col("client_ip").isNotNull())
    hit_columns = {"minute_start": period_start("ts", MINUTE), "hits": F.lit(1)}
    hits = with_day(visits.withColumns(hit_columns).drop("ts"), "minute_start")

    def compute_alerts(df: DataFrame) -> DataFrame:
        agg_exprs = F.sum("hits").alias("hits"), F.count("*").alias("visitors")
        return (
            sum_hits(df)
            .groupBy(group_keys)
            .agg(*agg_exprs)
            .filter(F.col("hits") >= min_hits)
        )

    job = start_append_job(hits, folder, options, sum_hits, sum_hits)
    return job.presenting(compute_alerts, "minute_start")


def stream_rate_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flag IPs with high per-minute request rates, distinguishing single clients from gateways."""
    folder = folder or new_work_dir(spark, "rate-alerts")
    lines = ACCESS_LOG_LINES.stream(spark, data_dir)
    return start_rate_alerts(lines, folder).result()


RATE_ALERTS_SQL = f"""WITH {sql.LINES}
SELECT client_ip, date_trunc('minute', arrival_ts) AS minute_start, count(*) AS hits,
    count(DISTINCT visitor_id) AS visitors
FROM lines WHERE client_ip IS NOT NULL GROUP BY ALL HAVING hits >= 20"""


def start_silence_watch(
    lines: DataFrame,
    folder: str,
    options: StreamOptions = UNTIL_CAUGHT_UP,
    max_gap_s: int = 10 * MINUTE,
) -> RunningJob:
    """Start a job that detects server inactivity gaps longer than ``max_gap_s``.

    The result is ``(server_name, silent_from, silent_until)``. ``silent_until`` is null while a
    server lags the latest line from any server by more than ``max_gap_s``. The job is stateless:
    it appends each server's first and last arrival per ``max_gap_s`` time bucket, which is too
    short to contain a reportable gap. Late lines therefore shorten or split gaps automatically.
    """
    arrivals = lines.select(
        "server_name",
        period_number("received_at", max_gap_s).alias("slice"),
        F.col("received_at").alias("first_ts"),
        F.col("received_at").alias("last_ts"),
    )

    def aggregate_by_bucket(df: DataFrame) -> DataFrame:
        return df.groupBy("server_name", "slice").agg(
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
        )

    def find_gaps(df: DataFrame) -> DataFrame:
        next_arrival = F.lead("first_ts").over(
            Window.partitionBy("server_name").orderBy("slice")
        )
        gap_end = F.coalesce("silent_until", df.agg(F.max("last_ts")).scalar())
        return (
            aggregate_by_bucket(df)
            .withColumns(
                {"silent_from": F.col("last_ts"), "silent_until": next_arrival}
            )
            .select("server_name", "silent_from", "silent_until")
            .filter(
                F.unix_micros(gap_end) - F.unix_micros("silent_from")
                > max_gap_s * 1_000_000
            )
        )

    def aggregate_with_day(df: DataFrame) -> DataFrame:
        return with_day(aggregate_by_bucket(df), "first_ts")

    return start_append_job(
        arrivals, folder, options, aggregate_with_day, aggregate_with_day
    ).presenting(find_gaps)


def stream_silent_servers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect servers that stop sending logs, so missing data is not mistaken for a traffic drop."""
    folder = folder or new_work_dir(spark, "silences")
    lines = ACCESS_LOG_LINES.stream(spark, data_dir)
    return start_silence_watch(lines, folder).result()


INACTIVITY_GAPS_SQL = """WITH signs AS (
    SELECT DISTINCT server_name, make_timestamp(epoch_us(received_at)) AS ts FROM access_log_lines
)
SELECT server_name, ts AS silent_from,
    lead(ts) OVER (PARTITION BY server_name ORDER BY ts) AS silent_until
FROM signs QUALIFY coalesce(silent_until, max(ts) OVER ()) - ts > INTERVAL 600 SECOND"""
