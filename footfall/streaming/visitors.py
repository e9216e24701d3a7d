"""Per-visitor streaming jobs: new visitors, sessionization and cumulative daily unique visitors."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.clients import visitor_id
from footfall.functions.utc import midnight, period_number, period_start, utc_date
from footfall.operators.frames import union_all
from footfall.operators.sessions import (
    SESSION_GAP_S,
    merge_slices_into_sessions,
    merge_slices,
)
from footfall.operators.visits import visits_from_messages
from footfall.scopes import DAY, HOUR, MINUTE
from footfall.session import new_work_dir
from footfall.sinks.daily import with_day
from footfall.sinks.sessions import SessionTable
from footfall.sources.tables import ACCESS_RECORDS, VISIT_MESSAGES
from footfall.streaming.runner import (
    UNTIL_CAUGHT_UP,
    RunningJob,
    StreamOptions,
    start_append_job,
    make_sum_transform,
)
from footfall.streaming.state import with_state_expiry, track_distinct_values

# Number of consecutive offsets in a topic partition that one state row tracks.
OFFSETS_PER_BLOCK = 4096


def start_new_visitors(
    visits: DataFrame,
    records: DataFrame,
    folder: str,
    options: StreamOptions = UNTIL_CAUGHT_UP,
) -> RunningJob:
    """Start a job that outputs ``(visitor_id, first_seen)`` for visitors not in the archive.

    The archive is streamed into the same state as the visits, with one row per visitor. This reads
    it once, whereas a join would rescan it every micro-batch, and allows it to keep growing. A row
    is appended only when a visitor is first seen, gets an earlier ``first_seen``, or appears in the
    archive. It is written to every day partition in which the visitor may have been reported, so
    each partition can be read independently.
    """
    now = F.current_timestamp()
    is_visit = F.col("ts").isNotNull()
    events = union_all(
        [visits.select("ts", "visitor_id"), records.select(visitor_id())]
    )
    visitors = (
        events.withColumn("batch_time", now)
        .groupBy("visitor_id")
        .agg(
            F.min("ts").alias("first_seen"),
            F.min_by("batch_time", "ts").alias("first_read_at"),
            F.min(F.when(~is_visit, F.col("batch_time"))).alias("known_since"),
            F.min(F.when(is_visit, F.struct("batch_time", "ts")))["ts"].alias(
                "first_reported"
            ),
            F.collect_set(period_start("ts", DAY)).alias("visit_days"),
        )
    )
    has_changed = F.coalesce("known_since", "first_read_at") == now
    reported_days = F.filter(
        "visit_days", lambda day_start: day_start <= F.col("first_reported")
    )
    changes = visitors.filter(F.col("first_seen").isNotNull() & has_changed).select(
        "visitor_id",
        "first_seen",
        F.col("known_since").isNotNull().alias("is_known"),
        F.explode(reported_days).alias("day"),
    )

    def get_latest_state(changelog: DataFrame, *keys: str) -> DataFrame:
        return changelog.groupBy(*keys, "visitor_id").agg(
            F.min("first_seen").alias("first_seen"),
            F.bool_or("is_known").alias("is_known"),
        )

    def get_new_visitors(changelog: DataFrame) -> DataFrame:
        return get_latest_state(changelog).filter(~F.col("is_known")).drop("is_known")

    daily_changes = with_day(changes, "day")
    job = start_append_job(
        daily_changes, folder, options, merge=lambda df: get_latest_state(df, "day")
    )
    return job.presenting(get_new_visitors, "first_seen")


def stream_new_visitors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect visitors in the live topic that are not in the archive."""
    folder = folder or new_work_dir(spark, "new-visitors")
    visits = visits_from_messages(VISIT_MESSAGES.stream(spark, data_dir))
    records = ACCESS_RECORDS.stream(spark, data_dir)
    return start_new_visitors(visits, records, folder).result()


NEW_VISITORS_SQL = f"""WITH {sql.VISITS}, {sql.RECORDS}
SELECT visitor_id, min(ts) AS first_seen
FROM visits ANTI JOIN records USING (visitor_id) GROUP BY ALL"""


def start_sessions(
    messages: DataFrame,
    folder: str,
    options: StreamOptions = UNTIL_CAUGHT_UP,
    gap_s: int = SESSION_GAP_S,
) -> RunningJob:
    """Sessionize into ``(visitor_id, session_start, session_end, visits)``, including open sessions.

    The job deduplicates redelivered messages and appends each micro-batch's deltas to each
    visitor's slices. Slices are merged on read, so a late visit that bridges two sessions merges
    them without retracting any stored row. The state holds only offsets. Messages without an
    offset, such as those from a file-based topic, are never treated as duplicates.

    The result is published per day if ``gap_s`` evenly divides a day, and in full otherwise.
    """
    dedup_key = ["msg_partition", "msg_offset"]
    offset = F.col("msg_offset")
    hour = period_start("ts", HOUR)
    deliveries = visits_from_messages(messages, *dedup_key)
    with_offsets = deliveries.filter(offset.isNotNull())
    blocks = with_state_expiry(with_offsets, hour, HOUR, options.lateness_s).withColumn(
        "block_start", offset - F.pmod(offset, OFFSETS_PER_BLOCK)
    )
    offset_in_block = offset - F.col("block_start")
    offset_state = track_distinct_values(
        blocks, ["block_start", "msg_partition"], offset_in_block, OFFSETS_PER_BLOCK
    )
    new_offsets = F.explode(F.transform("new", lambda x: F.col("block_start") + x))
    new_offset_markers = offset_state.select(
        "msg_partition", new_offsets.alias("msg_offset"), F.lit(1).alias("hits")
    )

    def deduplicate_and_slice(batch: DataFrame) -> DataFrame:
        visit = F.when(F.col("hits").isNull(), F.struct("ts", "visitor_id"))
        hits = F.sum(F.when(offset.isNull(), 1).otherwise(F.col("hits")))
        visits = (
            batch.groupBy(
                *dedup_key, F.when(offset.isNull(), visit).alias("unnumbered")
            )
            .agg(F.max(visit).alias("visit"), hits.alias("hits"))
            .filter(F.col("hits") > 0)
            .selectExpr(
                "visit.visitor_id", "visit.ts first_ts", "visit.ts last_ts", "hits"
            )
        )
        slices = merge_slices(
            visits.withColumn("slice", period_number("first_ts", gap_s))
        )
        return with_day(slices, "first_ts")

    def build_sessions(slices: DataFrame) -> DataFrame:
        sessions = merge_slices_into_sessions(merge_slices(slices), gap_s)
        return sessions.drop("session_no").withColumnRenamed("hits", "visits")

    def compact_slices(slices: DataFrame) -> DataFrame:
        return with_day(merge_slices(slices), "first_ts")

    def make_publisher(path: str) -> Callable[[], None]:
        return partial(
            SessionTable(messages.sparkSession, path, gap_s).update, job.output
        )

    job = start_append_job(
        union_all([deliveries, new_offset_markers]),
        folder,
        options,
        deduplicate_and_slice,
        compact_slices,
    )
    return replace(
        job.presenting(build_sessions),
        own_publisher=None if DAY % gap_s else make_publisher,
    )


def stream_visitor_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build sessions from the live topic, merging them when a late visit bridges the gap."""
    folder = folder or new_work_dir(spark, "sessions")
    messages = VISIT_MESSAGES.stream(spark, data_dir)
    return start_sessions(messages, folder).result()


TOPIC_SESSIONS_SQL = f"""WITH {sql.VISITS}, messages AS (SELECT DISTINCT * FROM visits)
SELECT visitor_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS visits
FROM {sql.numbered_sessions("messages")}
GROUP BY visitor_id, session_no"""


def start_visitors_today(
    visits: DataFrame,
    folder: str,
    options: StreamOptions = UNTIL_CAUGHT_UP,
    period_s: int = 5 * MINUTE,
) -> RunningJob:
    """Start counting unique visitors since midnight, as of the end of each period with a visit.

    Each visitor adds 1 to their first period of the day. If a late visit falls in an earlier
    period, that increment moves there. The result is the running sum over a day's periods.
    """
    if DAY % period_s:
        raise ValueError("a day must consist of whole periods")
    day_end = midnight(F.date_add("log_date", 1))
    daily_visits = visits.withColumn("log_date", utc_date("ts"))
    daily_visits = with_state_expiry(daily_visits, day_end, DAY, options.lateness_s)
    period_of_day = F.pmod(period_number("ts", period_s), DAY // period_s)
    keys = ["visitor_id", "log_date"]
    periods = track_distinct_values(
        daily_visits, keys, period_of_day, DAY // period_s, period_s
    )
    prev_first_period = F.array_min("earlier")
    first_period = F.least(prev_first_period, F.array_min("new"))
    period = F.col("period")
    delta = (period == first_period).cast("int") - period.eqNullSafe(
        prev_first_period
    ).cast("int")
    deltas = (
        periods.withColumn(
            "period", F.explode(F.array_union("new", F.array(prev_first_period)))
        )
        .filter(period.isNotNull())
        .select("log_date", "period", delta.alias("step"))
    )
    sum_deltas = make_sum_transform("step")
    day_start = midnight("log_date")

    def compute_running_sum(changelog: DataFrame) -> DataFrame:
        running_sum = F.sum("step").over(
            Window.partitionBy("log_date").orderBy("period")
        )
        period_end = F.timestamp_seconds(
            F.unix_seconds(day_start) + (period + 1) * period_s
        )
        return sum_deltas(changelog).select(
            period_end.alias("period_end"),
            "log_date",
            running_sum.alias("visitors_so_far"),
        )

    job = start_append_job(
        with_day(deltas, day_start), folder, options, sum_deltas, sum_deltas
    )
    return job.presenting(compute_running_sum, day_start)


def stream_visitors_today(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the number of unique visitors since midnight, every five minutes."""
    folder = folder or new_work_dir(spark, "today")
    visits = visits_from_messages(VISIT_MESSAGES.stream(spark, data_dir))
    return start_visitors_today(visits, folder).result()


VISITORS_TODAY_SQL = f"""WITH {sql.VISITS}, periods AS (
    SELECT DISTINCT {sql.floor_time("ts", 300)} + INTERVAL 5 MINUTE AS period_end,
        ts::DATE AS log_date
    FROM visits
)
SELECT period_end, log_date, count(DISTINCT visitor_id) AS visitors_so_far
FROM periods JOIN visits ON ts::DATE = log_date AND ts < period_end GROUP BY ALL"""
