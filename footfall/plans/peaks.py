"""Peak traffic metrics and detection of spikes and drops in visitor counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.utc import period_number, utc_date
from footfall.operators.sessions import sessionize
from footfall.operators.visits import visits_from_messages, visits_from_records
from footfall.operators.windows import exact_counts
from footfall.scopes import HOUR, MINUTE, SCOPES, Scope
from footfall.scratch import materialize
from footfall.sources.tables import ACCESS_RECORDS, VISIT_MESSAGES


def find_peak_windows(visits: DataFrame, scopes: Sequence[Scope] = SCOPES) -> DataFrame:
    """Return the highest exact count per scope and day, and the first window that reached it.

    A window belongs to the date of its last second.
    """
    window_end_s = F.unix_seconds("window_end")
    return (
        exact_counts(visits, scopes)
        .groupBy(
            "scope_name",
            utc_date(F.timestamp_seconds(window_end_s - 1)).alias("log_date"),
        )
        .agg(
            F.max("unq_count").alias("peak_count"),
            F.max_by("window_end", F.struct("unq_count", -window_end_s)).alias(
                "window_end"
            ),
        )
    )


def daily_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak visitor count in each scope, and when it occurred."""
    return find_peak_windows(visits_from_messages(VISIT_MESSAGES.read(spark, data_dir)))


PEAK_WINDOWS_SQL = f"""WITH {sql.VISITS}, {sql.SCOPES}, counts AS (
    SELECT scope_name, window_end, count(DISTINCT visitor_id) AS peak_count
    FROM (SELECT *, {sql.window_ends("ts", "length_s", "slide_s")} FROM visits, scopes)
    GROUP BY ALL
)
SELECT scope_name, (window_end - INTERVAL 1 SECOND)::DATE AS log_date, peak_count, window_end
FROM counts
QUALIFY row_number() OVER (
    PARTITION BY scope_name, log_date ORDER BY peak_count DESC, window_end) = 1"""


def detect_spikes(
    visits: DataFrame,
    period_s: int = 5 * MINUTE,
    baseline_periods: int = 12,
    min_change: int = 5,
    min_factor: float = 2,
) -> DataFrame:
    """Return periods whose unique visitor count is far above or below the trailing average.

    Empty periods count as 0. Periods without a full baseline, or after the last visit, are never
    flagged.
    """
    visits_by_period = visits.groupBy(period_number("ts", period_s).alias("period"))
    counts = materialize(
        visits_by_period.agg(F.count_distinct("visitor_id").alias("visitors"))
    )
    first_period, last_period = (
        counts.agg(agg_fn("period")).scalar() for agg_fn in (F.min, F.max)
    )

    # Explode each count to its own period and to those whose baseline includes it. This covers
    # every empty period that could be flagged, without sorting the whole series in one task.
    offset = F.col("ahead")
    period_totals = (
        counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_periods)))
        )
        .groupBy((F.col("period") + offset).alias("period"))
        .agg(
            F.sum(F.when(offset == 0, F.col("visitors")).otherwise(0)).alias(
                "unq_count"
            ),
            F.sum(F.when(offset > 0, F.col("visitors")).otherwise(0)).alias("before"),
        )
    )
    # Compare scaled integers so that rounding cannot exclude a count exactly on a threshold.
    scaled_count = F.col("unq_count") * baseline_periods
    baseline_sum = F.col("before")
    alert = F.when(scaled_count >= baseline_sum * min_factor, "spike").when(
        scaled_count * min_factor <= baseline_sum, "drop"
    )
    return (
        period_totals.filter(
            F.col("period").between(first_period + baseline_periods, last_period)
        )
        .filter(
            (F.abs(scaled_count - baseline_sum) >= min_change * baseline_periods)
            & alert.isNotNull()
        )
        .select(
            F.timestamp_seconds(F.col("period") * period_s).alias("period_start"),
            "unq_count",
            (baseline_sum / baseline_periods).alias("baseline"),
            alert.alias("alert"),
        )
    )


def visitor_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag five-minute periods whose visitor count spikes or drops relative to the prior hour."""
    return detect_spikes(visits_from_messages(VISIT_MESSAGES.read(spark, data_dir)))


SPIKE_ALERTS_SQL = f"""WITH {sql.VISITS}, timed AS (
    SELECT visitor_id, {sql.floor_time("ts", 300)} AS period_start FROM visits
), periods AS (
    SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 5 MINUTE))
        AS period_start
    FROM timed
), counts AS (
    SELECT period_start, count(DISTINCT visitor_id) AS unq_count
    FROM periods LEFT JOIN timed USING (period_start) GROUP BY ALL
)
SELECT period_start, unq_count, avg(unq_count) OVER hour_before AS baseline,
    CASE WHEN unq_count >= 2 * baseline THEN 'spike' WHEN unq_count <= baseline / 2 THEN 'drop' END
        AS alert
FROM counts
WINDOW hour_before AS (ORDER BY period_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER hour_before = 12 AND abs(unq_count - baseline) >= 5 AND alert IS NOT NULL"""


def compute_hourly_peak_sessions(visits: DataFrame) -> DataFrame:
    """Return each hour's peak concurrent session count and the first second it was reached.

    Sessions are split at hour boundaries into +1 and -1 deltas, which are summed per second. Each
    hour's running total is therefore independent and has at most 3601 rows, regardless of traffic.
    """
    hours = F.sequence(
        period_number("session_start", HOUR), period_number("session_end", HOUR)
    )
    hour_start = F.col("hour") * HOUR
    start_s = F.greatest(F.unix_seconds("session_start"), hour_start)
    end_s = F.least(F.unix_seconds("session_end") + 1, hour_start + HOUR)
    deltas = F.stack(F.lit(2), start_s, F.lit(1), end_s, F.lit(-1)).alias(
        "second", "step"
    )
    return (
        sessionize(visits)
        .withColumn("hour", F.explode(hours))
        .select("hour", deltas)
        .groupBy("hour", "second")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "open", F.sum("step").over(Window.partitionBy("hour").orderBy("second"))
        )
        .groupBy("hour")
        .agg(
            F.max("open").alias("peak_sessions"),
            F.max_by("second", F.struct("open", -F.col("second"))).alias("second"),
        )
        .select(
            F.timestamp_seconds(hour_start).alias("hour_start"),
            "peak_sessions",
            F.timestamp_seconds("second").alias("peak_at"),
        )
    )


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent visitor sessions in each hour."""
    return compute_hourly_peak_sessions(
        visits_from_records(ACCESS_RECORDS.read(spark, data_dir))
    )


PEAK_SESSIONS_SQL = f"""WITH {sql.RECORDS}, sessions AS (
    SELECT min(ts) AS opened, max(ts) AS closed
    FROM {sql.numbered_sessions("records WHERE ts IS NOT NULL")}
    GROUP BY visitor_id, session_no
), moments AS (
    SELECT opened AS peak_at FROM sessions
    UNION
    SELECT unnest(generate_series(date_trunc('hour', opened), closed, INTERVAL 1 HOUR))
    FROM sessions
)
SELECT date_trunc('hour', peak_at) AS hour_start, count(*) AS peak_sessions, peak_at
FROM moments JOIN sessions ON peak_at BETWEEN opened AND closed
GROUP BY peak_at
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_sessions DESC, peak_at) = 1"""
