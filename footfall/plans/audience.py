"""Audience size and retention by day, week and month.

Records are pre-aggregated to one row per visitor and period, so the size of each per-visitor
window partition is bounded by the number of periods rather than by the visitor's traffic.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.clients import is_robot_agent, visitor_id
from footfall.functions.utc import (
    midnight,
    month_start,
    period_start,
    utc_date,
    week_start,
)
from footfall.operators.visits import visits_from_records
from footfall.operators.windows import pivot_counts, exact_counts
from footfall.scopes import DAY, HOUR, Scope
from footfall.sources.tables import ACCESS_RECORDS, ROBOT_LABELS


def calendar_counts(visits: DataFrame) -> DataFrame:
    """Count hits and exact unique visitors for every hour, day, week and month with a visit.

    Only a visitor's first active hour in each period is counted, so every grain is a simple sum.
    """
    hourly_hits = visits.groupBy(
        "visitor_id", period_start("ts", HOUR).alias("hour")
    ).count()
    previous_hour = F.lag("hour").over(Window.partitionBy("visitor_id").orderBy("hour"))
    starts = _period_start_columns("hour")
    previous_starts = _period_start_columns("previous")
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            start.alias("period_start"),
            (~start.eqNullSafe(previous_starts[grain])).alias("is_first"),
        )
        for grain, start in starts.items()
    ]
    return (
        hourly_hits.withColumn("previous", previous_hour)
        .select("count", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(F.sum("count").alias("hits"), F.count_if("is_first").alias("visitors"))
    )


def _period_start_columns(hour_col: str) -> dict[str, Column]:
    return {
        "hour": F.col(hour_col),
        "day": period_start(hour_col, DAY),
        "week": midnight(week_start(hour_col)),
        "month": midnight(month_start(hour_col)),
    }


def calendar_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unique visitors and hits per calendar hour, day, week and month."""
    return calendar_counts(visits_from_records(ACCESS_RECORDS.read(spark, data_dir)))


CALENDAR_COUNTS_SQL = f"""WITH {sql.RECORDS}
SELECT grain, date_trunc(grain, ts)::TIMESTAMP AS period_start, count(*) AS hits,
    count(DISTINCT visitor_id) AS visitors
FROM records, unnest(['hour', 'day', 'week', 'month']) grains(grain)
WHERE ts IS NOT NULL GROUP BY ALL"""


def count_rolling_visitors(visits: DataFrame) -> DataFrame:
    """Count unique visitors over the trailing 1, 7 and 30 days for each date with a visit."""
    scopes = [Scope(f"visitors_{days}d", days * DAY, DAY) for days in (1, 7, 30)]
    scope_names = [scope.name for scope in scopes]
    return (
        pivot_counts(exact_counts(visits, scopes), "scope_name", scope_names)
        .filter(F.col("visitors_1d") > 0)
        .select(
            F.date_sub(utc_date("window_end"), 1).alias("log_date"),
            *scope_names,
            (F.col("visitors_1d") / F.col("visitors_30d")).alias("stickiness"),
        )
    )


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, trailing 7-day and trailing 30-day unique visitors, with stickiness."""
    return count_rolling_visitors(
        visits_from_records(ACCESS_RECORDS.read(spark, data_dir))
    )


ROLLING_COUNTS_SQL = f"""WITH {sql.RECORDS}
SELECT d.log_date,
    count(DISTINCT visitor_id) FILTER (r.log_date = d.log_date) AS visitors_1d,
    count(DISTINCT visitor_id) FILTER (r.log_date > d.log_date - 7) AS visitors_7d,
    count(DISTINCT visitor_id) AS visitors_30d,
    visitors_1d / visitors_30d AS stickiness
FROM (SELECT DISTINCT log_date FROM records) d
JOIN records r ON r.log_date BETWEEN d.log_date - 29 AND d.log_date
GROUP BY d.log_date"""


def count_new_and_returning_visitors(visits: DataFrame) -> DataFrame:
    """Count new, returning and cumulative unique visitors per date."""
    visitor_days = visits.select(
        "visitor_id", utc_date("ts").alias("log_date")
    ).distinct()
    is_new = F.col("log_date") == F.min("log_date").over(
        Window.partitionBy("visitor_id")
    )
    daily = (
        visitor_days.withColumn("is_new", is_new)
        .groupBy("log_date")
        .agg(
            F.count_if("is_new").alias("new_visitors"),
            F.count_if(~F.col("is_new")).alias("returning_visitors"),
        )
    )
    # The unpartitioned window runs in a single task, but its input is only one row per date.
    return daily.withColumn(
        "total_reached", F.sum("new_visitors").over(Window.orderBy("log_date"))
    )


def new_and_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily new and returning visitors, with cumulative reach."""
    return count_new_and_returning_visitors(
        visits_from_records(ACCESS_RECORDS.read(spark, data_dir))
    )


NEW_AND_RETURNING_SQL = f"""WITH {sql.RECORDS}, firsts AS (
    SELECT visitor_id, min(log_date) AS first_date FROM records GROUP BY ALL
)
SELECT log_date,
    count(DISTINCT visitor_id) FILTER (first_date = log_date) AS new_visitors,
    count(DISTINCT visitor_id) FILTER (first_date < log_date) AS returning_visitors,
    (SELECT count(*) FROM firsts f WHERE f.first_date <= log_date) AS total_reached
FROM records JOIN firsts USING (visitor_id) WHERE ts IS NOT NULL GROUP BY log_date"""


def compute_weekly_retention(visits: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each visitor's first active week."""
    visitor_weeks = visits.select(
        "visitor_id", week_start("ts").alias("week")
    ).distinct()
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # The whole cohort is active in week 0, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_visitors").over(Window.partitionBy("cohort_week"))
    return (
        visitor_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("visitor_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_visitors"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_visitors",
        )
        .withColumn("retention", F.col("active_visitors") / F.col("cohort_size"))
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each week's new visitors who return in later weeks."""
    return compute_weekly_retention(
        visits_from_records(ACCESS_RECORDS.read(spark, data_dir))
    )


WEEKLY_RETENTION_SQL = f"""WITH {sql.RECORDS}, members AS (
    SELECT visitor_id, date_trunc('week', min(ts))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM records WHERE ts IS NOT NULL GROUP BY visitor_id
)
SELECT cohort_week, ((log_date - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT visitor_id) AS active_visitors, active_visitors / cohort_size AS retention
FROM records JOIN members USING (visitor_id) WHERE ts IS NOT NULL
GROUP BY cohort_week, weeks_since, cohort_size"""


def count_human_and_robot_traffic(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Count daily visitors and hits separately for humans and robots.

    A visitor's latest non-null label takes precedence. An unlabelled visitor is classified as a
    robot if any of its records has a robot user agent.
    """
    latest_labels = (
        labels.filter(F.col("is_robot").isNotNull())
        .groupBy(visitor_id())
        .agg(F.max_by("is_robot", F.struct("reviewed_at", "label_id")).alias("verdict"))
    )
    visitor_days = records.groupBy(visitor_id(), utc_date("ts").alias("log_date")).agg(
        F.count("*").alias("hits"),
        F.bool_or(is_robot_agent(F.col("user_agent"))).alias("declared"),
    )
    is_robot = F.coalesce("verdict", "declared")
    return (
        visitor_days.withColumn(
            "declared", F.bool_or("declared").over(Window.partitionBy("visitor_id"))
        )
        .filter(F.col("log_date").isNotNull())
        .join(latest_labels, "visitor_id", "left")
        .groupBy("log_date")
        .agg(
            F.count_if(~is_robot).alias("human_visitors"),
            F.count_if(is_robot).alias("robot_visitors"),
            F.sum(F.when(~is_robot, F.col("hits")).otherwise(0)).alias("human_hits"),
            F.sum(F.when(is_robot, F.col("hits")).otherwise(0)).alias("robot_hits"),
        )
    )


def human_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily unique visitors, counting known robots separately."""
    records = ACCESS_RECORDS.read(spark, data_dir)
    return count_human_and_robot_traffic(records, ROBOT_LABELS.read(spark, data_dir))


HUMAN_AND_ROBOT_TRAFFIC_SQL = f"""WITH {sql.RECORDS}, verdicts AS (
    SELECT {sql.VISITOR_ID} AS visitor_id, last(is_robot ORDER BY reviewed_at, label_id) AS verdict
    FROM robot_labels WHERE is_robot IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT *, coalesce(
        verdict,
        bool_or(regexp_matches(user_agent, '(?i)bot|crawl')) OVER (PARTITION BY visitor_id)
    ) AS robot
    FROM records LEFT JOIN verdicts USING (visitor_id)
)
SELECT log_date,
    count(DISTINCT visitor_id) FILTER (NOT robot) AS human_visitors,
    count(DISTINCT visitor_id) FILTER (robot) AS robot_visitors,
    count(*) FILTER (NOT robot) AS human_hits, count(*) FILTER (robot) AS robot_hits
FROM judged WHERE ts IS NOT NULL GROUP BY ALL"""
