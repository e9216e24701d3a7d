"""Sketch-based estimates whose memory use is bounded regardless of visitor cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.sketches import estimate_distinct_count, intersection, union
from footfall.functions.utc import utc_date, week_start
from footfall.operators.summaries import frequent_visitors, sketch_visitors
from footfall.operators.visits import (
    visits_from_messages,
    page_views,
    visits_from_records,
)
from footfall.operators.windows import estimated_counts, exact_counts
from footfall.scopes import ESTIMATED_SCOPES, Scope
from footfall.scratch import materialize
from footfall.sources.tables import ACCESS_RECORDS, VISIT_MESSAGES

# Keeps the standard error of an intersection below 0.8% of the union, at 128 KiB per day.
OVERLAP_PRECISION = 14


def estimate_total_visitors(visits: DataFrame) -> DataFrame:
    """Return one row with the exact visit count and the estimated distinct visitor count."""
    return sketch_visitors(visits).select(
        "visits", estimate_distinct_count("sketch").alias("unq_count")
    )


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct visitors in the visit topic."""
    return estimate_total_visitors(
        visits_from_messages(VISIT_MESSAGES.read(spark, data_dir))
    )


def compute_estimation_errors(
    visits: DataFrame, scopes: Sequence[Scope] = ESTIMATED_SCOPES
) -> DataFrame:
    """Compare each window's exact count with the same estimate the monitor would produce."""
    exact = exact_counts(visits, scopes).withColumnRenamed("unq_count", "exact_count")
    estimated = estimated_counts(visits, scopes).withColumnRenamed(
        "unq_count", "estimate"
    )
    error = (F.col("estimate") - F.col("exact_count")) / F.col("exact_count")
    return exact.join(estimated, ["scope_name", "window_end"]).withColumn(
        "relative_error", error
    )


def estimate_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the relative error of the hour and day estimates for each window."""
    return compute_estimation_errors(
        visits_from_messages(VISIT_MESSAGES.read(spark, data_dir))
    )


def estimate_weekly_page_visitors(records: DataFrame) -> DataFrame:
    """Count views and estimate visitors per week and page. Low-traffic pages have tiny sketches."""
    views = page_views(
        visits_from_records(records, week_start("ts").alias("week_start"), "request")
    )
    return sketch_visitors(views, ["path", "week_start"]).select(
        "week_start",
        "path",
        F.col("visits").alias("views"),
        F.least(estimate_distinct_count("sketch"), "visits").alias("visitors"),
    )


def approx_visitors_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly unique visitors of every page."""
    return estimate_weekly_page_visitors(ACCESS_RECORDS.read(spark, data_dir))


EXACT_PAGE_VISITORS_SQL = f"""WITH {sql.RECORDS}
SELECT date_trunc('week', ts)::DATE AS week_start, path, count(*) AS views,
    count(DISTINCT visitor_id) AS visitors
FROM records WHERE ts IS NOT NULL AND NOT starts_with(path, '/static/') GROUP BY ALL"""


def estimate_daily_overlap(visits: DataFrame) -> DataFrame:
    """Estimate the visitor union and intersection sizes for each pair of dates with visits.

    Visits are scanned once to build a sketch per date. The cost of the remaining steps depends
    only on the number of dates.
    """
    dated_visits = visits.withColumn("date_a", utc_date("ts"))
    daily_sketches = materialize(
        sketch_visitors(dated_visits, ["date_a"], OVERLAP_PRECISION).drop("visits")
    )
    later_dates = F.slice("dates", F.col("position") + 2, F.size("dates"))
    date_pairs = (
        daily_sketches.agg(F.sort_array(F.collect_list("date_a")).alias("dates"))
        .select("dates", F.posexplode("dates").alias("position", "date_a"))
        .select("date_a", F.explode(later_dates).alias("date_b"))
        .repartition(
            visits.sparkSession.sparkContext.defaultParallelism, "date_a", "date_b"
        )
    )
    union_size = estimate_distinct_count(union("a", "b", OVERLAP_PRECISION))
    intersection_size = F.least(
        estimate_distinct_count(intersection("a", "b")), union_size
    )
    return (
        date_pairs.join(daily_sketches.toDF("date_a", "a"), "date_a")
        .join(daily_sketches.toDF("date_b", "b"), "date_b")
        .withColumns(
            {"either_visitors": union_size, "shared_visitors": intersection_size}
        )
        .select("date_a", "date_b", "either_visitors", "shared_visitors")
    )


def approx_day_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many visitors each pair of days has in common."""
    return estimate_daily_overlap(
        visits_from_records(ACCESS_RECORDS.read(spark, data_dir))
    )


DAILY_AUDIENCES_SQL = f"""WITH {sql.RECORDS}
SELECT log_date, list(DISTINCT visitor_id) AS audience
FROM records WHERE ts IS NOT NULL GROUP BY ALL"""


def approx_heavy_visitors(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: visitors that produce a large share of all messages."""
    return frequent_visitors(
        visits_from_messages(VISIT_MESSAGES.read(spark, data_dir)), share
    )


VISITS_PER_VISITOR_SQL = f"""WITH {sql.VISITS}
SELECT visitor_id, count(*) AS visits FROM visits GROUP BY ALL"""
