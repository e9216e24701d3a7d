"""Visitor journeys: sessions, landing pages, page transitions and the checkout funnel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import sql
from footfall.functions.utc import period_number, utc_date
from footfall.operators.ordering import consecutive_pairs
from footfall.operators.sessions import (
    SESSION_GAP_S,
    merge_slices_into_sessions,
    sessionize,
    slice_visits,
)
from footfall.operators.visits import page_views, visits_from_records, with_path
from footfall.scopes import MINUTE
from footfall.scratch import materialize
from footfall.sources.tables import ACCESS_RECORDS

CHECKOUT_PATHS = ("/cart", "/checkout", "/checkout/done")

_TIMED_PAGE_VIEWS = "records WHERE ts IS NOT NULL AND NOT starts_with(path, '/static/')"


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's requests with a 30-minute inactivity timeout."""
    duration = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    return sessionize(visits_from_records(ACCESS_RECORDS.read(spark, data_dir))).select(
        "visitor_id",
        "session_no",
        "session_start",
        "session_end",
        duration.alias("duration_s"),
        "hits",
    )


SESSIONS_SQL = f"""WITH {sql.RECORDS}
SELECT visitor_id, session_no, min(ts) AS session_start, max(ts) AS session_end,
    date_diff('second', min(ts), max(ts)) AS duration_s, count(*) AS hits
FROM {sql.numbered_sessions("records WHERE ts IS NOT NULL")}
GROUP BY ALL"""


def count_bounces_by_landing_page(
    records: DataFrame, gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Count sessions and bounces (sessions that view no other page) per landing page."""
    slices = slice_visits(
        page_views(visits_from_records(records, "record_id", "request")),
        gap_s,
        F.min_by("path", F.struct("ts", "record_id")).alias("first_path"),
        F.min("path").alias("least_path"),
        F.max("path").alias("greatest_path"),
    )
    sessions = merge_slices_into_sessions(
        slices,
        gap_s,
        F.min_by("first_path", "first_ts").alias("landing_path"),
        (F.min("least_path") == F.max("greatest_path")).alias("bounced"),
    )
    return sessions.groupBy("landing_path").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_if("bounced").alias("bounces"),
        (F.count_if("bounced") / F.count("*")).alias("bounce_rate"),
    )


def landing_page_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the session count and bounce rate of each landing page."""
    return count_bounces_by_landing_page(ACCESS_RECORDS.read(spark, data_dir))


BOUNCES_SQL = f"""WITH {sql.RECORDS}, landings AS (
    SELECT visitor_id, first(path ORDER BY ts, record_id) AS landing_path,
        count(DISTINCT path) = 1 AS bounced
    FROM {sql.numbered_sessions(_TIMED_PAGE_VIEWS)}
    GROUP BY visitor_id, session_no
)
SELECT landing_path, count(*) AS sessions, count(DISTINCT visitor_id) AS visitors,
    count(*) FILTER (bounced) AS bounces, bounces / sessions AS bounce_rate
FROM landings GROUP BY landing_path"""


def count_page_transitions(records: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Count transitions made within ``gap_s``, and their distinct visitors, per pair of pages.

    To avoid sorting all of a visitor's views in one task, views are paired in stages: within a
    second and record ID range, then within ten minutes, and finally across the full history.
    """
    views = page_views(visits_from_records(records, "record_id", "request")).select(
        "visitor_id", F.struct("ts", "record_id", "path").alias("item")
    )
    bucket_levels = [
        [F.col("item.ts"), F.shiftright("item.record_id", 14)],
        [period_number("item.ts", 10 * MINUTE)],
    ]
    elapsed_us = F.unix_micros("item.ts") - F.unix_micros("previous.ts")
    transitions = materialize(
        consecutive_pairs(views, ["visitor_id"], bucket_levels)
        .filter(
            (elapsed_us <= gap_s * 1_000_000)
            & (F.col("previous.path") != F.col("item.path"))
        )
        .groupBy(
            F.col("previous.path").alias("from_path"),
            F.col("item.path").alias("to_path"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("visitor_id").alias("visitors"),
        )
    )
    totals = materialize(
        transitions.groupBy("from_path").agg(F.sum("moves").alias("moves_out"))
    )
    return (
        transitions.join(totals, "from_path")
        .withColumn("move_share", F.col("moves") / F.col("moves_out"))
        .drop("moves_out")
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions in the access records."""
    return count_page_transitions(ACCESS_RECORDS.read(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""WITH {sql.RECORDS}, steps AS (
    SELECT visitor_id, lag(path) OVER in_order AS from_path, path AS to_path,
        ts - lag(ts) OVER in_order AS pause
    FROM {_TIMED_PAGE_VIEWS}
    WINDOW in_order AS (PARTITION BY visitor_id ORDER BY ts, record_id)
)
SELECT from_path, to_path, count(*) AS moves, count(DISTINCT visitor_id) AS visitors,
    count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS move_share
FROM steps WHERE pause <= INTERVAL 30 MINUTE AND from_path <> to_path
GROUP BY from_path, to_path"""


def compute_checkout_funnel(
    records: DataFrame,
    paths: tuple[str, str, str] = CHECKOUT_PATHS,
    window_s: int = 30 * MINUTE,
) -> DataFrame:
    """Count daily visitors who open the cart, reach checkout and finish within ``window_s``.

    Each stage must occur strictly after the previous one. The earliest next stage is always
    optimal, so two running minima replace a search over all triples of requests. They run over
    distinct timestamps per visitor and day, which bounds the size of each window partition.
    """
    cart_path, checkout_path, done_path = paths
    ts = F.col("ts")
    path = F.col("path")
    window_us = window_s * 1_000_000
    # A request just after midnight also counts toward attempts that began the previous day.
    dates = F.sequence(
        utc_date(F.timestamp_micros(F.unix_micros(ts) - window_us)), utc_date(ts)
    )
    funnel_events = (
        with_path(visits_from_records(records, "request"))
        .filter(path.isin(*paths))
        .withColumn("log_date", F.explode(dates))
        .groupBy("visitor_id", "log_date", "ts")
        .agg(
            F.bool_or(path == cart_path).alias("at_cart"),
            F.bool_or(path == checkout_path).alias("at_checkout"),
            F.bool_or(path == done_path).alias("at_done"),
        )
    )
    lookahead_window = (
        Window.partitionBy("visitor_id", "log_date")
        .orderBy(ts.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    at_checkout = F.col("at_checkout")
    attempts = (
        funnel_events.withColumn(
            "next_done", F.min(F.when(F.col("at_done"), ts)).over(lookahead_window)
        )
        .withColumn("checkout", F.min(F.when(at_checkout, ts)).over(lookahead_window))
        .withColumn(
            "done",
            F.min(F.when(at_checkout, F.col("next_done"))).over(lookahead_window),
        )
        .filter(F.col("at_cart") & (utc_date(ts) == F.col("log_date")))
    )
    conversion_flags = [
        F.bool_or(F.unix_micros(stage) - F.unix_micros(ts) <= window_us).alias(stage)
        for stage in ("checkout", "done")
    ]
    return (
        attempts.groupBy("visitor_id", "log_date")
        .agg(*conversion_flags)
        .groupBy("log_date")
        .agg(
            F.count("*").alias("cart_visitors"),
            F.count_if("checkout").alias("checkout_visitors"),
            F.count_if("done").alias("done_visitors"),
        )
    )


def visitor_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors who convert from cart to completed checkout within 30 minutes."""
    return compute_checkout_funnel(ACCESS_RECORDS.read(spark, data_dir))


CHECKOUT_FUNNEL_SQL = f"""WITH {sql.RECORDS}, stages AS (
    SELECT DISTINCT visitor_id, ts, log_date, path FROM records WHERE ts IS NOT NULL
)
SELECT cart.log_date, count(DISTINCT cart.visitor_id) AS cart_visitors,
    count(DISTINCT checkout.visitor_id) AS checkout_visitors,
    count(DISTINCT done.visitor_id) AS done_visitors
FROM stages cart
LEFT JOIN stages checkout ON checkout.visitor_id = cart.visitor_id AND checkout.path = '/checkout'
    AND checkout.ts > cart.ts AND checkout.ts <= cart.ts + INTERVAL 30 MINUTE
LEFT JOIN stages done ON done.visitor_id = cart.visitor_id AND done.path = '/checkout/done'
    AND done.ts > checkout.ts AND done.ts <= cart.ts + INTERVAL 30 MINUTE
WHERE cart.path = '/cart' GROUP BY ALL"""
