"""Sessionize visits using an inactivity gap.

Visits are pre-aggregated per visitor into *slices*: tumbling windows as long as the session gap.
A session boundary cannot fall inside a slice, so sessions consist of whole slices. The per-visitor
sort runs only on slices, of which there are at most 48 a day with the default gap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.utc import period_number
from footfall.scopes import MINUTE

SESSION_GAP_S = 30 * MINUTE


def sessionize(visits: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Return ``(visitor_id, session_no, session_start, session_end, hits)`` for each session.

    A gap of exactly ``gap_s`` continues the session; a longer gap starts a new one.
    """
    return merge_slices_into_sessions(slice_visits(visits, gap_s), gap_s)


def slice_visits(visits: DataFrame, gap_s: int, *extra_aggs: Column) -> DataFrame:
    """Aggregate visits to ``(slice, visitor_id, first_ts, last_ts, hits, *extra_aggs)``."""
    return visits.groupBy(period_number("ts", gap_s).alias("slice"), "visitor_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("hits"),
        *extra_aggs,
    )


def merge_slices(partial_slices: DataFrame) -> DataFrame:
    """Merge the partial aggregates of each slice, such as those from separate micro-batches."""
    return partial_slices.groupBy("slice", "visitor_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("hits").alias("hits"),
    )


def merge_slices_into_sessions(
    slices: DataFrame, gap_s: int, *extra_aggs: Column
) -> DataFrame:
    """Merge adjacent slices into sessions, computing ``extra_aggs`` over each session's slices."""
    return (
        _with_session_numbers(slices, gap_s)
        .groupBy("visitor_id", "session_no")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("hits").alias("hits"),
            *extra_aggs,
        )
    )


def with_running_session_totals(slices: DataFrame, gap_s: int) -> DataFrame:
    """Replace each slice's ``first_ts`` and ``hits`` with cumulative values within its session."""
    running_window = Window.partitionBy("visitor_id", "session_no").orderBy("slice")
    totals = {
        "first_ts": F.min("first_ts").over(running_window),
        "hits": F.sum("hits").over(running_window),
    }
    return (
        _with_session_numbers(slices, gap_s).withColumns(totals).select(slices.columns)
    )


def _with_session_numbers(slices: DataFrame, gap_s: int) -> DataFrame:
    visitor_window = Window.partitionBy("visitor_id").orderBy("slice")
    inactivity_us = F.unix_micros("first_ts") - F.unix_micros(
        F.lag("last_ts").over(visitor_window)
    )
    starts_session = F.when(inactivity_us <= gap_s * 1_000_000, 0).otherwise(1)
    flagged = slices.withColumn("starts_session", starts_session)
    return flagged.withColumn(
        "session_no", F.sum("starts_session").over(visitor_window)
    )
