"""Tree aggregation of fixed-size sketches.

Each input task emits one sketch per group. With a million tasks and few groups, a single merge
task per group is a bottleneck, so sketches are first merged in ``MERGE_BUCKETS`` salted buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.sketches import (
    PRECISION,
    estimate_distinct_count,
    sketch_union_agg,
    visitor_sketch_agg,
    visitor_hash,
)
from footfall.operators.frames import union_all

MERGE_BUCKETS = 256


def sketch_visitors(
    visits: DataFrame, by: Sequence[str] = (), precision: int = PRECISION
) -> DataFrame:
    """Return ``(*by, visits, sketch)``: the exact visit count and a visitor sketch per group."""
    hashed = visits.filter(F.col("visitor_id").isNotNull()).select(
        *by, merge_bucket(), visitor_hash()
    )
    partial_sketches = hashed.groupBy(*by, "lane").agg(
        F.count("*").alias("visits"), visitor_sketch_agg(precision).alias("sketch")
    )
    return partial_sketches.groupBy(*by).agg(
        F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"),
        sketch_union_agg("sketch", precision).alias("sketch"),
    )


def combine_counts(partial_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial counts into ``(*by, unq_count, sketch)``.

    Exact partial counts have no sketch and are summed. Approximate ones may overlap, so their
    sketches are merged instead.
    """
    sketch = F.when(F.count("sketch") > 0, sketch_union_agg("sketch"))
    count = F.coalesce(estimate_distinct_count(sketch), F.sum("unq_count"))
    return partial_counts.groupBy(*by).agg(
        count.alias("unq_count"), sketch.alias("sketch")
    )


def combine_mostly_exact_counts(
    partial_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Merge partial counts like ``combine_counts``, using a much faster plain sum for exact ones.

    Within a group, either all rows must have a sketch or none of them.
    """
    is_exact = F.col("sketch").isNull()
    exact_totals = (
        partial_counts.filter(is_exact)
        .groupBy(*by)
        .agg(F.sum("unq_count").alias("unq_count"))
    )
    return union_all(
        [exact_totals, combine_counts(partial_counts.filter(~is_exact), by)]
    )


def frequent_visitors(visits: DataFrame, share: float) -> DataFrame:
    """Return ``(visitor_id, visits, total_visits)`` for the heavy hitters.

    Includes every visitor with at least ``share`` of all visits and none below ``share / 2``. The
    error in ``visits`` is less than ``share * total_visits / 4``. These are worst-case bounds,
    not probabilistic ones.
    """
    if not 0 < share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    # A frequent-items sketch with m counters has a maximum error of 3.5 / m of the total.
    num_counters = math.ceil(3.5 / (share / 4))
    max_candidates = math.ceil(2 / share)
    partial_sketches = (
        visits.select("visitor_id", merge_bucket())
        .groupBy("lane")
        .agg(
            F.count("*").alias("visits"),
            F.expr(f"approx_top_k_accumulate(visitor_id, {num_counters})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so empty partitions do not emit empty sketches, which cannot be combined.
    combined = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("visits").alias("total_visits"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    candidates = F.expr(f"approx_top_k_estimate(sketch, {max_candidates})")
    estimates = combined.select(
        F.inline(candidates).alias("visitor_id", "visits"), "total_visits"
    )
    return estimates.filter(F.col("visits") >= F.col("total_visits") * (share * 3 / 4))


def merge_bucket() -> Column:
    """Return the row's intermediate merge bucket (``lane``), derived from its partition ID."""
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("lane")
