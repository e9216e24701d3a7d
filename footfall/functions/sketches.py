"""Mergeable theta sketches for approximate distinct visitor counts.

A sketch retains the ``2 ** precision`` smallest hashes of a set, so smaller sets are counted
exactly. Estimates depend only on the set, and are unaffected by row order, partitioning,
micro-batch boundaries or task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# At most 32 KiB per stored sketch, with a relative standard error of 1.6%.
PRECISION = 12


def visitor_hash() -> Column:
    """Hash ``visitor_id`` for use as sketch input.

    Sketches ignore empty strings, so hashing ensures that an empty ID is still counted.
    """
    return F.xxhash64("visitor_id").alias("visitor_hash")


def visitor_sketch_agg(precision: int = PRECISION) -> Column:
    """Aggregate the non-null values of ``visitor_hash`` into a sketch."""
    return F.theta_sketch_agg("visitor_hash", precision)


def sketch_union_agg(sketch: Column | str, precision: int = PRECISION) -> Column:
    """Aggregate a column of sketches into their union."""
    return F.theta_union_agg(sketch, precision)


def union(a: Column | str, b: Column | str, precision: int = PRECISION) -> Column:
    return F.theta_union(a, b, precision)


def intersection(a: Column | str, b: Column | str) -> Column:
    return F.theta_intersection(a, b)


def estimate_distinct_count(sketch: Column | str) -> Column:
    return F.theta_sketch_estimate(sketch)
