"""Order-dependent transformations for groups that are too large for one task.

A window function sorts each group in a single task. These operators instead split a group into
contiguous range buckets (stretches), process each bucket separately, and pass only a one-row
summary per bucket to the next coarser level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.frames import union_all
from footfall.scratch import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top ``places`` rows per group, with a 1-based rank in ``place``.

    Spark turns a filter on ``row_number`` into a limit on both sides of the shuffle, so each task
    shuffles only its local top rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= places)


def consecutive_pairs(
    df: DataFrame, keys: Sequence[str], bucket_levels: Sequence[Sequence[Column]]
) -> DataFrame:
    """Return ``(*keys, previous, item)`` for adjacent rows in each group, ordered by ``item``.

    ``bucket_levels`` lists the bucket keys from finest to coarsest. Each level is a list of
    expressions that must be monotonically non-decreasing in ``item``.
    """
    runs = df.select(*keys, "item", F.col("item").alias("last_item"))
    pairs = []
    for bucket_keys in (*bucket_levels, ()):
        window = Window.partitionBy(*keys, *bucket_keys).orderBy("item")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        lagged = runs.select(
            *keys,
            F.lag("last_item").over(window).alias("previous"),
            "item",
            F.last("last_item").over(full_window).alias("last_item"),
        )
        pairs.append(lagged.filter(F.col("previous").isNotNull()).drop("last_item"))
        runs = lagged.filter(F.col("previous").isNull()).drop("previous")
    return union_all(pairs)


def aggregate_in_order(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    columns: Sequence[str],
    *extra_aggs: Column,
    stretch_bits: Sequence[int] = (12, 14),
) -> DataFrame:
    """Aggregate by group and integer ``position``, adding running maxima and any extra aggregates.

    Each of ``columns`` holds its maximum at that position, and ``earlier_<column>`` its maximum
    over all lower positions. A bucket spans ``2 ** stretch_bits[0]`` positions, a next-level bucket
    ``2 ** stretch_bits[1]`` times as many, and so on. Bucketing requires a second scan of
    ``columns``, which shuffles only the bucket summaries. Coarser levels are derived from those.
    """
    maxima = [F.max(name).alias(name) for name in columns]
    positions = df.groupBy(*keys, position.alias("position")).agg(*maxima, *extra_aggs)
    if not stretch_bits:
        return _with_running_maxima(positions, keys, columns)

    bits, *coarser_bits = stretch_bits
    earlier_cols = [f"earlier_{name}" for name in columns]
    summaries = df.groupBy(*keys, F.shiftright(position, bits).alias("stretch")).agg(
        *maxima
    )
    summaries = materialize(summaries) if coarser_bits else summaries
    prior_bucket_maxima = aggregate_in_order(
        summaries, keys, F.col("stretch"), columns, stretch_bits=coarser_bits
    ).select(
        *keys,
        F.col("position").alias("stretch"),
        F.struct(*earlier_cols).alias("carried"),
    )
    bucketed = positions.withColumn("stretch", F.shiftright("position", bits))
    return (
        _with_running_maxima(bucketed, [*keys, "stretch"], columns)
        .join(prior_bucket_maxima, [*keys, "stretch"])
        .withColumns(
            {name: F.greatest(name, f"carried.{name}") for name in earlier_cols}
        )
        .drop("stretch", "carried")
    )


def _with_running_maxima(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {f"earlier_{name}": F.max(name).over(window) for name in columns}
    )
