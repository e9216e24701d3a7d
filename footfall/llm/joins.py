"""Salted joins for skewed data, where a few hot keys account for many of the rows."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Hot keys are split into salt buckets (lanes) of the average partition size, within these bounds.
MIN_LANE_ROWS, MAX_LANE_ROWS = 100, 10_000
# Limits how many keys are collected and broadcast. Any other key has under 1/10,000 of all rows.
MAX_HOT_KEYS = 10_000


def target_partition_size(
    spark: SparkSession, total: int | None, min_size: int, max_size: int
) -> int:
    """Divide ``total`` by the shuffle partition count and clamp to ``[min_size, max_size]``."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max((total or 0) // n_partitions, min_size), max_size)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    how: str = "inner",
    rows_per_lane: int = MAX_LANE_ROWS,
) -> DataFrame:
    """Inner- or left-join ``df`` to a ``lookup`` table with one row per key, salting hot keys.

    ``key_counts`` has two columns: the join key and its approximate row count in ``df``. It should
    be materialized, as it is read eagerly. A key is hot if it has more rows than the average
    shuffle partition, or more than ``rows_per_lane``. Its rows are salted by source partition id,
    and its ``lookup`` row is replicated to every salt bucket. The counts never affect the result.
    """
    return make_salted_joiner(key_counts, rows_per_lane)(df, lookup, how)


def make_salted_joiner(
    key_counts: DataFrame, rows_per_lane: int = MAX_LANE_ROWS
) -> Callable[[DataFrame, DataFrame, str], DataFrame]:
    """Find the hot keys once and return ``salted_join`` as a function of ``(df, lookup, how)``."""
    spark, (join_key, count_col) = key_counts.sparkSession, key_counts.columns
    total_rows, max_count = key_counts.agg(F.sum(count_col), F.max(count_col)).first()
    bucket_size = target_partition_size(spark, total_rows, MIN_LANE_ROWS, rows_per_lane)
    if (max_count or 0) <= bucket_size:
        return lambda df, lookup, how: df.join(lookup, join_key, how)
    top_keys = (
        key_counts.filter(F.col(count_col) > bucket_size)
        .orderBy(F.desc(count_col))
        .limit(MAX_HOT_KEYS)
    )
    bucket_counts = dict(
        top_keys.select(
            F.xxhash64(join_key), F.ceil(F.col(count_col) / bucket_size)
        ).collect()
    )

    # Use a literal, because a DataFrame created from a list runs through Python on the executors.
    bucket_map = F.from_json(F.lit(json.dumps(bucket_counts)), "MAP<STRING, INT>").cast(
        "MAP<BIGINT, INT>"
    )
    hot_keys = spark.range(1, numPartitions=1).select(
        F.explode(bucket_map).alias("hot_key", "lanes")
    )
    n_buckets = F.coalesce("lanes", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged = df.join(
            F.broadcast(hot_keys), F.xxhash64(join_key) == F.col("hot_key"), "left"
        )
        return tagged.select(*df.columns, salt.alias("lane"))

    def join(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        salted = with_salt(df, F.spark_partition_id() % n_buckets)
        replicated = with_salt(lookup, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
        return salted.join(replicated, [join_key, "lane"], how).drop("lane")

    return join
