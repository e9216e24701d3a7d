"""Count unique visitors in sliding windows.

``F.window`` would duplicate each visit for every window containing it (88 times for the six
standard scopes) and shuffle one row per visitor and window. Instead, each scope's windows are
indexed: window n ends at ``n * slide_s``, and a visit maps to the index *range* from ``first`` to
``last``. Ranges are exploded into individual windows only after aggregating over visitors.

Approximate counts build one sketch for all visits with the same range.

Exact counts first need the union of each visitor's ranges. Windows are grouped into *blocks* of
64, and a range is encoded as one bitmask (``marks``) per block. ``bit_or`` per visitor and block
computes the union. It aggregates map-side and in constant space, so high-traffic visitors do not
cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.sketches import estimate_distinct_count, sketch_union_agg
from footfall.operators.frames import union_all
from footfall.operators.summaries import sketch_visitors
from footfall.scopes import DAY, HOUR, Scope

BLOCK_WINDOWS = 64
BLOCK_KEY = ("block", "scope_name", "slide_s")
RANGE_KEY = ("first", "last", "scope_name", "slide_s")
WINDOWS_PER_TASK = 1_000_000
# Running sums reset at this interval so that a skewed group is spread across many tasks.
RUNNING_SUM_S = 4 * HOUR


def window_counts(
    visits: DataFrame, scopes: Sequence[Scope], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, scope_name, window_end, unq_count)`` for every non-empty window.

    Each scope's ``exact`` flag selects an exact or approximate count.
    """
    exact_scopes = [scope for scope in scopes if scope.exact]
    estimated_scopes = [scope for scope in scopes if not scope.exact]
    methods = ((exact_counts, exact_scopes), (estimated_counts, estimated_scopes))
    return union_all(
        [count_fn(visits, subset, by) for count_fn, subset in methods if subset]
    )


def exact_counts(
    visits: DataFrame, scopes: Sequence[Scope], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``window_counts`` using exact counts for every scope."""
    return count_from_bitmasks(aggregate_visitor_bitmasks(visits, scopes, by), by)


def estimated_counts(
    visits: DataFrame, scopes: Sequence[Scope], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``window_counts`` using approximate counts for every scope."""
    return estimate_ranges(sketch_ranges(visits, scopes, by), by)


def explode_scopes(df: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    """Explode each row into one per scope, adding ``scope_name``, ``length_s`` and ``slide_s``."""
    if not scopes or len({scope.name for scope in scopes}) < len(scopes):
        raise ValueError("give at least one scope, and each a name of its own")
    scope_structs = [
        F.struct(
            F.lit(scope.name).alias("scope_name"),
            F.lit(scope.length_s).alias("length_s"),
            F.lit(scope.slide_s).alias("slide_s"),
        )
        for scope in scopes
    ]
    return df.select("*", F.inline(F.array(*scope_structs)))


def with_range(df: DataFrame, after: Column, until: Column) -> DataFrame:
    """Add the range of windows ending in ``(after, until]`` epoch seconds; drop empty ranges."""
    slide = F.col("slide_s")
    bounds = {"first": F.floor(after / slide) + 1, "last": F.floor(until / slide)}
    return df.withColumns(bounds).filter("first <= last")


def visit_ranges(visits: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    """Return one row per visit and scope, with the range of windows containing the visit."""
    epoch_s = F.unix_seconds("ts")
    valid_visits = visits.filter("ts IS NOT NULL AND visitor_id IS NOT NULL")
    return with_range(
        explode_scopes(valid_visits, scopes), epoch_s, epoch_s + F.col("length_s")
    )


def explode_windows(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per window, adding ``window_end``."""
    return _with_window_end(
        ranges.withColumn("window", F.explode(F.sequence("first", "last")))
    )


def split_at_midnight(ranges: DataFrame) -> DataFrame:
    """Split each range into subranges whose windows all end on the same date."""
    return _split_by_period(ranges, DAY).drop("period_number")


def _split_by_period(ranges: DataFrame, period_s: int) -> DataFrame:
    """Split each range by the period in which its windows end, adding ``period_number``."""
    slide = F.col("slide_s")
    period_number = F.col("period_number")
    periods = F.sequence(
        *[F.floor(F.col(bound) * slide / period_s) for bound in ("first", "last")]
    )
    bounds = {
        "first": F.greatest("first", F.ceil(period_number * period_s / slide)),
        "last": F.least("last", F.ceil((period_number + 1) * period_s / slide) - 1),
    }
    subranges = ranges.withColumn("period_number", F.explode(periods)).withColumns(
        bounds
    )
    return subranges.filter("first <= last")


def sum_ranges(
    counts: DataFrame, by: Sequence[str] = (), many_groups: bool = False
) -> DataFrame:
    """Sum the positive ``count`` of all ranges containing each window into ``unq_count``.

    With few groups, map-side aggregation does most of the work. With ``many_groups`` it is
    ineffective, so the ranges are shuffled instead and exploded only after they are summed.
    """
    if not many_groups:
        return _aggregate_per_window(explode_windows(counts), by, F.sum("count"))
    windows = explode_windows(_running_sums(counts, by))
    return windows.select(*by, "scope_name", "window_end", "unq_count")


def _running_sums(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return non-overlapping ranges, each with the ``unq_count`` shared by all its windows.

    Uses a running sum of deltas per group: each range adds its count at ``first`` and subtracts
    it at ``last + 1``.
    """
    partition_cols = [*by, "slide_s", "period_number"]
    # Set the partition count explicitly: AQE would size partitions by the unexploded ranges.
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deltas = (
        _split_by_period(counts, RUNNING_SUM_S)
        .repartition(num_partitions, *partition_cols)
        .selectExpr("*", "stack(2, first, count, last + 1, -count) AS (window, step)")
    )
    running_window = Window.partitionBy(*partition_cols, "scope_name").orderBy("first")
    running_cols = {
        "last": F.lead("first").over(running_window) - 1,
        "unq_count": F.sum("unq_count").over(running_window),
    }
    return (
        _aggregate_per_window(_with_window_end(deltas), partition_cols, F.sum("step"))
        .withColumn("first", F.floor(F.unix_seconds("window_end") / F.col("slide_s")))
        .withColumns(running_cols)
        .filter("unq_count > 0")
    )


def sketch_ranges(
    visits: DataFrame, scopes: Sequence[Scope], by: Sequence[str] = ()
) -> DataFrame:
    """Build a visitor ``sketch`` for each range."""
    return sketch_visitors(visit_ranges(visits, scopes), [*RANGE_KEY, *by]).drop(
        "visits"
    )


def estimate_ranges(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate each window's unique visitors by merging the sketches of ranges containing it."""
    return _aggregate_per_window(
        explode_windows(sketches),
        by,
        estimate_distinct_count(sketch_union_agg("sketch")),
    )


def with_window_bitmasks(visits: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    """Return one row per visit, scope and overlapping ``block``, with its bitmask in ``marks``."""
    blocks = F.sequence(
        *[F.floor(F.col(bound) / BLOCK_WINDOWS) for bound in ("first", "last")]
    )
    trailing_zeros = f"int(greatest(first - block * {BLOCK_WINDOWS}, 0))"
    leading_zeros = f"int(greatest((block + 1) * {BLOCK_WINDOWS} - 1 - last, 0))"
    bitmask = F.expr(
        f"shiftleft(-1L, {trailing_zeros}) & shiftrightunsigned(-1L, {leading_zeros})"
    )
    ranges = visit_ranges(visits, scopes)
    return ranges.withColumn("block", F.explode(blocks)).withColumn("marks", bitmask)


def aggregate_visitor_bitmasks(
    visits: DataFrame, scopes: Sequence[Scope], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per visitor and block, with a bitmask of the windows the visitor is in."""
    bitmasks = with_window_bitmasks(visits, scopes)
    return bitmasks.groupBy(*BLOCK_KEY, *by, "visitor_id").agg(
        F.bit_or("marks").alias("marks")
    )


def count_from_bitmasks(bitmasks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows with each window's bit set, as ``unq_count``.

    Identical bitmasks are grouped first so that each is unpacked only once.
    """
    windows = (
        bitmasks.groupBy(*BLOCK_KEY, *by, "marks")
        .count()
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_WINDOWS - 1))))
        .filter(F.bit_get("marks", "bit") == 1)
        .withColumn("window", F.col("block") * BLOCK_WINDOWS + F.col("bit"))
    )
    return _aggregate_per_window(_with_window_end(windows), by, F.sum("count"))


def block_start() -> Column:
    """Return the end timestamp of a block's first window."""
    return F.timestamp_seconds(F.col("block") * BLOCK_WINDOWS * F.col("slide_s"))


def pivot_counts(
    counts: DataFrame, pivot_col: str, values: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Pivot on ``pivot_col`` to one row per window and one count column per value (0 if absent)."""
    count_cols = [
        F.sum(F.when(F.col(pivot_col) == value, F.col("unq_count")).otherwise(0)).alias(
            value
        )
        for value in values
    ]
    return counts.groupBy("window_end", *by).agg(*count_cols)


def generate_windows(
    spark: SparkSession, scope: Scope, after: int, until: int
) -> DataFrame:
    """Return ``(scope_name, window_end)`` of windows ending in ``(after, until]`` epoch seconds."""
    first = after // scope.slide_s + 1
    last = until // scope.slide_s
    num_partitions = max(last - first, 0) // WINDOWS_PER_TASK + 1
    return spark.range(
        first, max(first, last + 1), numPartitions=num_partitions
    ).select(
        F.lit(scope.name).alias("scope_name"),
        F.timestamp_seconds(F.col("id") * scope.slide_s).alias("window_end"),
    )


def with_empty_windows(counts: DataFrame, windows: DataFrame) -> DataFrame:
    """Left join ``windows`` to ``counts``, filling missing counts with 0."""
    return windows.join(counts, ["scope_name", "window_end"], "left").fillna(
        {"unq_count": 0}
    )


def window_start(length_s: Column | int) -> Column:
    return F.timestamp_seconds(F.unix_seconds("window_end") - length_s).alias(
        "window_start"
    )


def _with_window_end(df: DataFrame) -> DataFrame:
    window_end = F.timestamp_seconds(F.col("window") * F.col("slide_s"))
    return df.withColumn("window_end", window_end)


def _aggregate_per_window(
    df: DataFrame, by: Sequence[str], count_expr: Column
) -> DataFrame:
    return df.groupBy(*by, "scope_name", "window_end").agg(
        count_expr.alias("unq_count")
    )
