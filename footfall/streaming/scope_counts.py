"""Running unique visitor counts for all windows of a scope, both open and closed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import scopes, sql
from footfall.functions.sketches import sketch_union_agg
from footfall.operators.visits import visits_from_messages
from footfall.operators.windows import (
    RANGE_KEY,
    estimate_ranges,
    sketch_ranges,
    split_at_midnight,
    sum_ranges,
    window_start,
)
from footfall.scopes import Scope
from footfall.session import new_work_dir
from footfall.sinks.daily import with_day
from footfall.sources.tables import VISIT_MESSAGES
from footfall.streaming.runner import (
    UNTIL_CAUGHT_UP,
    RunningJob,
    StreamOptions,
    start_append_job,
    make_sum_transform,
)
from footfall.streaming.state import Measures, Rollup, compute_window_increments


def start_window_counts(
    visits: DataFrame,
    scope: Scope,
    folder: str,
    options: StreamOptions = UNTIL_CAUGHT_UP,
    by: Sequence[str] = (),
    measures: Measures = None,
    rollup: Rollup | None = None,
    long_spans: bool = False,
    many_groups: bool = False,
) -> RunningJob:
    """Maintain ``(*by, scope_name, window_end, unq_count)`` for every non-empty window.

    Each micro-batch appends only increments, never visitor IDs. Exact scopes append the number of
    new visitors per window range. Approximate scopes append sketches, which need no streaming
    state. Increments are aggregated per day during compaction and on read.

    ``measures`` are named filter conditions on the visits. Each is counted separately and labeled
    in an additional ``measure`` column. A ``rollup`` adds a total over one of the ``by`` columns.
    Both require an exact scope.

    ``long_spans`` (see ``compute_window_increments``) and ``many_groups`` (see ``sum_ranges``) tune
    the performance of exact scopes and do not affect the result.
    """
    if (measures or rollup) and not scope.exact:
        raise ValueError("measures and a rollup need an exact scope")
    group_cols = [*by, "measure"] if measures else by

    def split_by_day(ranges: DataFrame) -> DataFrame:
        first_window_end = F.timestamp_seconds(F.col("first") * scope.slide_s)
        return with_day(split_at_midnight(ranges), first_window_end)

    def count_ranges(ranges: DataFrame) -> DataFrame:
        return split_by_day(ranges.groupBy(*RANGE_KEY, *group_cols).count())

    def build_sketches(batch_df: DataFrame) -> DataFrame:
        return split_by_day(sketch_ranges(batch_df, [scope], by))

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy("day", *RANGE_KEY, *by).agg(
            sketch_union_agg("sketch").alias("sketch")
        )

    if scope.exact:
        ranges = compute_window_increments(
            visits, [scope], options.lateness_s, by, measures, rollup, long_spans
        )
        job = start_append_job(
            ranges, folder, options, count_ranges, make_sum_transform("count")
        )
        return job.presenting(
            lambda counts: sum_ranges(counts, group_cols, many_groups), "window_end"
        )
    job = start_append_job(visits, folder, options, build_sketches, merge_sketches)
    return job.presenting(lambda sketches: estimate_ranges(sketches, by), "window_end")


def compute_topic_window_counts(
    spark: SparkSession, data_dir: str, scope: Scope, folder: str | None = None
) -> DataFrame:
    """Stream the visit topic and return the bounds and visitor count of each window of a scope."""
    folder = folder or new_work_dir(spark, "scope")
    visits = visits_from_messages(VISIT_MESSAGES.stream(spark, data_dir))
    counts = start_window_counts(visits, scope, folder).result()
    return counts.select(
        "scope_name", window_start(scope.length_s), "window_end", "unq_count"
    )


def visitors_last_5_seconds(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the exact unique visitors of the last 5 seconds, every second."""
    return compute_topic_window_counts(spark, data_dir, scopes.LAST_5_SECONDS, folder)


def visitors_last_1_minute(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream exact unique visitor counts over a 1-minute window sliding every 5 seconds."""
    return compute_topic_window_counts(spark, data_dir, scopes.LAST_1_MINUTE, folder)


def visitors_last_5_minutes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream exact unique visitor counts over a 5-minute window sliding every minute."""
    return compute_topic_window_counts(spark, data_dir, scopes.LAST_5_MINUTES, folder)


def visitors_last_30_minutes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream exact unique visitor counts over a 30-minute window sliding every minute."""
    return compute_topic_window_counts(spark, data_dir, scopes.LAST_30_MINUTES, folder)


def visitors_last_1_hour(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream approximate unique visitor counts over a 1-hour window sliding every 5 minutes."""
    return compute_topic_window_counts(spark, data_dir, scopes.LAST_1_HOUR, folder)


def visitors_last_1_day(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream approximate unique visitor counts over a 24-hour window sliding every hour."""
    return compute_topic_window_counts(spark, data_dir, scopes.LAST_1_DAY, folder)


def exact_visitors_last_1_hour(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream exact unique visitor counts over a 1-hour window. Requires per-visitor state."""
    return compute_topic_window_counts(
        spark, data_dir, scopes.LAST_1_HOUR.exactly(), folder
    )


def exact_visitors_last_1_day(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream exact unique visitor counts over a 24-hour window. Requires per-visitor state."""
    return compute_topic_window_counts(
        spark, data_dir, scopes.LAST_1_DAY.exactly(), folder
    )


def _window_counts_sql(scope_name: str) -> str:
    return f"""WITH {sql.VISITS}, {sql.SCOPES}
SELECT scope_name, window_end - to_seconds(length_s) AS window_start, window_end,
    count(DISTINCT visitor_id) AS unq_count
FROM (
    SELECT *, {sql.window_ends("ts", "length_s", "slide_s")}
    FROM visits, scopes WHERE scope_name = '{scope_name}'
)
GROUP BY ALL"""


LAST_5_SECONDS_SQL = _window_counts_sql("last 5 seconds")
LAST_1_MINUTE_SQL = _window_counts_sql("last 1 minute")
LAST_5_MINUTES_SQL = _window_counts_sql("last 5 minutes")
LAST_30_MINUTES_SQL = _window_counts_sql("last 30 minutes")
LAST_1_HOUR_SQL = _window_counts_sql("last 1 hour")
LAST_1_DAY_SQL = _window_counts_sql("last 1 day")
