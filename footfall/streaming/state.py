"""Stateful transforms that detect new keys and values in each micro-batch.

They use streaming aggregations rather than ``dropDuplicates`` because partial aggregation before
the shuffle mitigates skew: a visitor or duplicate row that makes up a third of the input does not
overload one task. Aggregations emit totals rather than deltas, so each row is tagged with the
timestamp of the micro-batch that read it. Spark checkpoints that timestamp, so a replayed batch
identifies exactly the same rows as new.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from footfall.functions.utc import period_number
from footfall.operators.frames import union_all
from footfall.operators.windows import RANGE_KEY, explode_scopes, with_range
from footfall.scopes import HOUR, MINUTE, Scope

# Minimum period length and maximum number of values for using one fixed state slot per value.
MIN_SLOT_S = 5 * MINUTE
MAX_SLOTS = 288

# Visits are stored twice for up to half of a default span, but at most an eighth of a long one.
LONG_SPAN_FACTOR = 4

# Maps each measure name to its filter condition. A row may count towards multiple measures.
Measures = Mapping[str, Column] | None


class Rollup(NamedTuple):
    """An extra group, labeled ``total``, that aggregates all groups of a string ``column``."""

    column: str
    total: str


def with_state_expiry(
    stream: DataFrame, expires_at: Column, max_lead_s: int, lateness_s: int | None
) -> DataFrame:
    """Add a watermark so a key can be evicted once event time is ``lateness_s`` past its expiry.

    ``expires_at`` must be determined by the key and be at most ``max_lead_s`` after the row's
    event time.
    """
    if lateness_s is None:
        return stream
    expiry_df = stream.withColumn("expires_at", expires_at)
    return expiry_df.withWatermark("expires_at", f"{max_lead_s + lateness_s} seconds")


def deduplicate_by_key(
    stream: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Emit each key once, in the first micro-batch containing it, with that batch's aggregates."""
    is_new = (F.min("batch_ms") == F.max("batch_ms")).alias("is_new")
    tagged_df = stream.withColumn("batch_ms", _batch_ms())
    return (
        _group_with_expiry(tagged_df, keys)
        .agg(is_new, *extra_aggs)
        .filter("is_new")
        .drop("is_new")
    )


def track_distinct_values(
    stream: DataFrame,
    keys: Sequence[str],
    value: Column,
    n_values: int,
    period_s: int = 0,
    measures: Measures = None,
    rollup: Rollup | None = None,
    end_s: Column | None = None,
) -> DataFrame:
    """Return the previously seen (``earlier``) and ``new`` values of each key in a micro-batch.

    Both are sorted arrays of distinct integers in ``[0, n_values)``. With ``period_s``, values are
    sequential indexes of the period of that length containing ``ts``, so they recur across batches.

    For periods of many minutes, each value gets a fixed slot that records its first batch. Slots
    never grow but take twice as long to update. Otherwise, a value takes eight bytes in total for
    all batches that see it during its period, plus eight per batch that sees it at any other time.

    With ``measures``, the result has one row per key and ``measure``. A ``rollup`` over one of the
    keys adds rows for the total. It requires ``end_s``, the end of the key's last period in epoch
    seconds, which must be determined by the other keys. Either option disables slots.
    """
    stream = stream.withColumn("value", value)
    if period_s >= MIN_SLOT_S and n_values <= MAX_SLOTS and not (measures or rollup):
        return _track_values_in_slots(stream, keys, n_values)
    return _track_values_in_set(
        stream, keys, n_values, _is_in_current_period(period_s), measures, rollup, end_s
    )


def _track_values_in_slots(
    stream: DataFrame, keys: Sequence[str], n_values: int
) -> DataFrame:
    slots_sql = ", ".join(
        f"min(if(value = {value}, batch_ms, NULL))" for value in range(n_values)
    )

    def select_values(is_new: bool) -> Column:
        def value_if_matching(first_batch_ms: Column, value: Column) -> Column:
            return F.when((first_batch_ms == _batch_ms()) == is_new, value.cast("long"))

        return F.array_compact(F.transform("first_batches", value_if_matching))

    return (
        _group_with_expiry(stream.withColumn("batch_ms", _batch_ms()), keys)
        .agg(F.expr(f"array({slots_sql})").alias("first_batches"))
        .withColumns(
            {"earlier": select_values(is_new=False), "new": select_values(is_new=True)}
        )
        .drop("first_batches")
    )


def _track_values_in_set(
    stream: DataFrame,
    keys: Sequence[str],
    n_values: int,
    is_current: Column,
    measures: Measures,
    rollup: Rollup | None,
    end_s: Column | None,
) -> DataFrame:
    # Pack the value and as much of the batch timestamp as fits into one 64-bit integer.
    batch_tag = (_batch_ms() % ((2**63 - 1) // n_values - 1) + 1) * n_values
    # Current-period values arrive in order, so only the highest can be new and no tag is needed.
    tracking_cols = {
        "entry": F.col("value") + F.when(is_current, 0).otherwise(batch_tag),
        "current": F.when(
            is_current, F.struct("value", (-_batch_ms()).alias("earliness"))
        ),
    }
    new_current_value = F.when(
        F.col("current.earliness") == -_batch_ms(), F.col("current.value")
    )

    def unpack_values(entries: Column) -> Column:
        return F.array_distinct(F.transform(entries, lambda entry: entry % n_values))

    def is_from_earlier_batch(entry: Column) -> Column:
        return (entry - entry % n_values != batch_tag) & ~entry.eqNullSafe(
            new_current_value
        )

    tagged_df = stream.withColumns(tracking_cols)
    if rollup:
        state_df = _aggregate_with_rollup(
            tagged_df, keys, measures, rollup, is_over=end_s * 1000 <= _batch_ms()
        )
    else:
        state_df = _aggregate_per_measure(tagged_df, keys, measures, _set_aggregates)
    return (
        state_df.withColumn(
            "earlier",
            F.sort_array(unpack_values(F.filter("entries", is_from_earlier_batch))),
        )
        .withColumn(
            "new",
            F.sort_array(F.array_except(unpack_values(F.col("entries")), "earlier")),
        )
        .drop("entries", "current")
    )


def _set_aggregates(condition: Column) -> list[Column]:
    entry, current = (F.when(condition, F.col(name)) for name in ("entry", "current"))
    return [F.collect_set(entry).alias("entries"), F.max(current).alias("current")]


def _aggregate_per_measure(
    stream: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    build_aggs: Callable[[Column], list[Column]],
) -> DataFrame:
    """Aggregate the rows that match each measure's condition, per key and ``measure``.

    ``collect_set`` makes each task sort all its rows. To avoid duplicating the input per measure,
    all measures share one state row and are exploded after aggregation.
    """
    if not measures:
        return _group_with_expiry(stream, keys).agg(*build_aggs(F.lit(True)))
    measure_structs = [
        F.struct(F.lit(name).alias("measure"), *build_aggs(condition))
        for name, condition in measures.items()
    ]
    state_df = _group_with_expiry(stream, keys).agg(
        F.array(*measure_structs).alias("measures")
    )
    return state_df.select(*keys, F.inline("measures"))


def _aggregate_with_rollup(
    tagged_df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    rollup: Rollup,
    is_over: Column,
) -> DataFrame:
    """Aggregate ``entries`` and ``current`` for each group and for the rollup total.

    The total's state row also stores its values per group in ``parts``. Once a key's last period
    has ended (``is_over``), as in a backlog, rows are routed only to the total and need not be
    duplicated. Until then, each group is counted in its own state row, where current-period values
    need no batch tag, and ``parts`` only marks its values as already seen for late-arriving rows.
    """
    group_col = F.col(rollup.column)
    total_label = F.lit(rollup.total)
    part_cols = {
        "part_of": group_col,
        "part": F.when(is_over, F.col("entry")).otherwise(F.col("value")),
    }
    target_groups = F.when(is_over, F.array(total_label)).otherwise(
        F.array(total_label, group_col)
    )
    routed_df = tagged_df.withColumns(part_cols).withColumn(
        rollup.column, F.explode(target_groups)
    )
    # A group with the same name as the total is treated as the total.
    is_part = (group_col == total_label) & ~F.col("part_of").eqNullSafe(total_label)

    def build_rollup_aggs(condition: Column) -> list[Column]:
        parts = F.collect_set(F.when(condition & is_part, F.struct("part_of", "part")))
        return [*_set_aggregates(condition), F.sort_array(parts).alias("parts")]

    row_state = F.array(F.struct(rollup.column, "entries", "current"))
    expanded_states = F.concat(
        row_state, _split_by_group(F.col("parts"), rollup.column)
    )
    state_df = _aggregate_per_measure(routed_df, keys, measures, build_rollup_aggs)
    other_cols = state_df.drop(rollup.column, "entries", "current", "parts").columns
    return state_df.select(
        *other_cols, F.inline(F.when(is_over, expanded_states).otherwise(row_state))
    )


def _split_by_group(parts: Column, col_name: str) -> Column:
    """Split sorted parts into one ``(<col_name>, entries, current)`` per group, in linear time."""

    def index_if_group_start(part: Column, index: Column) -> Column:
        is_same_group = part["part_of"].eqNullSafe(F.get(parts, index - 1)["part_of"])
        return F.when((index == 0) | ~is_same_group, index)

    def build_group_struct(start: Column, next_start: Column) -> Column:
        group_parts = F.slice(
            parts, start + 1, F.coalesce(next_start, F.size(parts)) - start
        )
        fields = group_parts[0]["part_of"].alias(col_name), group_parts["part"].alias(
            "entries"
        )
        return F.struct(*fields, F.lit(None).alias("current"))

    group_starts = F.array_compact(F.transform(parts, index_if_group_start))
    return F.zip_with(group_starts, F.array_remove(group_starts, 0), build_group_struct)


def compute_window_increments(
    visits: DataFrame,
    scopes: Sequence[Scope],
    lateness_s: int | None,
    by: Sequence[str] = (),
    measures: Measures = None,
    rollup: Rollup | None = None,
    long_spans: bool = False,
) -> DataFrame:
    """Return ``(*RANGE_KEY, *by, ts)``: the window ranges where a visit at ``ts`` adds a visitor.

    Each visitor is added to a window exactly once over the stream's lifetime, even if visits arrive
    out of order. A window's exact count is therefore the number of ranges that contain it.

    With ``measures``, this holds for each value of an additional ``measure`` column. With a
    ``rollup`` over one of the ``by`` columns, it also holds for the total.

    State is bucketed into time spans, and a visit is stored once per span in which any of its
    windows end. ``long_spans`` reduces this duplication. It is ignored if ``lateness_s`` is set,
    because state is evicted only one whole span at a time.
    """
    long_spans = long_spans and lateness_s is None
    visits = visits.filter("ts IS NOT NULL AND visitor_id IS NOT NULL")
    # Scopes of up to 30 minutes share state. Longer ones get their own, at a coarser granularity.
    span_lengths = sorted({_span_s(scope) for scope in scopes})
    scope_groups = [
        [scope for scope in scopes if _span_s(scope) == span_s]
        for span_s in span_lengths
    ]
    range_dfs = [
        _compute_span_increments(
            visits, scope_group, lateness_s, by, measures, rollup, long_spans
        )
        for scope_group in scope_groups
    ]
    return union_all(range_dfs)


def _compute_span_increments(
    visits: DataFrame,
    scopes: Sequence[Scope],
    lateness_s: int | None,
    by: Sequence[str],
    measures: Measures,
    rollup: Rollup | None,
    long_spans: bool,
) -> DataFrame:
    """Compute window increments for scopes that share a span length.

    Each state row holds one visitor's visit times for the windows that end in one span.
    """
    span_s = _span_s(scopes[0]) * (LONG_SPAN_FACTOR if long_spans else 1)
    lookback_s = max(scope.length_s for scope in scopes)
    period_s = math.gcd(
        span_s, *[s for scope in scopes for s in (scope.length_s, scope.slide_s)]
    )
    span_start = F.col("span").cast("long") * span_s

    def to_epoch_seconds(col_name: str) -> Column:
        return span_start - lookback_s + F.col(col_name) * period_s

    period_start = period_number("ts", period_s) * period_s
    spans = F.sequence(
        F.floor((period_start + 1) / span_s),
        F.floor((period_start + lookback_s) / span_s),
    )
    if long_spans:
        # Use a different key type so Spark rejects checkpoints written with default-length spans.
        spans = spans.cast("array<int>")
    exploded_df = visits.withColumn("span", F.explode(spans))
    exploded_df = with_state_expiry(
        exploded_df,
        F.timestamp_seconds(span_start + span_s),
        lookback_s + span_s,
        lateness_s,
    )
    period_index = F.floor((period_start - span_start + lookback_s) / period_s)
    keys = ["span", *by, "visitor_id"]
    n_values = (span_s + lookback_s) // period_s
    state_df = track_distinct_values(
        exploded_df,
        keys,
        period_index,
        n_values,
        period_s,
        measures,
        rollup,
        span_start + span_s,
    )
    new_visits = _with_adjacent_values(state_df)

    # Of the windows containing a new visit, skip the leading ones that also contain the previous
    # visit and the trailing ones already counted for a later visit. The visitor is new to the rest.
    visit_time = to_epoch_seconds("value")
    window_length = F.col("length_s")
    lower_bound = F.greatest(
        visit_time, to_epoch_seconds("previous") + window_length, span_start - 1
    )
    upper_bound = F.least(
        visit_time + window_length,
        to_epoch_seconds("next_earlier"),
        span_start + span_s - 1,
    )
    ranges = with_range(explode_scopes(new_visits, scopes), lower_bound, upper_bound)
    group_cols = [*by, "measure"] if measures else by
    return ranges.select(
        *RANGE_KEY, *group_cols, F.timestamp_seconds(visit_time).alias("ts")
    )


def _with_adjacent_values(state_df: DataFrame) -> DataFrame:
    """Explode to one row per new ``value``, with its adjacent values.

    ``previous`` is the next lower value from any batch. ``next_earlier`` is the next higher value
    seen in an earlier batch.
    """
    tagged_values = F.sort_array(
        F.concat(
            F.transform("earlier", lambda v: 2 * v),
            F.transform("new", lambda v: 2 * v + 1),
        )
    )
    new_ranks = F.array_compact(
        F.transform(tagged_values, lambda v, i: F.when(v % 2 == 1, i))
    )
    rank = F.col("rank")
    return (
        state_df.withColumn("all", F.sort_array(F.concat("earlier", "new")))
        .select("*", F.posexplode(new_ranks).alias("rank_in_new", "rank"))
        .withColumns(
            {
                "value": F.get("all", rank),
                "previous": F.get("all", rank - 1),
                "next_earlier": F.get("earlier", rank - F.col("rank_in_new")),
            }
        )
    )


def _span_s(scope: Scope) -> int:
    return max(HOUR, 2 * scope.length_s)


def _group_with_expiry(stream: DataFrame, keys: Sequence[str]) -> GroupedData:
    expiry_cols = ["expires_at"] if "expires_at" in stream.columns else []
    return stream.groupBy(*keys, *expiry_cols)


def _is_in_current_period(period_s: int) -> Column:
    """Return whether a row's ``ts`` falls in the same period as its batch timestamp."""
    if not period_s:
        return F.lit(False)
    return period_number("ts", period_s) == F.floor(_batch_ms() / (1000 * period_s))


def _batch_ms() -> Column:
    return F.unix_millis(F.current_timestamp())
