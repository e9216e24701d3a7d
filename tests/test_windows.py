import math
import random
from collections import defaultdict
from datetime import datetime
from functools import partial

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.functions.clients import visitor_id
from footfall.operators.visits import visits_from_messages
from footfall.operators.windows import (
    exact_counts,
    with_window_bitmasks,
    sum_ranges,
    window_counts,
)
from footfall.plans.counts import compute_count_series, compute_sliding_counts
from footfall.scopes import LAST_5_SECONDS, LAST_30_MINUTES, SCOPES, Scope
from footfall.sinks.daily import with_day
from footfall.sources.tables import VISIT_MESSAGES, stream_parquet
from footfall.streaming.runner import UNTIL_CAUGHT_UP, start_append_job
from footfall.streaming.state import compute_window_increments
from tests.support import (
    add_parquet_file,
    assert_df_equal,
    at,
    make_df,
    collect_rows,
    make_visits_df,
)


def compute_reference_window_counts(visits, scopes):
    visitors_by_window = defaultdict(set)
    for epoch_s, visitor in visits:
        if epoch_s is not None and visitor is not None:
            for scope in scopes:
                floor_s = math.floor(epoch_s / scope.slide_s) * scope.slide_s
                for end in range(
                    floor_s, floor_s + scope.length_s + scope.slide_s, scope.slide_s
                ):
                    if end - scope.length_s <= epoch_s < end:
                        visitors_by_window[scope.name, at(end)].add(visitor)
    return {(*window, len(visitors)) for window, visitors in visitors_by_window.items()}


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    visits=st.lists(
        st.tuples(
            st.none()
            | st.integers(-1200, 1200).map(lambda quarter_seconds: quarter_seconds / 4),
            st.sampled_from([None, "", "a", "A", "b"]),
        ),
        min_size=10,
        max_size=40,
    ),
    length=st.integers(1, 200),
    slide=st.integers(1, 9),
)
@example(visits=[(-1, "a"), (62, "a"), (63, "b"), (64, "c")], length=64, slide=1)
@example(visits=[(0, "a"), (6.5, "a"), (7, "b"), (9.75, "c")], length=3, slide=10)
def test_window_counts_match_reference_for_any_length_and_slide(
    spark, visits, length, slide
):
    scopes = [
        Scope("exact", length, slide),
        Scope("sketched", length, slide, exact=False),
    ]
    counts = window_counts(make_visits_df(spark, visits), scopes)
    assert sorted(collect_rows(counts)) == sorted(
        compute_reference_window_counts(visits, scopes)
    )


def test_out_of_order_stream_counts_each_visitor_once_per_window(spark, tmp_path):
    scopes = [
        Scope("tumbling", 60, 60),
        Scope("uneven", 1700, 70),
        Scope("with gaps", 3, 10),
        Scope("week", 7 * 86400, 86400),
    ]
    rng = random.Random(4)
    boundaries = [-3600, 0, 1900, 3600, 14 * 86400]
    visits = [
        (
            rng.choice(boundaries) + rng.randint(-300, 300) / 2,
            rng.choice([None, "", "a", "b", "c"]),
        )
        for _ in range(600)
    ]
    schema = "ts TIMESTAMP, visitor_id STRING"
    for start in range(0, 600, 150):
        overlapping_batch = visits[start : start + 200]
        add_parquet_file(
            tmp_path / "in",
            [(at(s), visitor) for s, visitor in overlapping_batch],
            schema,
        )
    stream = stream_parquet(spark, tmp_path / "in", schema, files_per_batch=1)
    ranges = compute_window_increments(stream, scopes, None)
    add_day = partial(with_day, time="ts")
    job = start_append_job(ranges, tmp_path / "job", UNTIL_CAUGHT_UP, add_day)
    counts = sum_ranges(job.result().withColumn("count", F.lit(1)))
    assert sorted(collect_rows(counts)) == sorted(
        compute_reference_window_counts(visits, scopes)
    )


def test_sum_ranges_with_many_groups_matches_default(spark):
    rng, ranges = random.Random(5), []
    for name, slide in [("minutes", 60), ("uneven", 70), ("weeks", 7 * 86400)] * 100:
        first = rng.choice([-86400, 0, 43200, 86400]) // slide + rng.randint(-30, 30)
        page = rng.choice([None, "", "/a", "/A"])
        ranges.append(
            (first, first + rng.randint(0, 29), name, slide, page, rng.randint(1, 3))
        )
    schema = "first BIGINT, last BIGINT, scope_name STRING, slide_s INT, path STRING, count BIGINT"
    for rows in (ranges + ranges[:50], []):
        counts = make_df(spark, rows, schema)
        assert_df_equal(
            sum_ranges(counts, ["path"], many_groups=True), sum_ranges(counts, ["path"])
        )


def test_exact_counts_match_spark_builtin_window(spark, sample_dir):
    visits = visits_from_messages(VISIT_MESSAGES.read(spark, sample_dir))
    windows = visits.groupBy(
        F.window("ts", "30 minutes", "1 minute").end.alias("window_end")
    )
    expected = windows.agg(F.count_distinct("visitor_id").alias("unq_count"))
    assert_df_equal(
        exact_counts(visits, [LAST_30_MINUTES]).drop("scope_name"), expected
    )


def test_visit_expands_to_at_most_two_rows_per_standard_scope(spark, sample_dir):
    visits = visits_from_messages(VISIT_MESSAGES.read(spark, sample_dir)).distinct()
    fan_out = (
        with_window_bitmasks(visits, SCOPES)
        .groupBy("ts", "visitor_id", "scope_name")
        .count()
    )
    assert fan_out.agg(F.max("count")).first()[0] == 2


def test_count_series_is_zero_filled_and_includes_visits_before_start(spark):
    visits = make_visits_df(
        spark, [(100, "a"), (101, "a"), (101, "b"), (103, "a"), (110, "c")]
    )
    series = sorted(
        collect_rows(compute_count_series(visits, LAST_5_SECONDS, at(104), at(112)))
    )
    assert series == list(
        zip(map(at, range(105, 113)), [2, 2, 1, 1, 0, 0, 1, 1], strict=True)
    )


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    # The second timestamp does not exist in the session time zone: it falls in the DST gap.
    rows = [
        (datetime(1969, 12, 31, 23, 59, 59, 500_000), 1),
        (datetime(2024, 3, 10, 2, 30), 1),
    ]
    clicks = make_df(spark, rows, "clicked TIMESTAMP_NTZ, who BIGINT")
    ends = collect_rows(
        compute_sliding_counts(clicks, "clicked", "who", [(3600, 3600)]).select(
            "window_end"
        )
    )
    assert sorted(ends) == [(at(0),), (datetime.fromisoformat("2024-03-10 03:00Z"),)]


def test_separator_prevents_visitor_id_collisions(spark):
    rows = [("10.0.0.1", "1a", "X"), ("10.0.0.11", "a", "X"), (None, "-", "")]
    clients = make_df(
        spark, rows, "client_ip STRING, remote_user STRING, user_agent STRING"
    )
    assert collect_rows(clients.select(visitor_id())) == [
        ("10.0.0.11aX",),
        ("10.0.0.11aX",),
        ("null-",),
    ]
    assert clients.select(visitor_id("|")).distinct().count() == 3


@pytest.mark.parametrize("length, slide", [(0, 1), (5, 0), (5, -1), (1.5, 1)])
def test_scope_requires_positive_integer_seconds(length, slide):
    with pytest.raises(ValueError, match="positive whole seconds"):
        Scope("bad", length, slide)


def test_rejects_duplicate_scope_names(spark):
    with pytest.raises(ValueError, match="name of its own"):
        exact_counts(
            make_visits_df(spark, []), [Scope("same", 1, 1), Scope("same", 2, 1)]
        )
