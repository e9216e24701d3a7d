"""Compare estimates with exact results, including on tables large enough to saturate sketches."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from footfall.operators.summaries import frequent_visitors, sketch_visitors
from footfall.plans import estimates
from footfall.plans.counts import TOTAL_VISITORS_SQL
from footfall.plans.quality import SORTED_DELAYS_SQL, arrival_delay_percentiles
from footfall.stores.sketches import EXACT_PERIOD_VISITORS_SQL, visitor_sketch_store
from footfall.streaming import scope_counts
from tests.support import assert_estimates_close, assert_df_equal, collect_rows, run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_distinct_visitors(spark, data_dir):
    estimate_df = estimates.approx_distinct_visitors(spark, data_dir)
    assert_estimates_close(estimate_df, run_sql(TOTAL_VISITORS_SQL, data_dir))


def test_hour_and_day_stream_estimates_and_error_audit(spark, data_dir):
    streamed_df = scope_counts.visitors_last_1_hour(spark, data_dir).union(
        scope_counts.visitors_last_1_day(spark, data_dir)
    )
    union_sql = (
        f"({scope_counts.LAST_1_HOUR_SQL}) UNION ALL ({scope_counts.LAST_1_DAY_SQL})"
    )
    exact_counts = run_sql(union_sql, data_dir)
    assert_estimates_close(streamed_df, exact_counts)

    audit = estimates.estimate_error_audit(spark, data_dir).toArrow()
    for column, expected in (
        ("exact_count", exact_counts),
        ("estimate", streamed_df.toArrow()),
    ):
        actual = audit.select(["scope_name", "window_end", column])
        assert_df_equal(
            actual.rename_columns({column: "unq_count"}),
            expected.drop(["window_start"]),
        )
    for *_, exact, estimate, relative_error in collect_rows(audit):
        assert relative_error == pytest.approx((estimate - exact) / exact)


def test_approx_visitors_per_page(spark, data_dir):
    estimate_df = estimates.approx_visitors_per_page(spark, data_dir)
    assert_estimates_close(
        estimate_df, run_sql(estimates.EXACT_PAGE_VISITORS_SQL, data_dir), "visitors"
    )


def test_calendar_periods_from_stored_sketches(spark, data_dir):
    exact_counts = run_sql(EXACT_PERIOD_VISITORS_SQL, data_dir)
    assert_estimates_close(
        visitor_sketch_store(spark, data_dir), exact_counts, "visitors"
    )


def test_approx_day_overlap(spark, data_dir):
    daily_visitors = run_sql(estimates.DAILY_AUDIENCES_SQL, data_dir)
    visitors_by_day = {day: set(ids) for day, ids in collect_rows(daily_visitors)}
    overlap_rows = collect_rows(estimates.approx_day_overlap(spark, data_dir))
    expected_pairs = [(a, b) for a in visitors_by_day for b in visitors_by_day if a < b]
    assert sorted(row[:2] for row in overlap_rows) == sorted(expected_pairs)
    for a, b, approx_union, approx_intersection in overlap_rows:
        exact_union = len(visitors_by_day[a] | visitors_by_day[b])
        assert approx_union == pytest.approx(exact_union, rel=0.04)
        assert approx_intersection == pytest.approx(
            len(visitors_by_day[a] & visitors_by_day[b]), abs=0.03 * exact_union
        )


def test_day_overlap_with_cardinality_far_above_sketch_capacity(spark):
    visits_df = spark.range(600_000).selectExpr(
        "timestamp_seconds(id div 200000 * 86400) AS ts",
        "string(id % 200000 + id div 200000 * 100000) AS visitor_id",
    )
    sizes = [
        row[2:]
        for row in sorted(collect_rows(estimates.estimate_daily_overlap(visits_df)))
    ]
    expected = [(300_000, 100_000), (400_000, 0), (300_000, 100_000)]
    assert sizes == [pytest.approx(pair, abs=9000) for pair in expected]


def test_sketch_is_bounded_and_independent_of_order_partitioning_and_duplicates(spark):
    visits_df = spark.range(500_000).select(
        F.col("id").cast("string").alias("visitor_id")
    )
    variants = [visits_df.coalesce(1), visits_df.union(visits_df).repartition(13)]
    baseline_sketch, shuffled_sketch = (
        sketch_visitors(df).first().sketch for df in variants
    )
    assert baseline_sketch == shuffled_sketch
    assert len(baseline_sketch) < 33_000


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    reported_ids = {visitor for visitor, _, _ in heavy_hitters}
    assert {
        visitor for visitor, n in exact_counts.items() if n >= 0.002 * total
    } <= reported_ids
    for visitor, visits, total_visits in heavy_hitters:
        assert total_visits == total
        assert exact_counts[visitor] >= 0.001 * total
        assert abs(visits - exact_counts[visitor]) <= 0.0005 * total


def test_approx_heavy_visitors(spark, data_dir):
    exact_counts = run_sql(estimates.VISITS_PER_VISITOR_SQL, data_dir)
    assert_heavy_hitters(
        collect_rows(estimates.approx_heavy_visitors(spark, data_dir)),
        dict(collect_rows(exact_counts)),
    )


def test_heavy_hitters_at_threshold_boundaries_with_high_cardinality(spark):
    visitor_id_expr = """CASE WHEN id < 1000 THEN 'early' WHEN id >= 499501 THEN 'just too few'
        WHEN id % 400 = 0 THEN 'spread' ELSE string(id) END AS visitor_id"""
    visits_df = spark.range(500_000).selectExpr(visitor_id_expr)
    exact_counts = dict(collect_rows(visits_df.groupBy("visitor_id").count()))
    assert_heavy_hitters(
        collect_rows(frequent_visitors(visits_df, 0.002)), exact_counts
    )


def test_delay_percentiles_are_within_rank_error_bound(spark, data_dir):
    delays_by_server = dict(collect_rows(run_sql(SORTED_DELAYS_SQL, data_dir)))
    report = collect_rows(arrival_delay_percentiles(spark, data_dir))
    assert sorted(row[0] for row in report) == sorted(delays_by_server)
    for server, count, *percentiles, max_delay in report:
        delays = delays_by_server[server]
        assert (count, max_delay) == (len(delays), delays[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert min_rank <= max_rank
            assert (
                min_rank - count / 1000 - 1
                <= quantile * count
                <= max_rank + count / 1000 + 1
            )
