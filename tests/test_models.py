"""Test the models on held-out data and on inputs with little training signal."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.functions.utc import to_utc
from footfall.models import forecast, inflation, returning, robots, segments
from footfall.operators.visits import visits_from_records
from footfall.sources.tables import ACCESS_RECORDS
from tests.support import (
    NOON,
    assert_df_equal,
    at,
    make_df,
    record_row,
    collect_rows,
    run_sql,
    make_visits_df,
    write_tables,
)

ACTIVITY_SCHEMA = "visitor_id INT, hits BIGINT, active_days BIGINT, paths BIGINT"


def compute_roc_auc(scores, labels):
    ranks = pd.Series([scores[key] for key in labels]).rank()
    positive = np.array(list(labels.values()))
    u_statistic = ranks[positive].sum() - positive.sum() * (positive.sum() + 1) / 2
    return u_statistic / positive.sum() / (~positive).sum()


def test_robot_scores_meet_auc_threshold_on_held_out_labels(spark, large_dir):
    scores = dict(
        collect_rows(robots.classify_robot_visitors(spark, large_dir).drop("hits"))
    )
    held_out = collect_rows(run_sql(robots.HELD_OUT_VERDICTS_SQL, large_dir))
    labels = {visitor: is_robot for visitor, is_robot in held_out if visitor in scores}
    assert sum(labels.values()) >= 50
    assert compute_roc_auc(scores, labels) >= 0.85


def test_every_visitor_gets_a_robot_score(spark, data_dir):
    scores = robots.classify_robot_visitors(spark, data_dir).toArrow()
    assert_df_equal(
        scores.drop(["robot_score"]), run_sql(robots.HITS_PER_VISITOR_SQL, data_dir)
    )
    assert all(0 <= score <= 1 for score in scores["robot_score"].to_pylist())


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    records = [record_row(1, NOON, agent="bot"), record_row(2, NOON, agent="browser")]
    labels = [
        (1, "10.0.0.1", "-", "browser", False, at(NOON)),
        (2, "10.0.0.1", "-", "bot", True, robots.DEFAULT_LABELS_BEFORE),
    ]
    data_dir = write_tables(tmp_path, access_records=records, robot_labels=labels)
    scores_df = robots.classify_robot_visitors(spark, data_dir).select("robot_score")
    assert collect_rows(scores_df) == [(1 / 3,), (1 / 3,)]


def test_return_scores_predict_next_week_without_data_leakage(spark, large_dir):
    predictions_df = returning.predict_returning_visitors(spark, large_dir)
    scores = dict(collect_rows(predictions_df.select("visitor_id", "return_score")))
    labels = dict(collect_rows(run_sql(returning.ACTUAL_RETURNS_SQL, large_dir)))
    assert compute_roc_auc(scores, labels) >= 0.65
    assert np.mean([*scores.values()]) == pytest.approx(
        np.mean([*labels.values()]), abs=0.05
    )

    cutoff = returning.DEFAULT_CUTOFF
    history_df = ACCESS_RECORDS.read(spark, large_dir).where(
        F.col("ts") < to_utc(cutoff)
    )
    backtest_df = returning.predict_returns(history_df, cutoff).select(
        "visitor_id", "return_score"
    )
    assert dict(collect_rows(backtest_df)) == pytest.approx(scores, abs=2e-6)


def test_every_visitor_before_cutoff_gets_a_return_score(spark, data_dir):
    scores = returning.predict_returning_visitors(spark, data_dir).toArrow()
    assert_df_equal(
        scores.drop(["return_score"]), run_sql(returning.EARLIER_VISITORS_SQL, data_dir)
    )
    assert all(0 <= score <= 1 for score in scores["return_score"].to_pylist())


def test_forecast_halves_baseline_mae_without_data_leakage(spark, large_dir):
    hourly_actuals = run_sql(forecast.ACTUAL_HOURLY_VISITORS_SQL, large_dir)
    starts, counts = zip(*collect_rows(hourly_actuals), strict=True)
    forecast_df = forecast.forecast_hourly_visitors(spark, large_dir)
    predicted_starts, predicted, baseline = zip(
        *sorted(collect_rows(forecast_df)), strict=True
    )
    assert predicted_starts == starts[672:]
    assert len(set(baseline)) == 1
    assert baseline[0] == pytest.approx(np.mean(counts[:672]))
    actual = np.array(counts[672:])
    assert np.abs(actual - predicted).mean() <= np.abs(actual - baseline).mean() / 2

    first_day = forecast.DEFAULT_FIRST_DAY
    visits_df = visits_from_records(ACCESS_RECORDS.read(spark, large_dir))
    history_df = visits_df.where(F.col("ts") < to_utc(first_day))
    assert_df_equal(forecast.hourly_forecast(history_df, first_day), forecast_df)


def test_forecast_is_robust_to_spikes_and_outages(spark):
    counts = {hour: hour % 24 + 1 for hour in range(672)} | {500: 900, 600: 0, 601: 0}
    visits = [
        (hour * 3600, str(n)) for hour, count in counts.items() for n in range(count)
    ]
    rows = sorted(
        collect_rows(
            forecast.hourly_forecast(make_visits_df(spark, visits), date(1970, 1, 29))
        )
    )
    assert [row[1] for row in rows] == pytest.approx(
        [hour % 24 + 1 for hour in range(168)]
    )


def test_forecast_always_covers_a_full_week(spark, data_dir):
    rows = collect_rows(forecast.forecast_hourly_visitors(spark, data_dir))
    assert len(rows) == 168
    assert all(0 <= predicted < np.inf for _, predicted, _ in rows)


def test_segments_are_compact_and_converged(spark, large_dir):
    visitors = segments.segment_visitors(spark, large_dir).toArrow().to_pandas()
    features = np.log1p(visitors[list(segments.MEASURES)])
    centroids = features.groupby(visitors.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(features)), visitors.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.hits.is_monotonic_increasing
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert (
        assigned_sq_distances.sum()
        <= ((features - features.mean()) ** 2).sum().sum() / 4
    )


def test_every_visitor_gets_a_segment(spark, data_dir):
    result = segments.segment_visitors(spark, data_dir).toArrow()
    assert_df_equal(
        result.drop(["segment"]), run_sql(segments.VISITOR_ACTIVITY_SQL, data_dir)
    )
    assert set(result["segment"].to_pylist()) == (set(range(5)) if result else set())


@pytest.mark.parametrize("points", [1, 5, 6])
def test_segment_count_matches_distinct_points_up_to_five(spark, points):
    rows = [(n, 1 + (n if n < points else 0), 0, 0) for n in range(2000)]
    result_df = segments.with_segments(make_df(spark, rows, ACTIVITY_SCHEMA))
    assignments = set(collect_rows(result_df.select("hits", "segment")))
    assert len(assignments) == points
    assert {segment for _, segment in assignments} == set(range(min(points, 5)))


def make_normal_visit(start, step_s=2, **identity):
    """Build the access records for a typical visit: an entry page, its script and a linked page."""
    entry_url = "https://www.site.example/a"
    requests = ("/a", "-"), ("/static/a.js", entry_url), ("/b", entry_url)
    return [
        record_row(0, start + step_s * n, path=path, referer=referer, **identity)
        for n, (path, referer) in enumerate(requests)
    ]


def test_flags_id_rotation_but_not_legitimate_traffic(spark, large_dir):
    # All clients and users are synthetic. The first four clients rotate visitor IDs; the fourth
    # uses three IDs concurrently.
    visits = [
        *(
            make_normal_visit(NOON + 10 * n, ip="203.0.113.9", agent=f"Mask/{n}")
            for n in range(200)
        ),
        *(
            [record_row(0, NOON + n, ip=f"198.51.100.{n}", agent="Hop/1")]
            for n in range(40)
        ),
        *(
            make_normal_visit(
                NOON + 90 * n, ip=f"192.0.{n}.1", user="mal", agent=f"B{n}"
            )
            for n in range(30)
        ),
        *(
            make_normal_visit(NOON + 10 * n, 14, ip="203.0.113.3", agent=f"Trio/{n}")
            for n in range(50)
        ),
        *(
            make_normal_visit(NOON + n, 40, ip=f"198.18.{n}.1", user=f"u{n}", agent="A")
            for n in range(200)
        ),
        *(
            make_normal_visit(NOON + 10 * n, 300, ip="203.0.113.4", agent=f"Hall/{n}")
            for n in range(200)
        ),
        *(
            make_normal_visit(NOON + 9000 * n, ip="203.0.113.5", agent=f"Guest/{n}")
            for n in range(60)
        ),
        *(
            make_normal_visit(NOON + 10 * n, ip="203.0.113.6", user=f"shift{n}")
            for n in range(60)
        ),
    ]
    injected_df = make_df(
        spark, [row for visit in visits for row in visit], ACCESS_RECORDS.schema
    )
    groups_df = inflation.find_rotation_suspects(
        ACCESS_RECORDS.read(spark, large_dir).union(injected_df)
    )
    suspects_df = groups_df.where("suspected").select(
        "shared", "client", "excess_visitors"
    )
    assert sorted(collect_rows(suspects_df)) == [
        ("address", "203.0.113.3", 47),
        ("address", "203.0.113.9", 199),
        ("agent", "Hop/1", 39),
        ("login", "mal", 29),
        ("network and agent", "198.51.100.0/24 Hop/1", 39),
    ]
    assert (
        groups_df.where("shared = 'address' AND ids > 50 AND NOT suspected").count()
        >= 6
    )


@pytest.mark.parametrize(
    "name", ["detect_inflated_visitors", "detect_inflated_edge_visitors"]
)
def test_inflation_scores_are_consistent(spark, data_dir, name):
    for group in getattr(inflation, name)(spark, data_dir).collect():
        assert 0 <= group.takeovers <= group.one_day_ids <= group.ids <= group.hits
        assert 0 <= group.score < np.inf
        assert 0 <= group.excess_visitors < group.ids
        assert group.suspected or group.excess_visitors == 0
