"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from footfall.catalog import QUERIES
from footfall.plans.pages import build_section_tiles

REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith("footfall.plans")
]
ITERATIVE_QUERIES = ("stitch_visitor_identities", "page_importance")


@pytest.fixture
def plan(spark, awkward_dir, capsys):
    """Yield a function that returns a query's physical plan with auto-broadcast joins disabled."""

    def explain_query(name):
        QUERIES[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain_query
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name", [name for name in REPORT_QUERIES if name not in ITERATIVE_QUERIES]
)
def test_reports_avoid_cartesian_products_broadcasts_and_python_execution(plan, name):
    assert not re.search("Cartesian|Broadcast|Python|Pandas|ExistingRDD", plan(name))


@pytest.mark.parametrize(
    "name", ["parse_access_log", "parse_access_log_keep_failures", "log_timestamps"]
)
def test_parsing_evaluates_regex_once_without_shuffle(plan, name):
    plan_text = plan(name)
    assert plan_text.count("regexp_replace") == 1
    assert "Exchange" not in plan_text


def test_unique_visitors_report_pushes_down_date_filter_and_prunes_columns(plan):
    plan_text = plan("unique_visitors_report")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(received_at", plan_text)
    assert re.search(r"PushedFilters: .*LessThan\(received_at", plan_text)
    assert "ReadSchema: struct<received_at:timestamp,log_line:string>" in plan_text


def test_topic_filter_is_pushed_down_to_scan(plan):
    plan_text = plan("distinct_visitors")
    assert "EqualTo(topic,apache_access_logs)" in plan_text
    assert "ReadSchema: struct<topic:string,msg_value:binary>" in plan_text


@pytest.mark.parametrize("name", ["top_pages_by_visitors", "top_visitors_by_bytes"])
def test_rankings_apply_partial_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


def test_exploded_page_windows_are_not_shuffled_before_partial_limit(plan):
    plan_text = plan("stream_top_pages")
    explode_pos = plan_text.index("explode(sequence(first")
    limit_pos = plan_text.index("row_number(), 5, Partial")
    assert (
        explode_pos < limit_pos and "Exchange" not in plan_text[explode_pos:limit_pos]
    )
    assert "Broadcast" not in plan_text


def test_window_bitmasks_are_partially_aggregated_before_shuffle(plan):
    plan_text = plan("daily_peak_windows")
    assert "partial_bit_or" in plan_text
    assert "Expand" not in plan_text


def test_percentiles_are_not_merged_in_a_single_task(plan):
    assert not re.search(
        "percentile|SinglePartition", plan("arrival_delay_percentiles")
    )


def test_tile_size_is_bounded_for_visitor_with_thousands_of_sections(spark):
    sections_df = spark.range(3200).selectExpr(
        "'scanner' AS visitor_id", "string(id) AS section"
    )
    stats_df = build_section_tiles(sections_df, tile=32).selectExpr(
        "count(*)", "max(size(left) + size(right))"
    )
    tile_count, max_tile_size = stats_df.first()
    assert tile_count == 100 * 101 // 2 and max_tile_size < 128
