import random
from itertools import pairwise

from pyspark.sql import functions as F

from footfall.operators.ordering import (
    aggregate_in_order,
    consecutive_pairs,
    top_per_group,
)
from footfall.operators.sessions import sessionize
from footfall.plans.pages import SECTION_OVERLAP_SQL, compute_section_overlap
from footfall.sources.tables import ACCESS_RECORDS
from tests.support import (
    assert_df_equal,
    at,
    make_df,
    collect_rows,
    run_sql,
    make_visits_df,
)


def generate_random_positions():
    rng = random.Random(2)
    sizes = enumerate([1, 9, 400])
    return {group: sorted(rng.sample(range(-500, 500), size)) for group, size in sizes}


def test_consecutive_items_are_paired_across_all_bucket_levels(spark):
    groups = generate_random_positions()
    df = make_df(spark, [(g, p) for g in groups for p in groups[g]], "g INT, item INT")
    bucket_levels = [[F.shiftright("item", 2)], [F.shiftright("item", 6)]]
    expected = [(g, *pair) for g in groups for pair in pairwise(groups[g])]
    assert sorted(collect_rows(consecutive_pairs(df, ["g"], bucket_levels))) == expected


def test_prefix_max_propagates_across_all_bucket_levels(spark):
    rng = random.Random(3)
    rows = [
        (g, p, p + rng.randint(-80, 80))
        for g, ps in generate_random_positions().items()
        for p in ps
    ]
    expected = [
        (g, p, v, max((v2 for g2, p2, v2 in rows if g2 == g and p2 < p), default=None))
        for g, p, v in rows
    ]
    duplicated_df = make_df(spark, rows + rows[::3], "g INT, p INT, v INT")
    result_df = aggregate_in_order(
        duplicated_df, ["g"], F.col("p"), ["v"], stretch_bits=(2, 3)
    )
    assert (
        sorted(collect_rows(result_df.select("g", "position", "v", "earlier_v")))
        == expected
    )


def test_top_rows_are_numbered_without_gaps(spark):
    scores = [(1, "c", 5), (1, "b", 5), (1, "a", 1), (2, "z", 0)]
    df = make_df(spark, scores, "g INT, k STRING, n INT")
    top_df = top_per_group(df, ["g"], [F.desc("n"), "k"], places=2)
    assert sorted(collect_rows(top_df)) == [
        (1, "b", 5, 1),
        (1, "c", 5, 2),
        (2, "z", 0, 1),
    ]


def test_session_splits_only_when_gap_exceeds_timeout(spark):
    visits_df = make_visits_df(
        spark, [(0, "a"), (0, "a"), (1800, "a"), (3600.001, "a"), (1, "b")]
    )
    assert sorted(collect_rows(sessionize(visits_df))) == [
        ("a", 1, at(0), at(1800), 3),
        ("a", 2, at(3600.001), at(3600.001), 1),
        ("b", 1, at(1), at(1), 1),
    ]


def test_tiling_does_not_change_section_overlap(spark, awkward_dir):
    overlap_df = compute_section_overlap(
        ACCESS_RECORDS.read(spark, awkward_dir), tile=2
    )
    assert_df_equal(overlap_df, run_sql(SECTION_OVERLAP_SQL, awkward_dir))
