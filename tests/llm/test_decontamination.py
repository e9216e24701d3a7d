from collections import Counter

from pyspark.sql import functions as F

from footfall.llm import decontamination, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    run_sql,
    write_corpus,
)
from tests.support import assert_df_equal, make_df, collect_rows

ITEM_SCHEMA = "item_id BIGINT, text STRING"
# Synthetic benchmark data.
QUESTION = "Which river runs through the old town of Veld, and where does it end?"
ITEMS = [
    (9, QUESTION),
    (10, f"Quiz: {QUESTION}"),
    (10, f"Quiz: {QUESTION}"),
    (11, "Blue Écru 7"),
    (12, "zebra"),
    (13, "?!"),
    (14, None),
    (None, "nameless item"),
]
TEXTS = [
    f"Intro. {QUESTION.upper()} Outro.",
    "which_river runs\nthrough the old town of veld and",
    "Which river runs through the old town of Veld",
    "blue Écru-7 blue écru 7 zebras ZEBRA blue Écru",
    "a nameless item",
    generate_text(1, 100_000) + f" {QUESTION}" * 300,
]


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.BENCHMARK_LEAKS_SQL, sample_dir)
    assert_df_equal(queries.benchmark_leaks(spark, sample_dir), expected)
    assert any(expected["contaminated"].to_pylist())


def test_edge_case_texts_and_items_match_reference_sql(spark, tmp_path):
    data_dir = write_corpus(tmp_path, TEXTS[:5] + EDGE_CASE_TEXTS, ITEMS)
    result_df = queries.benchmark_leaks(spark, data_dir)
    assert_df_equal(result_df, run_sql(queries.BENCHMARK_LEAKS_SQL, data_dir))
    hit_and_item_counts = [row[2:4] for row in sorted(collect_rows(result_df))[:5]]
    assert hit_and_item_counts == [(14, 2), (10, 2), (0, 0), (4, 2), (2, 0)]


def test_chunked_broadcast_handles_duplicate_and_null_ids(spark):
    rows = [(1, TEXTS[0]), (1, TEXTS[0]), (1, "clean"), (None, "zebra"), (2, TEXTS[5])]
    result_df = decontamination.find_contamination(
        make_documents_df(spark, rows),
        make_df(spark, ITEMS, ITEM_SCHEMA),
        max_broadcast_bytes=1500,
    )
    assert Counter(
        (doc_id, n_words, *spans, *items)
        for doc_id, n_words, spans, items in result_df.collect()
    ) == {
        (1, 16, (1, 15), "10", "9"): 2,
        (1, 1): 1,
        (None, 1, (0, 1), "12"): 1,
        (2, 104_200, (100_000, 104_200), "10", "9"): 1,
    }


def test_removes_contaminated_documents_or_spans(spark):
    clean_rows = [(3, TEXTS[2]), (4, None), (5, "")]
    docs_df = make_documents_df(spark, [(1, TEXTS[0]), (2, TEXTS[1]), *clean_rows])
    benchmark_df = make_df(spark, ITEMS, ITEM_SCHEMA)
    assert_df_equal(
        decontamination.drop_contaminated(docs_df, benchmark_df),
        make_documents_df(spark, clean_rows),
    )
    expected_df = make_documents_df(spark, [(1, "Intro. Outro."), *clean_rows])
    assert_df_equal(decontamination.remove_leaks(docs_df, benchmark_df), expected_df)


def test_recomputes_n_chars_only_for_contaminated_rows(spark):
    docs_df = make_documents_df(spark, [(1, "a zebra here"), (2, "clean")]).withColumn(
        "n_chars", F.lit(-1)
    )
    cleaned_df = decontamination.remove_leaks(
        docs_df, make_df(spark, ITEMS, ITEM_SCHEMA)
    )
    assert sorted(collect_rows(cleaned_df.select("text", "n_chars"))) == [
        ("a here", 6),
        ("clean", -1),
    ]


def test_plan_splits_text_once_and_has_no_python_udfs(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    windows_df = spark.createDataFrame(
        [("1", ["a", "b"])], "item_id STRING, window ARRAY<STRING>"
    )
    plan = get_physical_plan(decontamination._find_window_matches(docs_df, windows_df))
    assert plan.count("split(") == 1 and plan.count("BroadcastHashJoin") == 2
    assert "Python" not in plan and "Arrow" not in plan
