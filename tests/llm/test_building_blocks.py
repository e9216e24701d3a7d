from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import queries, tables
from footfall.llm.joins import salted_join
from footfall.llm.tasks import rebatch_by_group
from footfall.llm.text import collect_spans
from tests.llm.corpus import get_physical_plan, write_corpus
from tests.support import make_df, collect_rows


def test_rebatch_splits_on_group_boundaries():
    groups = [1] * 3 + [2] * 40 + list(range(3, 60)) + [60] * 9
    record_batch = pa.record_batch({"group": groups})
    batches = [
        batch["group"].to_pylist()
        for batch in rebatch_by_group([record_batch[:5], record_batch[5:]], 64)
    ]
    assert sum(batches, []) == groups
    assert sum(len(set(batch)) for batch in batches) == len(set(groups))
    assert all(len(batch) <= 16 + batch.count(batch[-1]) for batch in batches)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_on_hot_key_matches_regular_join(spark, how):
    df = spark.range(0, 300, numPartitions=6).select(
        "id", F.least("id", F.lit(100)).alias("k")
    )
    lookup = make_df(
        spark, [(100, "hot"), (5, "cold"), (999, "unused")], "k BIGINT, value STRING"
    )
    joined = salted_join(df, lookup, df.groupBy("k").count(), how, rows_per_lane=50)
    assert "lane" in get_physical_plan(joined)
    assert Counter(collect_rows(joined)) == Counter(
        collect_rows(df.join(lookup, "k", how))
    )


@pytest.mark.parametrize("hot_rows, is_spread", [(1000, True), (300, False)])
def test_salts_key_only_above_average_rows_per_task(spark, hot_rows, is_spread):
    df = spark.range(3000).select(F.greatest("id", F.lit(hot_rows)).alias("k"))
    joined = salted_join(df, spark.range(3000).toDF("k"), df.groupBy("k").count())
    assert ("lane" in get_physical_plan(joined)) == is_spread
    assert joined.count() == 3000


def test_large_single_file_is_repartitioned_to_default_parallelism(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(tmp_path, map(str, range(100)))
    assert "Exchange" not in get_physical_plan(tables.DOCUMENTS.read(spark, data_dir))
    monkeypatch.setattr(tables, "MIN_TASK_BYTES", 1)
    docs = tables.DOCUMENTS.read(spark, data_dir)
    assert docs.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(row.doc_id for row in docs.collect()) == list(range(100))


def test_merges_adjacent_nested_and_duplicate_spans(spark):
    spans = make_df(
        spark, [(7, 9), (0, 2), (2, 4), (0, 2), (6, 12), (13, 14)], "a INT, b INT"
    )
    merged = spans.agg(collect_spans(F.col("a"), F.col("b"))).first()[0]
    assert merged == [(0, 4), (6, 12), (13, 14)]


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.document_languages,
        queries.simhash_groups,
        queries.document_licenses,
        queries.page_verdicts,
        queries.repeated_bytes,
        queries.repeated_words,
        queries.token_totals,
        queries.benchmark_leaks,
        queries.nearest_vectors,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert collect_rows(query(spark, write_corpus(tmp_path))) == []
