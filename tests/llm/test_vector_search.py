import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import queries, vector_search
from footfall.llm.vector_search import ApproximationFile, TopKAccumulator
from tests.llm.corpus import run_sql, write_corpus
from tests.support import assert_df_equal, collect_rows

SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"
INT64_MAX = 2**63 - 1


def reference_top_k(rows, query_rows, k):
    for query_id, query in query_rows:
        dot_products = (
            (sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        )
        top_k = sorted(
            (-max(min(score, INT64_MAX), -INT64_MAX), i) for score, i in dot_products
        )[:k]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_k, start=1)
        )


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.NEAREST_VECTORS_SQL, sample_dir)
    assert_df_equal(queries.nearest_vectors(spark, sample_dir), expected)


def test_edge_case_embeddings_match_reference_sql(spark, tmp_path):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [1.0, -math.inf]]
    valid_vectors = [
        [0.0, 0.0],
        [-0.0001, 0.3],
        [0.5, 0.5],
        [0.5, 0.5],
        [],
        [2.0],
        [1e6, -1.0, 3.0],
    ]
    embeddings = [
        (100 * (i - 5), vector)
        for i, vector in enumerate(invalid_vectors + valid_vectors)
    ]
    data_dir = write_corpus(tmp_path, embeddings=embeddings)
    result_df = queries.nearest_vectors(spark, data_dir)
    assert_df_equal(result_df, run_sql(queries.NEAREST_VECTORS_SQL, data_dir))
    assert result_df.count() == len(valid_vectors) * (len(valid_vectors) - 1)


def test_top_k_matches_brute_force_with_tiling_ties_and_overflow(spark):
    vectors = (
        np.random.default_rng(1).integers(-9, 10, (600, 4)).tolist()
        + [[9, 9, 9, 9]] * 300
    )
    overflow_rows = [(1000, [2**62] * 4), (1001, [-(2**62), 2**62 + 1])]
    rows = [*enumerate(vectors), (5, vectors[5]), *overflow_rows]
    query_rows = rows[::20] + rows[-2:]
    vectors_df = spark.createDataFrame([*rows, (None, [99] * 4)], SCHEMA).withColumn(
        "id", F.lit(0)
    )
    queries_df = spark.createDataFrame(query_rows * 2, SCHEMA).toDF(
        "query_id", "vector"
    )
    result_df = vector_search.top_k(
        vector_search.build_index(vectors_df), queries_df, 7, tile_bytes=3000
    )
    assert sorted(collect_rows(result_df)) == sorted(
        reference_top_k(rows, query_rows, 7)
    )


@pytest.mark.parametrize(
    "extreme, width", [(127, 1), (128, 2), (-32_768, 2), (-(2**31) - 1, 8)]
)
def test_stores_vectors_in_smallest_lossless_dtype(spark, extreme, width):
    vectors_df = spark.createDataFrame(
        [(1, [extreme, 1]), (2, [0, 2])], SCHEMA
    ).coalesce(1)
    row = vector_search.build_index(vectors_df).first().asDict()
    assert len(row["vectors"]) == 4 * width
    scores = ApproximationFile(row).exact_scores(
        np.array([[1000, 3]] * 2), np.arange(2)
    )
    assert scores.tolist() == [1000 * extreme + 3, 6]


def test_score_bounds_hold_and_prune_most_candidates(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(0, 128, (2000, 32)).astype(np.int64)
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA).coalesce(1)
    va_file = ApproximationFile(vector_search.build_index(vectors_df).first().asDict())
    lower, upper = va_file.bounds(vectors[:20])
    assert (lower <= vectors[:20] @ vectors.T).all() and (
        vectors[:20] @ vectors.T <= upper
    ).all()

    scored_indices = []
    original_exact_scores = va_file.exact_scores

    def exact_scores_spy(query_vectors, row_indices):
        scored_indices.extend(row_indices)
        return original_exact_scores(query_vectors, row_indices)

    monkeypatch.setattr(va_file, "exact_scores", exact_scores_spy)
    TopKAccumulator(np.arange(20), vectors[:20], k=10).search(va_file)
    assert 20 * 10 <= len(scored_indices) < 0.02 * 20 * 2000
