"""Exact top-k inner product search using vector-approximation files (VA-files).

A VA-file stores a few thousand vectors along with their quantized grid cells (Weber, Schek and
Blott, VLDB 1998). Scanning the cells gives a lower and an upper bound for every score. Exact
vectors are then read in descending order of their score's upper bound (the lower bound of their
distance), until no remaining candidate can enter the top k.

Queries are hashed into blocks and VA-files into lanes; each (block, lane) pair is cogrouped into a
tile of bounded size. Nothing is broadcast, and each tile emits only its top k per query. Vectors
are integers, so scores and ties are exact. A VA-file stores them in the narrowest dtype that fits,
because it is replicated to every query block.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import expand_ranges
from footfall.llm.tasks import (
    Columns,
    make_batch_builder,
    map_batches,
    prepare_executors,
)
from footfall.operators.frames import with_computed

CELLS_PER_DIMENSION = 64
# Target size in bytes for each side of a tile (queries and VA-files).
TILE_BYTES = 32 << 20
# Batch sizes within a tile: queries per scan, and exact vectors read per query at a time.
QUERIES_PER_SCAN = 128
VECTORS_PER_READ = 16

INDEX_SCHEMA = "ids ARRAY<BIGINT>, dimensions INT, n_bytes BIGINT, marks BINARY, cells BINARY, vectors BINARY"
_RESULT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"
_MAX_SCORE = 2**63 - 1
_NO_SCORE = -(2**63)


def fixed_point(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(scale * x.cast("double")))
    )


def build_index(vectors: DataFrame) -> DataFrame:
    """Build an index with one row per VA-file from ``vec_id`` and integer ``vector`` columns.

    Materialize the result before searching. Rows with a null id, vector or component are dropped.
    No shuffle is needed.
    """
    return map_batches(
        _filter_valid_vectors(vectors, "vec_id"),
        _build_approximation_file,
        INDEX_SCHEMA,
    )


def top_k(
    index: DataFrame, queries: DataFrame, k: int, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` matches for ``(query_id, vector)`` queries.

    Each query gets up to ``k`` vectors with the highest inner products, excluding the vector with
    its own id. Ties are broken by the smaller id. Queries containing nulls are dropped. Queries are
    deduplicated, but duplicate index rows produce duplicate matches. Shorter vectors are
    zero-padded, and scores are clamped to the 64-bit range.
    """
    spark = index.sparkSession
    prepare_executors(spark)
    queries = _filter_valid_vectors(queries, "query_id")
    query_bytes = queries.agg(F.sum(8 * (F.size("vector") + 1))).first()[0] or 1
    n_files, index_bytes = index.agg(F.count("*"), F.sum("n_bytes")).first()
    n_blocks = math.ceil(query_bytes / tile_bytes)
    min_lanes = min(n_files, spark.sparkContext.defaultParallelism // n_blocks)
    n_lanes = max(math.ceil((index_bytes or 1) / tile_bytes), min_lanes)

    def group_by_tile(
        df: DataFrame, key: Column, bucket: tuple[str, int], fanout: tuple[str, int]
    ):
        hashed = df.withColumn(bucket[0], F.pmod(F.hash(key), F.lit(bucket[1])))
        copied = hashed.withColumn(
            fanout[0], F.explode(F.sequence(F.lit(0), F.lit(fanout[1] - 1)))
        )
        return copied.repartition(n_blocks * n_lanes, "block", "lane").groupBy(
            "block", "lane"
        )

    to_batch = make_batch_builder(_RESULT_SCHEMA)

    def search(tile_queries: pa.Table, tile_files: pa.Table) -> pa.Table:
        return pa.table(to_batch(_search_tile(tile_queries, tile_files, k)))

    scored = (
        group_by_tile(
            queries.distinct(), F.col("id"), ("block", n_blocks), ("lane", n_lanes)
        )
        .cogroup(
            group_by_tile(
                index, F.col("ids")[0], ("lane", n_lanes), ("block", n_blocks)
            )
        )
        .applyInArrow(search, _RESULT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ApproximationFile:
    """A VA-file deserialized from one index row."""

    def __init__(self, row: dict) -> None:
        self.ids = np.array(row["ids"])
        self.dimensions = row["dimensions"]
        edges = (
            np.frombuffer(row["marks"], np.int64)
            .reshape(-1, self.dimensions)
            .astype(float)
        )
        cells = np.frombuffer(row["cells"], np.uint8).reshape(-1, self.dimensions)
        low, high = (
            np.take_along_axis(edges, cells + offset, axis=0) for offset in (0, 1)
        )
        self._largest = np.abs(edges).max(axis=0)
        self._centres = (high + low) / 2
        # Pad the radii to cover floating-point summation error.
        self._radii = (high - low) / 2 + self._largest * 1e-9
        itemsize = len(row["vectors"]) // cells.size
        self._vectors = np.frombuffer(row["vectors"], f"i{itemsize}").reshape(
            cells.shape
        )

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query against each vector's cell."""
        midpoint = queries @ self._centres.T
        margin = np.abs(queries.astype(float)) @ self._radii.T
        limit = float(_MAX_SCORE)
        return np.minimum(midpoint - margin, limit), np.maximum(
            midpoint + margin, -limit
        )

    def exact_scores(self, queries: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Return the inner product of each query with the vector at its corresponding row index."""
        if (np.abs(queries.astype(float)) @ self._largest < _MAX_SCORE / 2).all():
            return np.einsum("ij,ij->i", queries, self._vectors[row_idx])
        unclipped = (
            queries.astype(object) * self._vectors[row_idx].astype(object)
        ).sum(axis=1)
        return np.clip(unclipped, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)


class TopKAccumulator:
    """Tracks the top ``k`` results for a batch of queries across the VA-files searched so far."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)

    def search(self, va_file: ApproximationFile) -> None:
        queries = self._queries[:, : va_file.dimensions]
        lower, upper = va_file.bounds(queries)
        is_self_match = self._query_ids[:, None] == va_file.ids
        lower[is_self_match] = -math.inf
        threshold = np.partition(np.hstack([lower, self._scores]), -self._k, axis=1)[
            :, -self._k
        ]
        query_idx, row_idx = np.nonzero((upper >= threshold[:, None]) & ~is_self_match)

        order = np.lexsort((-upper[query_idx, row_idx], query_idx))
        query_idx = query_idx[order]
        row_idx = row_idx[order]
        while len(query_idx):
            rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            in_batch = rank < VECTORS_PER_READ
            scores = va_file.exact_scores(
                queries[query_idx[in_batch]], row_idx[in_batch]
            )
            self._offer(
                query_idx[in_batch],
                rank[in_batch],
                va_file.ids[row_idx[in_batch]],
                scores,
            )
            remaining = ~in_batch & (
                upper[query_idx, row_idx] >= self._scores[query_idx, -1]
            )
            query_idx = query_idx[remaining]
            row_idx = row_idx[remaining]

    def results(self) -> np.ndarray:
        """Return one ``(query_id, vec_id, score)`` row per result."""
        filled = np.nonzero(self._scores != _NO_SCORE)
        return np.array(
            [self._query_ids[filled[0]], self._ids[filled], self._scores[filled]]
        ).T

    def _offer(
        self,
        query_idx: np.ndarray,
        slots: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        padding = ((0, 0), (0, VECTORS_PER_READ))
        all_ids = np.pad(self._ids, padding)
        all_scores = np.pad(self._scores, padding, constant_values=_NO_SCORE)
        all_ids[query_idx, self._k + slots], all_scores[query_idx, self._k + slots] = (
            ids,
            scores,
        )
        top_idx = np.lexsort((all_ids, ~all_scores))[:, : self._k]
        self._ids = np.take_along_axis(all_ids, top_idx, axis=1)
        self._scores = np.take_along_axis(all_scores, top_idx, axis=1)


def _search_tile(queries: pa.Table, va_files: pa.Table, k: int) -> Columns:
    ids = queries["id"].to_numpy()
    dimensions = max(va_files["dimensions"].to_pylist(), default=1)
    vectors = _to_matrix(queries["vector"].combine_chunks(), dimensions)
    batches = [
        slice(i, i + QUERIES_PER_SCAN)
        for i in range(0, len(ids) or 1, QUERIES_PER_SCAN)
    ]
    accumulators = [TopKAccumulator(ids[batch], vectors[batch], k) for batch in batches]
    for file_idx in range(len(va_files)):
        va_file = ApproximationFile(*va_files.slice(file_idx, 1).to_pylist())
        for acc in accumulators:
            acc.search(va_file)
    query_ids, vec_ids, scores = np.concatenate(
        [acc.results() for acc in accumulators]
    ).T
    return {"query_id": query_ids, "vec_id": vec_ids, "score": scores}


def _build_approximation_file(batch: pa.RecordBatch) -> Columns:
    """Build one VA-file from a batch, using equal-frequency bins in each dimension."""
    vectors = _to_matrix(batch["vector"], 1)
    quantiles = (
        np.linspace(0, len(vectors) - 1, CELLS_PER_DIMENSION + 1).round().astype(int)
    )
    edges = np.sort(vectors, axis=0)[quantiles]
    cells = [
        np.searchsorted(inner, x, side="right")
        for inner, x in zip(edges[1:-1].T, vectors.T)
    ]
    downcast = vectors.astype(np.min_scalar_type(min(vectors.min(), ~vectors.max())))
    return {
        "ids": [batch["id"].to_numpy()],
        "dimensions": [vectors.shape[1]],
        "n_bytes": [batch["id"].nbytes + edges.nbytes + vectors.size + downcast.nbytes],
        "marks": [edges.tobytes()],
        "cells": [np.array(cells, np.uint8).T.tobytes()],
        "vectors": [downcast.tobytes()],
    }


def _to_matrix(vectors: pa.Array, min_dimensions: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_dimensions)), np.int64)
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    keyed = df.select(F.col(id_column).cast("long").alias("id"), "vector").dropna(
        subset="id"
    )
    vectors = with_computed(keyed, "vector", F.col("vector").cast("ARRAY<BIGINT>"))
    return vectors.filter(F.forall("vector", F.isnotnull))
