"""Near-duplicate detection with SimHash (Charikar, STOC 2002), bucketed by covering-code anchors.

Fingerprints are deduplicated first. Each distinct fingerprint is replicated to nearby anchors as a
"visitor" and compared with their "residents", the fingerprints whose primary anchor it is. Skewed
anchors are split into tiles, and each task emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Callable
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import expand_ranges
from footfall.llm.covering_code import assign_anchors
from footfall.llm.joins import salted_join
from footfall.llm.tasks import BATCH_BYTES, Columns, map_column, map_groups
from footfall.llm.text import utf8
from footfall.operators.graph import connected_components
from footfall.scratch import materialize, scratch_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Approximate number of fingerprints on each side (residents and visitors) of a comparison tile.
TILE_SIZE = 1024
SHINGLES_PER_STEP = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles. Words are
    split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is
    treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null and empty texts
    have fingerprint 0, which is matched like any other. A row with a null id can connect other
    rows, but is ignored when choosing the component id.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return {
            "bits": [fingerprint(text, shingle_words) for text in texts.to_pylist()]
        }

    fingerprint_col = map_column(utf8("text"), compute_fingerprints, "bits BIGINT")[
        "bits"
    ]
    return group_fingerprints(
        docs.select("doc_id", fingerprint_col.alias("fingerprint")), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, unchanged.

    Rows with the same id and text are deduplicated. Rows with a null id are never dropped as
    near-duplicates.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    retained_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Add ``component_id`` to rows with a ``doc_id`` and a non-null ``fingerprint``."""
    with scratch_tables(df.sparkSession) as checkpoint:
        df = checkpoint(df.select("doc_id", "fingerprint"))
        distinct_fingerprints = checkpoint(_min_id_per_group(df, "fingerprint"))
        tiles = _assign_tiles(
            assign_anchors(distinct_fingerprints, max_distance), tile_side, checkpoint
        )
        build_forest = partial(_spanning_forest, max_distance=max_distance)
        edges = map_groups(tiles, build_forest, "a BIGINT, b BIGINT", BATCH_BYTES)

        membership = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        components = checkpoint(
            _min_id_per_group(
                membership.join(distinct_fingerprints, "fingerprint"), "component"
            )
        )
        labeled = salted_join(
            membership, components, components.select("component", "size")
        )
        component_ids = (
            distinct_fingerprints.unionByName(labeled.drop("component"))
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("component_id"))
        )
        grouped = salted_join(
            df, component_ids, distinct_fingerprints.select("fingerprint", "size")
        )
        return materialize(grouped.select("doc_id", "fingerprint", "component_id"))


def _min_id_per_group(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("size")
    )


def _assign_tiles(
    assignments: DataFrame, tile_side: int, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split each anchor's comparisons into tiles, returning ``(group, resident, fingerprint)``.

    An anchor's residents are hashed to the rows of a grid and all its visitors to the columns, so
    each resident-visitor pair shares one group.
    """
    skewed_anchors = checkpoint(
        assignments.groupBy("anchor")
        .agg(F.count("*").alias("visitors"), F.count_if("at_home").alias("residents"))
        .filter(F.col("visitors") > tile_side)
    )
    with_counts = salted_join(
        assignments, skewed_anchors, skewed_anchors.select("anchor", "visitors"), "left"
    )

    def count_buckets(count_col: str) -> Column:
        return F.greatest(F.ceil(F.col(count_col) / tile_side), F.lit(1))

    def replicate_to_tiles(
        n_buckets: Column, n_other_buckets: Column, is_resident: bool
    ) -> Column:
        bucket = F.pmod(F.xxhash64("fingerprint"), n_buckets)

        def build_tile_entry(other_bucket: Column) -> Column:
            tile = (bucket, other_bucket) if is_resident else (other_bucket, bucket)
            return F.struct(F.xxhash64("anchor", *tile), F.lit(is_resident))

        return F.transform(F.sequence(F.lit(0), n_other_buckets - 1), build_tile_entry)

    grid_rows = count_buckets("residents")
    grid_columns = count_buckets("visitors")
    resident_tiles = F.when(
        F.col("at_home"), replicate_to_tiles(grid_rows, grid_columns, True)
    )
    all_tiles = F.concat(
        replicate_to_tiles(grid_columns, grid_rows, False),
        resident_tiles.otherwise(F.array()),
    )
    return with_counts.select(
        F.inline(all_tiles).alias("group", "resident"), "fingerprint"
    )


def _spanning_forest(tiles: pa.RecordBatch, max_distance: int) -> Columns:
    groups = tiles["group"].to_numpy()
    is_resident = tiles["resident"].to_numpy(zero_copy_only=False)
    fingerprints, nodes = np.unique(
        tiles["fingerprint"].to_numpy(), return_inverse=True
    )
    residents = nodes[is_resident]
    visitors = nodes[~is_resident]
    offsets = np.searchsorted(groups[~is_resident], groups[is_resident], side="left")
    counts = (
        np.searchsorted(groups[~is_resident], groups[is_resident], side="right")
        - offsets
    )

    roots = np.arange(len(fingerprints))
    for start in range(0, len(residents), TILE_SIZE):
        chunk = slice(start, start + TILE_SIZE)
        resident_indices, visitor_indices = expand_ranges(offsets[chunk], counts[chunk])
        src = residents[chunk][resident_indices]
        dst = visitors[visitor_indices]
        is_match = (
            np.bitwise_count((fingerprints[src] ^ fingerprints[dst]).view(np.uint64))
            <= max_distance
        )
        roots = _union_components(roots, src[is_match], dst[is_match])
    has_parent = roots != np.arange(len(fingerprints))
    return {"a": fingerprints[roots[has_parent]], "b": fingerprints[has_parent]}


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find over the ``(src, dst)`` edges and return the root of every node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
