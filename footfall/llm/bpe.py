"""Distributed BPE encoding by tree merge, and decoding.

A long text is recursively halved into short leaves, without searching for safe split points, as it
may have none. The leaves are encoded in separate tasks. Adjacent encodings are then merged up the
same tree: a window around each boundary is re-encoded, and doubled until both of its ends match
the existing tokens.

The result is exact. Pre-tokenization boundaries depend on only a few neighbouring characters, and
within a pre-token a token sequence is the BPE encoding if and only if every adjacent pair is. So
two exact encodings that share a long enough run of tokens can be spliced within that run.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.tasks import Columns, map_batches, map_column
from footfall.llm.text import content_key, null_to_empty
from footfall.llm.vocabulary import Vocabulary

LEAF_SIZE = 32_768
# Number of tokens that must match at each end of a window, in addition to the length of the longest
# special token. They span at least eight characters; no split depends on one more than four away.
MIN_MATCHING_TOKENS = 32


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_size: int = LEAF_SIZE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``token_ids`` for each row, matching a single-pass encoding.

    A null or empty text has no tokens. Duplicate rows and rows with null ids are preserved. A leaf
    has at most ``leaf_size`` characters; only texts longer than ``leaf_size`` bytes are shuffled.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts = docs.select(
        F.struct(*keep).alias("doc"), null_to_empty("text").alias("text")
    )
    is_long = F.octet_length("text") > leaf_size
    short_encoded = texts.filter(~is_long).select("doc", _encode_leaves(vocab_bc))
    long_encoded = _encode_as_trees(texts.filter(is_long), vocab_bc, leaf_size)
    return short_encoded.unionByName(long_encoded).select("doc.*", "token_ids")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into the ``text`` column, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    vocab_bc = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(id_lists: pa.Array) -> Columns:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        vocab_size = len(vocab_bc.value.tokens)
        rows = np.split(ids, end_offsets[:-1])
        return {
            "text": [
                vocab_bc.value.decode(row[(row >= 0) & (row < vocab_size)])
                for row in rows
            ]
        }

    decoded = map_column(F.col("token_ids"), decode_batch, "text STRING")
    return encoded.withColumn("text", decoded["text"])


def split_into_leaves(text: str, leaf_size: int) -> list[str]:
    """Recursively halve a text into ordered leaves of at most ``leaf_size`` characters."""
    if len(text) <= leaf_size:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_size) + split_into_leaves(
        text[middle:], leaf_size
    )


def merge_encodings(leaves: Sequence[np.ndarray], vocabulary: Vocabulary) -> np.ndarray:
    """Merge the encodings of consecutive leaves into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_encodings(leaves[:middle], vocabulary)
    right = merge_encodings(leaves[middle:], vocabulary)
    return _merge_pair(left, right, vocabulary)


def _merge_pair(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    max_special_len = max(
        (len(vocabulary.tokens[i]) for i in vocabulary.special_ids), default=0
    )
    margin = radius = MIN_MATCHING_TOKENS + max_special_len
    while True:
        radius *= 2
        start = max(len(left) - radius, 0)
        end = min(radius, len(right))
        while start > 0 and not vocabulary.starts_character(left[start]):
            start -= 1
        while end < len(right) and not vocabulary.starts_character(right[end]):
            end += 1
        original = np.concatenate([left[start:], right[:end]])
        reencoded = vocabulary.encode(vocabulary.decode(original))
        left_matches = start == 0 or np.array_equal(
            reencoded[:margin], original[:margin]
        )
        right_matches = end == len(right) or np.array_equal(
            reencoded[-margin:], original[-margin:]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], reencoded, right[end:]])


def _encode_as_trees(
    texts: DataFrame, vocab_bc: Broadcast, leaf_size: int
) -> DataFrame:
    def split_batch(batch: pa.RecordBatch) -> Columns:
        trees = [
            split_into_leaves(text, leaf_size) for text in batch["text"].to_pylist()
        ]
        return {
            "tree": batch["tree"].take(
                [row for row, tree in enumerate(trees) for _ in tree]
            ),
            "leaf": [leaf_index for tree in trees for leaf_index in range(len(tree))],
            "text": [leaf for tree in trees for leaf in tree],
        }

    def merge_batch(batch: pa.Array) -> Columns:
        trees = ([leaf.values.to_numpy() for leaf in tree] for tree in batch)
        return {"ids": [merge_encodings(leaves, vocab_bc.value) for leaves in trees]}

    # Key each tree by its content, which unlike a row number is stable across task retries.
    tree_key = F.struct("doc", "count", content_key("text").alias("key")).alias("tree")
    trees = (
        texts.groupBy("doc", "text")
        .count()
        .select(tree_key, _valid_text().alias("text"))
    )
    tree_ddl = trees.schema["tree"].dataType.toDDL().replace(" NOT NULL", "")
    leaves = map_batches(
        trees, split_batch, f"tree STRUCT<{tree_ddl}>, leaf INT, text STRING"
    )
    sorted_encodings = F.sort_array(F.collect_list(F.struct("leaf", "token_ids")))[
        "token_ids"
    ]
    return (
        leaves.repartition("tree", "leaf")
        .select("tree", "leaf", _encode_leaves(vocab_bc))
        .repartition("tree")
        .groupBy("tree")
        .agg(sorted_encodings.alias("leaves"))
        .select(
            "tree.*",
            map_column(F.col("leaves"), merge_batch, "ids ARRAY<INT>")["ids"].alias(
                "ids"
            ),
        )
        .select(
            "doc",
            F.col("ids").alias("token_ids"),
            F.explode(F.sequence(F.lit(1), "count")),
        )
        .select("doc", "token_ids")
    )


def _encode_leaves(vocab_bc: Broadcast) -> Column:
    def encode_batch(texts: pa.Array) -> Columns:
        return {"ids": [vocab_bc.value.encode(text) for text in texts.to_pylist()]}

    return map_column(_valid_text(), encode_batch, "ids ARRAY<INT>")["ids"].alias(
        "token_ids"
    )


def _valid_text() -> Column:
    return F.make_valid_utf8("text")
