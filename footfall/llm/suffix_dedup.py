"""Byte-level exact substring deduplication using a suffix array (Lee et al., ACL 2022).

The corpus's suffix array is built in partitions. Suffixes are partitioned by the minimizer of their
first ``min_bytes`` bytes, so all suffixes sharing that prefix are sorted together (see
``repeats``). Each partition is sorted with the difference-cover algorithm, and adjacent suffixes
are compared.

With ``partitioned=False``, the same suffixes are sorted globally across the cluster instead (see
``distributed_suffixes``). This gives the same result at a much higher cost.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import distributed_suffixes
from footfall.llm.difference_cover import MAX_LENGTH, shares_prefix, suffix_array
from footfall.llm.repeats import BYTES, Materializer, RepeatSearch
from footfall.llm.text import gaps, let, utf8, with_text
from footfall.scratch import scratch_tables

MIN_BYTES = 400
MAX_GROUP_BYTES = 1_000_000


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_group_bytes: int = MAX_GROUP_BYTES,
    partitioned: bool = True,
) -> DataFrame:
    """Return ``doc_id``, the maximal repeated ``spans`` and the ``kept`` bytes for every row.

    A UTF-8 byte is repeated if it belongs to a substring of ``min_bytes`` bytes that also occurs at
    another position, in any row. All occurrences are removed, including the first, so a duplicated
    row of at least that length becomes empty. Null text is treated as empty. ``max_group_bytes``
    limits task memory and does not affect the result.
    """
    annotated_docs = _with_spans(
        docs.select("doc_id", "text"), min_bytes, max_group_bytes, partitioned
    )
    retained_bytes = F.array_join(_retained_segments(), "").cast("binary")
    return annotated_docs.select("doc.doc_id", "spans", retained_bytes.alias("kept"))


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_group_bytes: int = MAX_GROUP_BYTES
) -> DataFrame:
    """Remove repeated spans and any multi-byte characters they split. No rows are dropped."""
    valid_segments = F.transform(
        _retained_segments(),
        lambda segment: F.btrim(F.make_valid_utf8(segment), F.lit("\ufffd")),
    )
    annotated_docs = _with_spans(docs, min_bytes, max_group_bytes)
    return with_text(annotated_docs, F.array_join(valid_segments, ""))


def repeated_spans(
    passages: Sequence[bytes], copies: Sequence[int], window: int
) -> list[list[tuple[int, int]]]:
    """Return each passage's spans covered by windows that occur at least twice in the input."""
    text = np.frombuffer(b"".join(passages), np.uint8)
    lengths = np.array(list(map(len, passages)))
    ends = np.cumsum(lengths)
    # Windows that cross a passage boundary are still sorted, but get zero weight.
    is_full_window = np.arange(len(text)) + window <= np.repeat(ends, lengths)
    weights = np.repeat(copies, lengths) * is_full_window

    suffix_order = suffix_array(text)
    class_ids = np.cumsum(~shares_prefix(text, suffix_order, window))
    is_repeated = np.empty(len(text), bool)
    is_repeated[suffix_order] = (np.bincount(class_ids, weights[suffix_order]) > 1)[
        class_ids
    ]

    spans = []
    for mask in np.split(is_repeated & is_full_window, ends[:-1]):
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        spans.append(
            [
                (start, end + window - 1)
                for start, end in zip(boundaries[::2], boundaries[1::2])
            ]
        )
    return spans


class _GlobalSuffixArraySearch(RepeatSearch):
    def _passage_spans(
        self, passages: DataFrame, checkpoint: Materializer
    ) -> DataFrame:
        return distributed_suffixes.find_repeated_spans(
            passages, self.window, checkpoint
        )


def _with_spans(
    docs: DataFrame, min_bytes: int, max_group_bytes: int, partitioned: bool = True
) -> DataFrame:
    if max_group_bytes > MAX_LENGTH // 2:
        raise ValueError(f"a group has at most {MAX_LENGTH // 2} bytes")
    search_cls = RepeatSearch if partitioned else _GlobalSuffixArraySearch
    search = search_cls(BYTES, min_bytes, repeated_spans, max_group_bytes)
    with scratch_tables(docs.sparkSession) as checkpoint:
        return search.annotate(docs, search.candidates(docs, checkpoint), checkpoint)


def _retained_segments() -> Column:
    """Return the segments outside the spans, as strings that may start or end mid-character."""

    def extract_segments(text_bytes: Column) -> Column:
        return F.transform(
            gaps(F.col("spans"), F.length(text_bytes)),
            lambda gap: F.substring(text_bytes, gap.start + 1, gap.length).cast(
                "string"
            ),
        )

    return let(utf8("doc.text"), extract_segments)
