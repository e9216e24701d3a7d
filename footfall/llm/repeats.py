"""Corpus partitioning that co-locates all occurrences of a window in one small group.

Exact duplicate detection needs a text index, and no single task can hold one for a whole corpus.
Identical windows have the same minimizer, so windows can be partitioned by minimizer and each group
indexed independently:

1. Compute each text's minimizers. A window whose minimizer occurs once cannot be a duplicate.
2. Extract the remaining windows as passages, each a run of windows assigned to the same group. Rare
   minimizers from the same text segment share a group, which keeps passages long.
3. Deduplicate the passages, keeping a copy count for each.
4. Run a matcher on each group to find its duplicate windows. Oversized groups are recursively
   repartitioned using longer n-grams, until the n-gram is the whole window.

Minimizers only determine partitioning, so hash collisions affect performance but not correctness.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.joins import target_partition_size, salted_join
from footfall.llm.minimizers import minimizer_runs
from footfall.llm.tasks import Columns, map_batches, map_groups
from footfall.llm.text import (
    WHITESPACE_TOKENIZER,
    SPANS_SCHEMA,
    collect_spans,
    content_key,
    utf8,
    row_as_struct,
)
from footfall.scratch import materialize

# Minimizers with at most MAX_RARE_RUNS runs are grouped by text segment. A segment is
# WINDOWS_PER_SEGMENT times the window length.
MAX_RARE_RUNS = 64
WINDOWS_PER_SEGMENT = 16
# A group is repartitioned if it exceeds both the target partition size and this many segments.
MIN_HOT_GROUP_SEGMENTS = 8
# Each repartitioning pass reduces the number of n-grams per window by this factor.
REFINEMENT = 16
# Very long words count as multiple units, so that a limit on units also limits bytes.
MAX_UNIT_BYTES = 32
# Small groups are matched together in batches of about this size for CPU cache efficiency.
MATCH_BATCH_BYTES = 128 << 10

# Maps (passages, copy counts, window size) to each passage's spans covered by duplicate windows.
Matcher = Callable[
    [Sequence[Sequence], Sequence[int], int], list[list[tuple[int, int]]]
]
Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Units:
    """Tokenization strategy: how to split text into units and join, encode and count them."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    numbers: Callable[[Sequence], np.ndarray]
    at_least: Callable[[Column, int], Column]


BYTES = Units(
    split=bytes,
    join=bytes,
    numbers=lambda text: np.frombuffer(text, np.uint8),
    at_least=lambda text, count: F.octet_length(text) >= count,
)
WORDS = Units(
    split=bytes.split,
    join=b" ".join,
    numbers=lambda words: np.fromiter(map(zlib.crc32, words), np.uint32),
    at_least=WHITESPACE_TOKENIZER.at_least,
)


@dataclass(frozen=True)
class Candidates:
    """Passages that may contain duplicates. Texts and passages are identified by content key."""

    # (group, key, text, length, copies): one row per distinct passage.
    passages: DataFrame
    # (key, source, start, copies): each passage's location and the copy count of its source text.
    places: DataFrame


@dataclass(frozen=True)
class RepeatSearch:
    """A duplicate window search that limits each group to ``max_group`` units."""

    units: Units
    window: int
    matcher: Matcher
    max_group: int
    depth: int = 0

    @property
    def gram(self) -> int:
        """N-gram size: long enough to be rare, short enough that many windows share a minimizer."""
        return self.window - (self.window * 3 // 5) // REFINEMENT**self.depth

    @property
    def stretch(self) -> int:
        """Segment length, which is also the maximum number of windows per passage."""
        return WINDOWS_PER_SEGMENT * self.window

    def candidates(self, docs: DataFrame, keep: Materializer) -> Candidates:
        """Return candidate passages that cover every duplicate window in ``docs``."""
        texts = docs.select(
            utf8("text").alias("text"), F.lit(1).cast("long").alias("copies")
        )
        return self._partition(texts.withColumn("key", content_key("text")), keep)

    def annotate(
        self, docs: DataFrame, candidates: Candidates, keep: Materializer
    ) -> DataFrame:
        """Return each row as a ``doc`` struct, with the ``spans`` covered by duplicate windows."""
        spans = materialize(self._spans(candidates, keep))
        # Texts shorter than a window never match, and their copies were not counted for salting.
        # Vary their join key by partition to avoid skew.
        has_window = self.units.at_least(F.col("text"), self.window)
        placeholder_key = utf8(F.spark_partition_id().cast("string"))
        join_key = F.when(has_window, content_key(utf8("text"))).otherwise(
            placeholder_key
        )
        keyed_docs = docs.select(row_as_struct(), join_key.alias("key"))
        joined = salted_join(keyed_docs, spans, spans.select("key", "copies"), "left")
        return joined.select("doc", F.coalesce("spans", F.array()).alias("spans"))

    def _partition(self, texts: DataFrame, keep: Materializer) -> Candidates:
        run_schema = (
            "key BINARY, minimizer BIGINT, start INT, end INT, occurrences BIGINT"
        )
        runs = keep(map_batches(texts, self._runs, run_schema))
        shared_minimizers = keep(self._shared_minimizers(runs))
        run_struct = F.struct("start", "end", "group", "is_rare")
        candidate_runs = keep(
            salted_join(
                runs, shared_minimizers, shared_minimizers.select("minimizer", "runs")
            )
            .groupBy("key")
            .agg(F.sort_array(F.collect_set(run_struct)).alias("runs"))
        )
        dedup_aggs = F.first("text").alias("text"), F.sum("copies").alias("copies")
        sources = texts.groupBy("key").agg(*dedup_aggs).join(candidate_runs, "key")
        schema = "source BINARY, start INT, group BIGINT, text BINARY, length INT, copies BIGINT"
        slices = keep(
            map_batches(sources, self._cut, schema).withColumn(
                "key", content_key("text")
            )
        )
        passages = keep(slices.groupBy("group", "key", "length").agg(*dedup_aggs))
        return Candidates(passages, slices.select("key", "source", "start", "copies"))

    def _shared_minimizers(self, runs: DataFrame) -> DataFrame:
        segment_id = F.xxhash64("key", F.floor(F.col("start") / self.stretch))
        is_rare = F.col("runs") <= (0 if self.depth else MAX_RARE_RUNS)
        group = F.when(is_rare, F.col("stretch")).otherwise(F.col("minimizer"))
        return (
            runs.groupBy("minimizer")
            .agg(
                F.count("*").alias("runs"),
                F.sum("occurrences").alias("occurrences"),
                F.min(segment_id).alias("stretch"),
            )
            .filter(F.col("occurrences") > 1)
            .select("minimizer", "runs", group.alias("group"), is_rare.alias("is_rare"))
        )

    def _spans(self, candidates: Candidates, keep: Materializer) -> DataFrame:
        """Return ``(key, copies, spans)`` for each distinct text with a duplicate window."""
        copy_counts = candidates.passages.select("key", "copies")
        passage_spans = self._passage_spans(candidates.passages, keep)
        return (
            salted_join(candidates.places, passage_spans, copy_counts)
            .select("source", "copies", "start", F.explode("spans").alias("span"))
            .groupBy(F.col("source").alias("key"), "copies")
            .agg(
                collect_spans(F.expr("start + span.start"), F.expr("start + span.end"))
            )
            .toDF("key", "copies", "spans")
        )

    def _passage_spans(self, passages: DataFrame, keep: Materializer) -> DataFrame:
        def match_groups(df: DataFrame) -> DataFrame:
            schema = f"key BINARY, spans {SPANS_SCHEMA}"
            return map_groups(df, self._match, schema, MATCH_BATCH_BYTES)

        if self.depth and self.gram == self.window:
            return match_groups(passages)
        group_sizes = passages.groupBy("group").agg(F.sum("length").alias("length"))
        total, largest = group_sizes.agg(F.sum("length"), F.max("length")).first()
        # Recursive passes reuse the full dataset's size limit rather than deriving their own.
        min_size = (
            self.max_group if self.depth else MIN_HOT_GROUP_SEGMENTS * self.stretch
        )
        max_group = target_partition_size(
            passages.sparkSession, total, min_size, self.max_group
        )
        if (largest or 0) <= max_group:
            return match_groups(passages)
        hot_groups = keep(
            group_sizes.filter(F.col("length") > max_group).select("group")
        )
        sub_search = replace(self, max_group=max_group, depth=self.depth + 1)
        repartitioned = sub_search._partition(
            passages.join(hot_groups, "group", "left_semi"), keep
        )
        matched = match_groups(passages.join(hot_groups, "group", "left_anti"))
        return matched.unionByName(
            sub_search._spans(repartitioned, keep).drop("copies")
        )

    def _runs(self, texts: pa.RecordBatch) -> Columns:
        runs_per_text = [
            minimizer_runs(
                self.units.numbers(self.units.split(text)), self.window, self.gram
            )
            for text in texts["text"].to_pylist()
        ]
        row_indices = np.repeat(np.arange(len(texts)), list(map(len, runs_per_text)))
        minimizers, starts, ends, n_positions = np.concatenate(runs_per_text).T
        return {
            "key": texts["key"].take(row_indices),
            "minimizer": minimizers,
            "start": starts,
            "end": ends,
            "occurrences": n_positions * texts["copies"].to_numpy()[row_indices],
        }

    def _cut(self, sources: pa.RecordBatch) -> Columns:
        slices = []
        for source in sources.to_pylist():
            units = self.units.split(source["text"])
            for start, end, group in self._passage_bounds(source["runs"]):
                passage = units[start : end + self.window - 1]
                text = self.units.join(passage)
                length = max(len(passage), len(text) // MAX_UNIT_BYTES)
                slices.append(
                    (source["key"], start, group, text, length, source["copies"])
                )
        return dict(
            zip(("source", "start", "group", "text", "length", "copies"), zip(*slices))
        )

    def _passage_bounds(self, runs: Sequence[dict]) -> Iterator[tuple[int, int, int]]:
        """Merge adjacent runs in the same group, then split any that exceed the length limit.

        A frequent minimizer's run can only exceed the number of n-grams per window in periodic
        text. Splitting at that length makes the interior chunks of all such runs identical, so
        they can be deduplicated.
        """
        merged = []
        for run in runs:
            if merged and (merged[-1]["end"], merged[-1]["group"]) == (
                run["start"],
                run["group"],
            ):
                merged[-1]["end"] = run["end"]
            else:
                merged.append(run)
        for run in merged:
            max_windows = (
                self.stretch if run["is_rare"] else self.window - self.gram + 1
            )
            for start in range(run["start"], run["end"], max_windows):
                yield start, min(start + max_windows, run["end"]), run["group"]

    def _match(self, passages: pa.RecordBatch) -> Columns:
        units = [self.units.split(text) for text in passages["text"].to_pylist()]
        spans = self.matcher(units, passages["copies"].to_pylist(), self.window)
        return {"key": passages["key"], "spans": spans}
