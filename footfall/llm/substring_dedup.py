"""Word-level substring deduplication using suffix automata over a sharded reference corpus.

The corpus is matched against itself: candidate passages are sharded so that all occurrences of a
window land in the same shard (see ``repeats``). Tasks build one suffix automaton per shard. Text
is streamed through the automata to compute its matching statistics, and the maximal spans covered
by sufficiently long matches are removed.

If the shards total at most ``max_broadcast_words``, their automata are broadcast and whole
documents are scanned without a shuffle. A larger reference is too big to broadcast, so each
automaton stays in the task that built it and receives only the passages that can match it. Both
strategies produce the same result.
"""

import math
import pickle
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.repeats import WORDS, RepeatSearch
from footfall.llm.suffix_automaton import RepeatAutomaton
from footfall.llm.tasks import BATCH_BYTES, Columns, map_column, map_groups
from footfall.llm.text import WHITESPACE_TOKENIZER, SPANS_SCHEMA, utf8, row_as_struct
from footfall.operators.frames import with_computed
from footfall.scratch import scratch_tables

MIN_WORDS = 35
# An automaton uses about 500 bytes of memory per word.
SHARD_WORDS = 200_000
MAX_BROADCAST_WORDS = 400_000


def find_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the maximal repeated word ``spans`` and the ``kept`` text for every row.

    Words are split on ASCII whitespace and compared exactly. A word is repeated if it belongs to a
    sequence of ``min_words`` words that also occurs at another position, in any row. All
    occurrences are removed, including the first, so a duplicated row of at least that length loses
    all its words. Null text has no words and stays null. Retained words keep their whitespace.
    """
    annotated_docs = _with_spans(
        docs.select("doc_id", "text"), min_words, shard_words, max_broadcast_words
    )
    retained_text = WHITESPACE_TOKENIZER.without(F.col("doc.text"), F.col("spans"))
    return annotated_docs.select("doc.doc_id", "spans", retained_text.alias("kept"))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove repeated spans from each document, dropping documents that are entirely repeats."""
    return WHITESPACE_TOKENIZER.remove(
        _with_spans(docs, min_words, SHARD_WORDS, MAX_BROADCAST_WORDS)
    )


def repeated_spans(
    passages: Sequence[Sequence[bytes]], copies: Sequence[int], window: int
) -> list[list[tuple[int, int]]]:
    """Return each passage's spans covered by windows that occur at least twice in the input."""
    automaton = RepeatAutomaton(passages, copies)
    return [automaton.spans(words, window) for words in passages]


class _SerializedShards:
    """Pickled automata for broadcasting, deserialized lazily once per Python worker."""

    def __init__(self, pickled: Sequence[bytes]) -> None:
        self._pickled = pickled

    @cached_property
    def _automata(self) -> list[RepeatAutomaton]:
        return list(map(pickle.loads, self._pickled))

    def spans(self, words: Sequence[bytes], min_words: int) -> list[tuple[int, int]]:
        shard_spans = (
            span
            for automaton in self._automata
            for span in automaton.spans(words, min_words)
        )
        merged = []
        for start, end in sorted(shard_spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(merged[-1][1], end)
            else:
                merged.append((start, end))
        return merged


def _with_spans(
    docs: DataFrame, min_words: int, shard_words: int, max_broadcast_words: int
) -> DataFrame:
    search = RepeatSearch(WORDS, min_words, repeated_spans, shard_words)
    with scratch_tables(docs.sparkSession) as checkpoint:
        candidates = search.candidates(docs, checkpoint)
        total_words = candidates.passages.agg(F.sum("length")).first()[0] or 1
        if total_words > max_broadcast_words:
            return search.annotate(docs, candidates, checkpoint)
        shards = _build_shards(
            candidates.passages, math.ceil(total_words / shard_words)
        )
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards)

    def find_spans(texts: pa.Array) -> Columns:
        tokenized_docs = map(WORDS.split, texts.to_pylist())
        return {
            "spans": [
                broadcast_shards.value.spans(words, min_words)
                for words in tokenized_docs
            ]
        }

    spans = map_column(utf8("doc.text"), find_spans, f"spans {SPANS_SCHEMA}")["spans"]
    return with_computed(docs.select(row_as_struct()), "spans", spans)


def _build_shards(passages: DataFrame, n_shards: int) -> _SerializedShards:
    def build_automaton(shard: pa.RecordBatch) -> Columns:
        words = map(WORDS.split, shard["text"].to_pylist())
        return {
            "automaton": [
                pickle.dumps(RepeatAutomaton(words, shard["copies"].to_pylist()))
            ]
        }

    sharded = passages.withColumn("group", F.pmod("group", F.lit(n_shards)))
    automata = map_groups(sharded, build_automaton, "automaton BINARY", BATCH_BYTES)
    return _SerializedShards([row.automaton for row in automata.collect()])
