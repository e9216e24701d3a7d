"""Detect and remove benchmark contamination in training documents.

Texts are normalised to alphanumeric words, with ASCII letters lower-cased. The hashes of the
benchmark items' word windows are broadcast. Every document position is looked up against them, and
each hash match is verified word by word. The scan shuffles only matches and uses no Python UDFs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.text import (
    ALPHANUMERIC_TOKENIZER,
    collect_spans,
    lower_ascii,
    row_as_struct,
)
from footfall.operators.frames import union_all
from footfall.scratch import materialize, scratch_tables

WINDOW_WORDS = 10
# Larger benchmarks are broadcast in chunks of about this size, with one corpus scan per chunk.
MAX_BROADCAST_BYTES = 64 << 20
# Overhead of Spark's row format, in addition to the string data.
BYTES_PER_WORD, BYTES_PER_WINDOW = 16, 96


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, contaminated word ``spans`` and matched ``item_ids`` per row.

    ``benchmark`` has ``item_id`` and ``text``. An item shorter than a window counts as one window.
    Null and empty texts have no words and never match on either side. Item ids are returned as
    distinct, sorted strings; an item with a null id still matches but is not listed. Duplicate rows
    of ``docs`` and rows with a null id are preserved.
    """
    n_words = F.size(ALPHANUMERIC_TOKENIZER.of(F.col("text"))).cast("long")
    keyed = docs.select(_row_key(), "doc_id", n_words.alias("n_words"))
    return _with_contamination(
        keyed,
        _find_contaminated_spans(docs, benchmark, window_words, max_broadcast_bytes),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    spans = _find_contaminated_spans(docs, benchmark, window_words, MAX_BROADCAST_BYTES)
    return (
        docs.select(_row_key(), row_as_struct())
        .join(spans, "key", "left_anti")
        .select("doc.*")
    )


def remove_leaks(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the contaminated spans from each row, dropping rows that are fully contaminated."""
    spans = _find_contaminated_spans(docs, benchmark, window_words, MAX_BROADCAST_BYTES)
    return ALPHANUMERIC_TOKENIZER.remove(
        _with_contamination(docs.select(_row_key(), row_as_struct()), spans)
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return ``(key, spans, item_ids)`` for each contaminated document."""
    with scratch_tables(docs.sparkSession) as materialize_temp:
        windows = materialize_temp(_build_benchmark_windows(benchmark, window_words))
        text_bytes = F.octet_length(F.concat_ws("", "window"))
        total_bytes = F.sum(
            text_bytes + BYTES_PER_WORD * F.size("window") + BYTES_PER_WINDOW
        )
        n_chunks = math.ceil(
            (windows.agg(total_bytes).first()[0] or 1) / max_broadcast_bytes
        )
        chunk_id = F.pmod(F.xxhash64("window", "item_id"), F.lit(n_chunks))
        # Materialize sequentially so that only one broadcast chunk is in memory at a time.
        matches = [
            materialize_temp(_find_window_matches(docs, windows.filter(chunk_id == i)))
            for i in range(n_chunks)
        ]
        return materialize(
            union_all(matches)
            .groupBy("key")
            .agg(
                collect_spans(F.col("start"), F.col("end")).alias("spans"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
        )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        benchmark.select(F.col("item_id").cast("string"), _normalised_words())
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", "start", window_words).alias("window"))
        .distinct()
    )


def _find_window_matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``(key, start, end, item_id)`` for every occurrence of a benchmark window."""
    # Hash each position only at the lengths of the windows that start with its word.
    window_lengths = windows.groupBy(
        F.xxhash64(F.get("window", 0)).alias("first_hash")
    ).agg(F.collect_set(F.size("window")).alias("lengths"))
    windows_by_hash = windows.groupBy(F.xxhash64("window").alias("window_hash")).agg(
        F.collect_list(F.struct("window", "item_id")).alias("entries")
    )
    candidate = F.slice("words", F.col("start") + 1, "length")
    return (
        docs.select(_row_key(), _normalised_words())
        # With an inner explode, the optimizer would re-tokenize each text to filter empty arrays.
        .select("key", "words", F.posexplode_outer("words").alias("start", "word"))
        .join(F.broadcast(window_lengths), F.xxhash64("word") == F.col("first_hash"))
        .select("key", "words", "start", F.explode("lengths").alias("length"))
        .join(
            F.broadcast(windows_by_hash), F.xxhash64(candidate) == F.col("window_hash")
        )
        .select("key", "start", "length", candidate.alias("found"), F.inline("entries"))
        .filter(F.col("found") == F.col("window"))
        .select(
            "key", "start", (F.col("start") + F.col("length")).alias("end"), "item_id"
        )
    )


def _with_contamination(df: DataFrame, spans: DataFrame) -> DataFrame:
    array_cols = {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    return df.join(spans, "key", "left").drop("key").withColumns(array_cols)


def _normalised_words() -> Column:
    return ALPHANUMERIC_TOKENIZER.of(lower_ascii(F.col("text"))).alias("words")


def _row_key() -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
