"""Build a global suffix array over all passages with a shuffle-based difference-cover sort.

This is the distributed-memory variant of DC3 (Kulla and Sanders, "Scalable Parallel Suffix Array
Construction", Parallel Computing 2007). Each suffix is a row. No task holds more than one passage
at a time, and the cost is independent of duplication, but every byte is shuffled many times.

Positions are not renumbered during recursion. At depth d, a suffix consists of every 3^d-th
symbol of its passage, and each symbol represents 3^d bytes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.joins import salted_join
from footfall.llm.repeats import Materializer
from footfall.llm.text import collect_spans

SUFFIX_KEY = ["passage", "position"]
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
ROW_BITS = 33


def find_repeated_spans(
    passages: DataFrame, window_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return ``(key, spans)`` for each ``(key, text, copies)`` row with a repeated window."""
    passages = materialize(
        _with_row_numbers(
            passages.select("key", "text", "copies"), ["key"], "passage", materialize
        )
    )
    candidates = (
        rank_suffixes(_explode_bytes(passages), window_bytes, materialize)
        .join(passages.select("passage", F.length("text").alias("size")), "passage")
        .filter(F.col("position") + window_bytes <= F.col("size"))
    )
    suffix_array = _with_row_numbers(
        candidates.select("rank", *SUFFIX_KEY),
        ["rank", *SUFFIX_KEY],
        "place",
        materialize,
    )
    prefix = F.substring("text", F.col("position") + 1, window_bytes).alias("prefix")
    # Emit each suffix twice so that it shares a key with each of its two neighbours in sort order.
    pair_id = F.explode(F.array("place", F.col("place") + 1)).alias("border")
    return (
        suffix_array.join(passages, "passage")
        .select("key", "position", "copies", prefix, pair_id)
        .withColumn(
            "occurrences", F.sum("copies").over(Window.partitionBy("border", "prefix"))
        )
        .filter(F.col("occurrences") > 1)
        .groupBy("key")
        .agg(
            collect_spans(F.col("position"), F.col("position") + window_bytes).alias(
                "spans"
            )
        )
    )


def rank_suffixes(
    symbols: DataFrame, length: int, materialize: Materializer, stride: int = 1
) -> DataFrame:
    """Return ``(passage, position, rank)`` for each ``(passage, position, symbol)`` row.

    Symbols and ranks are positive. Suffixes that differ within their first ``length`` positions
    are ranked lexicographically. The recursion stops there, so ties are in arbitrary order.
    """
    if stride >= length:
        return symbols.withColumnRenamed("symbol", "rank")
    stride_window = Window.partitionBy("passage", F.col("position") % stride).orderBy(
        "position"
    )

    def lead_columns(name: str) -> dict[str, Column]:
        return {
            f"{name}_{offset}": F.lead(name, offset, 0).over(stride_window)
            for offset in (1, 2)
        }

    residue = F.floor(F.col("position") / stride) % 3
    triples = materialize(
        symbols.withColumns({**lead_columns("symbol"), "residue": residue})
    )
    sample_symbols = _rank_triples(triples.filter(F.col("residue") != 0), materialize)
    sample_ranks = rank_suffixes(sample_symbols, length, materialize, 3 * stride)
    return _merge(
        triples.join(sample_ranks, SUFFIX_KEY, "left").withColumns(
            lead_columns("rank")
        ),
        materialize,
    )


def _rank_triples(sample: DataFrame, materialize: Materializer) -> DataFrame:
    """Replace each triple with its dense rank."""
    triples = sample.select(
        *SUFFIX_KEY, F.struct("symbol", "symbol_1", "symbol_2").alias("triple")
    )
    ranks = _with_row_numbers(
        triples.groupBy("triple").count(), ["triple"], "symbol", materialize
    )
    return salted_join(triples, ranks, ranks.select("triple", "count")).select(
        *SUFFIX_KEY, "symbol"
    )


def _merge(suffixes: DataFrame, materialize: Materializer) -> DataFrame:
    """Rank all suffixes, given the ranks of those with residue 1 or 2.

    No sort key covers all three residues, but each pair of residues has one. So each suffix is
    sorted in the two pairwise lists that include its residue. Its rank is the sum of both row
    numbers, minus its row number within its own residue, which would otherwise be counted twice.
    """
    zero = F.lit(0).cast("long")
    rank_key = ("rank", zero, zero)
    pair_key = ("symbol", "rank_1", zero)
    triple_key = ("symbol", "symbol_1", "rank_2")
    cross_residue_keys = {(0, 1): pair_key, (0, 2): triple_key, (1, 2): rank_key}
    same_residue_keys = {(0,): pair_key, (1,): rank_key, (2,): rank_key}
    entries = [
        F.when(F.col("residue").isin(*residues), F.array(F.lit(list_id), *key))
        for list_id, (residues, key) in enumerate(
            (cross_residue_keys | same_residue_keys).items()
        )
    ]
    sort_cols = ["list", "key_1", "key_2", "key_3"]
    exploded = suffixes.withColumn("entry", F.explode(F.array(*entries))).dropna(
        subset="entry"
    )
    flat = exploded.select(
        *(F.col("entry")[i].alias(name) for i, name in enumerate(sort_cols)),
        *SUFFIX_KEY,
    )
    numbered = _with_row_numbers(
        flat, flat.columns, "place", materialize, restart_at=F.col("list")
    )
    signed_rank = F.when(
        F.col("list") < len(cross_residue_keys), F.col("place")
    ).otherwise(-F.col("place"))
    return numbered.groupBy(SUFFIX_KEY).agg(F.sum(signed_rank).alias("rank"))


def _with_row_numbers(
    df: DataFrame,
    sort_cols: list[str],
    output_col: str,
    materialize: Materializer,
    restart_at: Column | None = None,
) -> DataFrame:
    """Add 1-based row numbers ordered by ``sort_cols``, which must form a unique key.

    Numbering restarts for each value of ``restart_at``, which must be the first sort column. Only
    one summary row per group and range partition passes through a single task.
    """
    group_cols = {
        "series": F.lit(0) if restart_at is None else restart_at,
        "range": F.shiftright(output_col, ROW_BITS),
    }
    ordered = df.orderBy(sort_cols).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    materialized = materialize(ordered.withColumns(group_cols))
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("series").orderBy("range")
    )
    offsets = materialized.groupBy(*group_cols).agg(
        (running_count - F.max(output_col)).alias("shift")
    )
    row_number = (F.col(output_col) + F.col("shift")).alias(output_col)
    return materialized.join(F.broadcast(offsets), [*group_cols], "left").select(
        *df.columns, row_number
    )


def _explode_bytes(passages: DataFrame) -> DataFrame:
    position = F.explode(F.sequence(F.lit(0), F.length("text") - 1))
    byte = F.conv(F.hex(F.substring("text", F.col("position") + 1, 1)), 16, 10).cast(
        "long"
    )
    return passages.withColumn("position", position).select(
        *SUFFIX_KEY, (byte + 1).alias("symbol")
    )
