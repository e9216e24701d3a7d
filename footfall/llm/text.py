"""Column expressions for word tokenization and for ``[start, end)`` spans of words or bytes."""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT>>"


@dataclass(frozen=True)
class WordTokenizer:
    """Splits text into words on a set of ASCII separator characters."""

    separators: str

    @property
    def _class(self) -> str:
        # List characters individually: the regex engine's bit set lookup is faster than ranges.
        return "".join(rf"\x{ord(separator):02x}" for separator in self.separators)

    def of(self, text: Column) -> Column:
        """Split text into an array of words. Null text gives an empty array."""
        return F.array_remove(F.split(null_to_empty(text), f"[{self._class}]"), "")

    def without(self, text: Column, spans: Column) -> Column:
        """Remove the words in sorted, disjoint ``spans``, along with their trailing separators."""
        leading_separators = F.regexp_extract(text, f"^[{self._class}]*", 0)
        tokens = F.regexp_extract_all(
            text, F.lit(f"[^{self._class}]+[{self._class}]*"), 0
        )

        def extract_segments(tokens: Column) -> Column:
            retained_ranges = gaps(spans, F.size(tokens))
            return F.transform(
                retained_ranges, lambda gap: F.slice(tokens, gap.start + 1, gap.length)
            )

        retained_text = F.concat(
            leading_separators,
            F.array_join(F.flatten(let(tokens, extract_segments)), ""),
        )
        return F.when(F.size(spans) > 0, retained_text).otherwise(text)

    def at_least(self, text: Column, min_words: int) -> Column:
        """Check whether the text has at least ``min_words`` words without fully tokenizing it."""
        trimmed = F.btrim(text, F.lit(self.separators))
        tokens = F.split(trimmed, f"[{self._class}]+", min_words)
        return (trimmed != "") & (F.size(tokens) == min_words)

    def remove(self, df: DataFrame) -> DataFrame:
        """Remove ``spans`` from each ``doc`` and unpack it, dropping any that lose every word."""
        text, spans = F.col("doc.text"), F.col("spans")
        is_retained = (F.size(spans) != 1) | (
            total_span_length(spans) < F.size(self.of(text))
        )
        return with_text(df.filter(is_retained), self.without(text, spans))


WHITESPACE_TOKENIZER = WordTokenizer(string.whitespace)
# Words are runs of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC_TOKENIZER = WordTokenizer(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    slow_path = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(slow_path)


def content_key(content: Column | str) -> Column:
    """Return the first 128 bits of the content's SHA-256 hash, for use as a join key."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def collect_spans(start: Column, end: Column) -> Column:
    """Aggregate spans into a sorted array, merging overlapping and adjacent ones."""
    spans = F.collect_set(F.struct(start.alias("start"), end.alias("end")))

    # With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    def merge_spans(bounds: Column) -> Column:
        starts = bounds[0]
        ends = bounds[1]
        true = F.lit(True)
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), true)
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), true)
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_SCHEMA)

    return let(
        F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge_spans
    )


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of disjoint spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda total, span: total + span.end - span.start)


def gaps(spans: Column, total_length: Column) -> Column:
    """Return ``(start, length)`` for the gaps before, between and after sorted, disjoint spans."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], total_length),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )


def row_as_struct() -> Column:
    """Pack all columns into a ``doc`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("doc")


def with_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack ``doc``, updating ``text`` and ``n_chars`` (if present) for rows with ``spans``."""
    has_spans = F.size("spans") > 0
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in df.schema["doc"].dataType.names:
        n_chars = F.when(has_spans, F.length("text")).otherwise(F.col("doc.n_chars"))
        doc = doc.withField("n_chars", n_chars)
    text = F.when(has_spans, new_text).otherwise(F.col("doc.text"))
    return df.withColumn("text", text).select(doc.alias("doc")).select("doc.*")
