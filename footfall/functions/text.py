"""Locale-independent string functions that use binary comparison."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def nth_word(text: Column, n: int) -> Column:
    """Return the nth token (1-based) split on single spaces, or the last if there are fewer."""
    return F.substring_index(F.substring_index(text, " ", n), " ", -1)


def has_word_count(text: Column, count: int) -> Column:
    """Check whether splitting on single spaces gives exactly ``count`` tokens (``count`` >= 2)."""
    shorter_prefix, prefix = (
        F.substring_index(text, " ", n) for n in (count - 1, count)
    )
    return (shorter_prefix != text) & (prefix == text)
