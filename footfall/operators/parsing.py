"""Parse raw log lines into records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.log_format import (
    LINE_FIELDS,
    split_on_quotes,
    is_simple_line,
    extract_line_groups,
    parse_logged_time,
    extract_simple_fields,
    parse_record_time,
)
from footfall.operators.frames import with_computed

RECORD_FIELDS = tuple("ts" if name == "time_text" else name for name in LINE_FIELDS)


def with_fields(lines: DataFrame) -> DataFrame:
    """Parse ``log_line``, adding a ``parsed`` flag and the ``LINE_FIELDS`` columns to every row.

    Null or malformed lines get empty strings for all fields. A well-formed line whose client
    address is not in dotted-quad format gets a null ``client_ip``.
    """
    fields_or_empty = {
        name: F.when(F.col("parsed"), F.col(name)).otherwise("") for name in LINE_FIELDS
    }
    return _with_regex_fields(lines).withColumns(fields_or_empty)


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines into fields, dropping malformed lines."""
    return _with_regex_fields(lines).filter("parsed").drop("parsed")


def with_record_time(df: DataFrame) -> DataFrame:
    """Add ``ts`` using the lenient numeric parser ``parse_record_time``."""
    return df.withColumn("ts", parse_record_time(F.col("time_text")))


def with_logged_time(df: DataFrame) -> DataFrame:
    """Add ``logged_ts`` using the strict parser ``parse_logged_time``."""
    return with_computed(df, "logged_ts", parse_logged_time(F.col("time_text")))


def _with_regex_fields(lines: DataFrame) -> DataFrame:
    line = F.coalesce("log_line", F.lit(""))
    pieces = F.col("pieces")
    captures = F.col("captures")
    split_lines = with_computed(lines, "pieces", split_on_quotes(line))
    matched = with_computed(
        split_lines,
        "captures",
        F.when(~is_simple_line(pieces), extract_line_groups(line)),
    )
    values = [
        F.coalesce(captures[i], simple_field)
        for i, simple_field in enumerate(extract_simple_fields(pieces))
    ]
    fields = dict(zip(LINE_FIELDS, values, strict=True))
    fields["client_ip"] = F.when(fields["client_ip"] != "", fields["client_ip"])
    is_parsed = captures.isNull() | (captures[len(LINE_FIELDS)] != "")
    return matched.withColumns({"parsed": is_parsed, **fields}).drop(
        "pieces", "captures"
    )
