"""Field and timestamp parsing for the Combined Log Format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import ascii_lower, nth_word
from footfall.scopes import DAY, HOUR, MINUTE

LINE_FIELDS = (
    "client_ip",
    "ident",
    "remote_user",
    "time_text",
    "request",
    "status",
    "bytes_sent",
    "referer",
    "user_agent",
)

# One capture group per field, plus one for the closing quote. Each delimited field ends at the
# earliest possible delimiter. If the remainder fails to match there, it cannot match later either,
# so the groups are atomic. This prevents catastrophic backtracking: a malicious line full of
# quotes and brackets takes linear time instead of stalling a task.
LINE_PATTERN = (
    r"(?>.*?(\d{1,3}(?:\.\d{1,3}){3})? (\S++) (\S++) \[)"
    r'(?>(.+?)\] ")'
    r'(?>(.*?)" (\d{3}) (\S++) ")'
    r'(?>(.*?)" ")'
    r'([^"\n]*+)(")'
)

# Match the text before and after the request in a simple line (see ``is_simple_line``).
PLAIN_HEAD_PATTERN = r"\A\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3} \S+ \S+ \[[^\[\]]+\] \z"
PLAIN_RESPONSE_PATTERN = r"\A \d{3} \S+ \z"

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Both match dd/MM/yyyy:HH:mm:ss +hhmm. The lenient pattern does not range-check the date or time.
LENIENT_TIME_PATTERN = r"\A\d\d/\d\d/\d{4}(:\d\d){3} [+-]([01]\d|2[0-3])[0-5]\d\z"
STRICT_TIME_PATTERN = (
    rf"(?i)\A\d\d/(0[1-9]|1[0-2]|{'|'.join(MONTH_NAMES)})/(?!0000)\d{{4}}"
    r":([01]\d|2[0-3])(:[0-5]\d){2} [+-]((0\d|1[0-7])[0-5]\d|1800)\z"
)


def split_on_quotes(line: Column) -> Column:
    """Split a line on its first six double quotes."""
    return F.split(line, '"', 7)


def is_simple_line(parts: Column) -> Column:
    """Check whether a line starts with an IP and its first six quotes are field delimiters.

    Nearly all lines qualify for this fast path. Extracting fields from the split parts gives the
    same result as matching ``LINE_PATTERN`` in half the time.
    """
    head, _, response, _, separator, _, tail = (F.get(parts, i) for i in range(7))
    return (
        tail.isNotNull()
        & (separator == " ")
        & head.rlike(PLAIN_HEAD_PATTERN)
        & response.rlike(PLAIN_RESPONSE_PATTERN)
    )


def extract_simple_fields(parts: Column) -> list[Column]:
    """Extract the ``LINE_FIELDS`` from a line that passes ``is_simple_line``."""
    head, request, response, referer, _, agent = (F.get(parts, i) for i in range(6))
    client = [nth_word(head, n) for n in (1, 2, 3)]
    time = F.substring_index(F.substring_index(head, "[", -1), "]", 1)
    return [
        *client,
        time,
        request,
        nth_word(response, 2),
        nth_word(response, 3),
        referer,
        agent,
    ]


def extract_line_groups(line: Column | str) -> Column:
    """Extract the ``LINE_FIELDS`` and the closing quote from any line, as an array.

    For a malformed line, the quote element is empty and the others are undefined. The line is
    rewritten as its capture groups joined by newlines, which no field can contain. This needs a
    single regex pass, whereas ``regexp_extract`` needs one per field.
    """
    full_line_pattern = rf"(?d)\A(?:{LINE_PATTERN})?(?s:.*)"
    replacement = "\n".join(f"${group}" for group in range(1, len(LINE_FIELDS) + 2))
    return F.split(F.regexp_replace(line, full_line_pattern, replacement), "\n")


def parse_record_time(text: Column) -> Column:
    """Parse a record timestamp leniently: numeric months only; 31/02/2024 rolls over to 2 March."""
    month_start = _first_of_month(text, _parse_int(text, 4))
    return F.when(text.rlike(LENIENT_TIME_PATTERN), _instant(text, month_start))


def parse_logged_time(text: Column) -> Column:
    """Parse a line's event time, accepting numeric or named months. Return null if invalid."""
    month_name = ascii_lower(F.substring(text, 4, 3))
    month_index = F.array_position(F.lit(list(MONTH_NAMES)), month_name).cast("int")
    month_start = _first_of_month(
        text,
        F.when(F.substring(text, 6, 1) == "/", _parse_int(text, 4)).otherwise(
            month_index
        ),
    )
    is_valid_day = _parse_int(text, 1).between(1, F.dayofmonth(F.last_day(month_start)))
    return F.when(
        text.rlike(STRICT_TIME_PATTERN) & is_valid_day, _instant(text, month_start)
    )


def _parse_int(text: Column, position: int, length: int = 2) -> Column:
    return F.substring(text, position, length).try_cast("int")


def _first_of_month(text: Column, month: Column) -> Column:
    # The month is two or three characters long, so later fields are indexed from the end.
    return F.add_months(
        F.make_date(_parse_int(text, -19, 4), F.lit(1), F.lit(1)), month - 1
    )


def _instant(text: Column, month_start: Column) -> Column:
    epoch_day = F.unix_date(month_start).cast("long") + _parse_int(text, 1) - 1
    time_s = (
        _parse_int(text, -14) * HOUR
        + _parse_int(text, -11) * MINUTE
        + _parse_int(text, -8)
    )
    utc_offset_s = _parse_int(text, -4) * HOUR + _parse_int(text, -2) * MINUTE
    sign = F.when(F.substring(text, -5, 1) == "-", -1).otherwise(1)
    return F.timestamp_seconds(epoch_day * DAY + time_s - sign * utc_offset_s)
