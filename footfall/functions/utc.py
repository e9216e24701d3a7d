"""UTC date and time arithmetic, independent of the session and system time zones."""

import math
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.scopes import DAY


def to_utc(dt: datetime | date) -> datetime:
    """Interpret dates as midnight UTC and naive datetimes as UTC. Aware datetimes are unchanged."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time())
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def to_epoch_seconds(dt: datetime | date) -> int:
    return math.floor(to_utc(dt).timestamp())


def timestamp_literal(epoch_seconds: int) -> Column:
    """Convert epoch seconds to a timestamp literal that supports predicate pushdown."""
    return F.timestamp_seconds(F.lit(epoch_seconds))


def read_as_utc(ts_ntz: Column) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` column as a UTC timestamp."""
    since_epoch = ts_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.timestamp_seconds(since_epoch.cast("decimal(20, 6)"))


def period_number(ts: Column | str, period_s: int) -> Column:
    """Return the number of whole ``period_s``-second periods between the epoch and ``ts``."""
    return F.floor(F.unix_seconds(ts) / period_s)


def period_start(ts: Column | str, period_s: int) -> Column:
    return F.timestamp_seconds(period_number(ts, period_s) * period_s)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def week_start(ts: Column | str) -> Column:
    """Return the date of the Monday on or before ``ts``."""
    return F.trunc(utc_date(ts), "week")


def month_start(ts: Column | str) -> Column:
    return F.trunc(utc_date(ts), "month")


def midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY)
