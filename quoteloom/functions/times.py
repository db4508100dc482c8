"""UTC calendar arithmetic on epoch seconds."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def period_index(timestamp: Column | str, period_seconds: Column | int) -> Column:
    """Return the number of complete periods between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its period, aligned to the epoch (midnight UTC)."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_year(timestamp: Column | str) -> Column:
    return F.year(utc_day(timestamp))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` in UTC with second precision, e.g. ``2024-12-31 23:59:59``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def format_utc_hour(timestamp: Column | str) -> Column:
    """Format the UTC hour of ``timestamp`` as a path-safe string, e.g. ``2024-12-31T23``."""
    return F.translate(
        F.substring_index(format_utc_timestamp(timestamp), ":", 1), " ", "T"
    )


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a timestamp literal."""
    return F.lit(datetime(day.year, day.month, day.day, tzinfo=UTC))


def is_in_year(timestamp: Column, year: int) -> Column:
    """Check whether ``timestamp`` is in a UTC year, using a range to allow predicate pushdown."""
    return (timestamp >= utc_midnight(date(year, 1, 1))) & (
        timestamp < utc_midnight(date(year + 1, 1, 1))
    )


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to ``timestamp``, regardless of DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds after truncating both timestamps to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)
