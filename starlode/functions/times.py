"""Helpers for UTC timestamps stored as strings. All are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlode.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Inclusive epoch-millisecond bounds for the years 1 to 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_utc_datetime(text: str) -> datetime:
    """Parse a date or datetime job parameter, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def parse_time(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``. Return null if it is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"),
    )


def valid_time(text: ColumnOrName) -> Column:
    """Return the string if it is a valid timestamp, otherwise null. Valid strings sort chronologically."""
    return F.when(parse_time(text).isNotNull(), as_column(text))


def month_of(text: ColumnOrName) -> Column:
    """Return the ``yyyy-MM`` prefix of a valid timestamp, otherwise null."""
    return F.substring(valid_time(text), 1, 7)


def is_valid_since(text: ColumnOrName, start: str) -> Column:
    """Check for a valid timestamp at or after ``start``. The string comparison allows predicate pushdown."""
    lower_bound = (
        parse_utc_datetime(start).replace(tzinfo=None).isoformat(" ", "seconds")
    )
    return (as_column(text) >= lower_bound) & parse_time(text).isNotNull()


def time_from_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp. Return null outside the years 1 to 9999."""
    millis = as_column(millis)
    return F.timestamp_millis(F.when(millis.between(*_MILLIS_RANGE), millis))


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + F.make_dt_interval(secs=F.unix_seconds(timestamp))).cast("string")


def whole_days(seconds: Column) -> Column:
    """Count the full 24-hour periods in a duration, not the calendar-day boundaries crossed."""
    return F.floor(seconds / SECONDS_PER_DAY)
