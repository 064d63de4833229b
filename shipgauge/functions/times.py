"""Timestamp parsing and formatting, UTC calendar fields and durations."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    dayofweek,
    dayofyear,
    floor,
    lit,
    to_json,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from shipgauge.functions.columns import ColumnOrName, as_column
from shipgauge.functions.text import format_fixed_point

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
# 1970-01-01 was a Thursday, four days into its Sunday-based week.
_EPOCH_WEEKDAY = 4


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; return null if malformed.

    A plain Spark cast would also accept a bare year or date, and would use the session time zone.
    """
    text = as_column(text)
    with_offset = when(text.rlike(rf"{_DATE_AND_TIME}{_ZONE}\z"), text).when(
        text.rlike(rf"{_DATE_AND_TIME}\z"), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return lit(aware_dt.isoformat()).cast("timestamp")


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor(unix_seconds(timestamp) / 86_400).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_day(timestamp))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """An instant as UTC text with microseconds, like ``2025-04-01T06:00:00.000000``."""
    # The JSON writer is Spark's only timestamp formatter that accepts a time zone option.
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return when(
        as_column(timestamp).isNotNull(),
        to_json(array(timestamp), options).substr(3, 26),
    )


def week_of_year(date: ColumnOrName) -> Column:
    """Return the Sunday-based week (0-53); days before the year's first Sunday are week 0."""
    return floor((dayofyear(date) + 7 - dayofweek(date)) / 7)


def epoch_week(timestamp: ColumnOrName) -> Column:
    """Return the Sunday-based UTC week index since the epoch, which does not reset each year."""
    return floor((epoch_day(timestamp) + _EPOCH_WEEKDAY) / 7).cast("int")


def week_start(week: ColumnOrName) -> Column:
    """Return the Sunday on which an ``epoch_week`` starts."""
    return date_from_unix_date(as_column(week) * 7 - _EPOCH_WEEKDAY)


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def elapsed_hours(start_text: ColumnOrName, end_text: ColumnOrName) -> Column:
    """Return the hours between two timestamp strings, rounded like Python's ``round(x, 2)``."""
    seconds = (
        elapsed_micros(parse_time(start_text), parse_time(end_text)) / MICROS_PER_SECOND
    )
    return format_fixed_point(seconds / 3600, 2).cast("double")
