"""Timestamp helpers. Values are ``timestamp_ntz`` in UTC, and nothing here depends on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    expr,
    left,
    length,
    lit,
    right,
    timestamp_micros,
    trim,
    unix_micros,
    when,
    window,
)

from flowwarden.functions.numbers import floor_divide

MICROS = 1_000_000
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_PATTERN = "[0-9]{2}:[0-5][0-9]:[0-5][0-9]"
_YEAR_FIRST_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}[ T]{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?"
)
_OFFSET_PATTERN = "[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_DAY_FIRST_PATTERN = rf"\A[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN} {_TIME_PATTERN}"


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive datetimes are treated as UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def parse_year_first_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, returning null if invalid.

    Also accepts a ``T`` separator, fractional seconds, and a trailing ``Z`` or UTC offset.
    """
    text = trim(text)
    local_time = left(text, length(text) - 6).try_cast("timestamp_ntz")
    offset = right(text, lit(6)).try_cast("interval hour to minute")
    return when(
        text.rlike(rf"{_YEAR_FIRST_PATTERN}Z?\z"), text.try_cast("timestamp_ntz")
    ).when(
        text.rlike(rf"{_YEAR_FIRST_PATTERN}{_OFFSET_PATTERN}\z"), local_time - offset
    )


def parse_day_first_timestamp(text: Column) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss``, returning null if invalid."""
    text = trim(text)
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        text.rlike(rf"{_DAY_FIRST_PATTERN}\z"),
        concat(iso_date, text.substr(11, 9)).try_cast("timestamp_ntz"),
    )


def detect_timestamp_format(text: Column) -> Column:
    """Classify a valid timestamp string as ``day_first`` or ``year_first``."""
    return when(text.contains("/"), "day_first").otherwise("year_first")


def event_time(text: Column) -> Column:
    """Parse a day-first or year-first timestamp. Malformed strings and invalid dates yield null, never an error."""
    return when(text.contains("/"), parse_day_first_timestamp(text)).otherwise(
        parse_year_first_timestamp(text)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", timestamp - _epoch(), _microsecond())


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + micros * _microsecond()


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware ``timestamp``, as required by watermarks."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a timezone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(unix_micros(instant))


def period_index(timestamp: Column, seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window containing the timestamp, or null for null input."""
    return floor_divide(epoch_micros(timestamp), seconds * MICROS)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing the timestamp.

    Selecting this column drops rows with a null timestamp.
    """
    return window(timestamp, f"{seconds} seconds").getField("start")
