"""Time expressions. Days, hours and weeks are in UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from tillwater.functions.numbers import integer_divide

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Components of an ISO-8601 timestamp.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset. Null if it is invalid.

    A plain cast would accept "123456" as a year and apply the session time zone, so the format is
    validated and the offset made explicit first. The common format needs only one regex match.
    """
    text = col(text) if isinstance(text, str) else text
    trimmed = regexp_replace(text, r"(?U)^\s+|(?<!\s)\s++\z", "")
    full_pattern = rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"
    with_offset = (
        when(text.rlike(full_pattern), text)
        .when(trimmed.rlike(full_pattern), trimmed)
        .when(
            trimmed.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            concat(trimmed, lit("Z")),
        )
        .when(trimmed.rlike(rf"^{_DATE_PATTERN}\z"), concat(trimmed, lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval` since the epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    days = integer_divide(unix_micros(floor_timestamp(timestamp, DAY)), to_micros(DAY))
    return date_from_unix_date(days.cast("int"))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / to_micros(SECOND)
