"""Timestamp and date helpers. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    sequence,
    timestamp_seconds,
    transform,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from matchlake.functions.ratios import integer_divide

SECONDS_PER_DAY = 86_400
LAST_MILLISECOND_OF_9999 = 253_402_300_799_999
ISO_INSTANT_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$"


def epoch_to_timestamp(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to a whole-second timestamp, or null outside years 1970-9999."""
    return when(
        epoch_millis.between(0, LAST_MILLISECOND_OF_9999),
        timestamp_seconds(integer_divide(epoch_millis, 1000)),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of the dates from ``start`` to ``end``, inclusive."""
    return transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset, returning null for any other string."""
    return when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))
