"""Date and time helpers that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_add,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(utc_day(timestamp), "month")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp for file names in ISO 8601 basic format, such as ``20250131T235959Z``."""
    utc_ntz = timestamp_add(
        "second", unix_seconds(timestamp), expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )
    return concat(translate(utc_ntz.cast("string"), " -:", "T"), lit("Z"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` is before ``start``."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
