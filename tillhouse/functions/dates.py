"""Strict parsing of date and time strings, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    month,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    year,
)

from tillhouse.functions.values import quoted

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Full-match patterns for yyyy-MM-dd and HH:mm:ss. Unlike $, \z rejects a trailing newline.
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_date_strict(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for malformed or invalid dates."""
    identifier = quoted(column)
    return expr(
        f"CASE WHEN {identifier} RLIKE r'{_DATE_PATTERN}' THEN try_cast({identifier} AS DATE) END"
    )


def second_of_day(column: str) -> Column:
    """Parse a strict ``HH:mm:ss`` string into seconds since midnight, or null if malformed."""
    identifier = quoted(column)
    hours, minutes, seconds = (
        f"try_cast(substr({identifier}, {pos}, 2) AS INT)" for pos in (1, 4, 7)
    )
    return expr(
        f"CASE WHEN {identifier} RLIKE r'{_TIME_PATTERN}' "
        f"THEN {hours} * {SECONDS_PER_HOUR} + {minutes} * 60 + {seconds} END"
    )


def event_time(date_column: str, time_column: str) -> Column:
    """Combine date and time strings into a UTC timestamp, or null if either is malformed."""
    midnight = unix_date(parse_date_strict(date_column)).cast("long") * SECONDS_PER_DAY
    return timestamp_seconds(midnight + second_of_day(time_column))


def periods_since_epoch(timestamp: str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` since the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        periods_since_epoch(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def month_number(date_column: str) -> Column:
    """Return a sequential month index for computing differences in months."""
    return year(date_column) * 12 + month(date_column)
