"""Strict date and timestamp parsing. Invalid values and format mismatches yield null.

Results are timezone-naive and do not depend on the session's time zone or locale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    day,
    lit,
    make_timestamp_ntz,
    minute,
    second,
    substring,
    try_make_timestamp_ntz,
    when,
    year,
)

SECONDS_PER_DAY = 86_400
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
HOUR_KEY_PATTERN = r"\A(?!0000)[0-9]{8}-[0-9]{2}0000\z"
LOG_TIME_PATTERN = (
    r"\A[0-9]{2}/[A-Za-z]{3}/(?!0000)[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)


def compact_date(text: Column) -> Column:
    """Parse a date formatted like `20240229`."""
    return when(
        text.rlike(COMPACT_DATE_PATTERN), _start_of_hour(text, lit(0)).cast("date")
    )


def hour_start(hour_key: Column) -> Column:
    """Parse an hour key like `20240229-130000` into the timestamp at the start of that hour."""
    return when(
        hour_key.rlike(HOUR_KEY_PATTERN),
        _start_of_hour(hour_key, _substring_to_int(hour_key, 10)),
    )


def log_time(text: Column) -> Column:
    """Parse a log timestamp formatted like `05/Jun/2024:13:07:09`."""
    month = array_position(lit(list(MONTHS)), substring(text, 4, 3)).cast("int")
    date_parts = _substring_to_int(text, 8, length=4), month, _substring_to_int(text, 1)
    time_parts = (
        _substring_to_int(text, 13),
        _substring_to_int(text, 16),
        _substring_to_int(text, 19),
    )
    return when(
        text.rlike(LOG_TIME_PATTERN), try_make_timestamp_ntz(*date_parts, *time_parts)
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would apply the session time zone."""
    date_parts = year(timestamp), F.month(timestamp), day(timestamp)
    return make_timestamp_ntz(*date_parts, F.hour(timestamp), lit(0), lit(0))


def second_of_day(timestamp: Column) -> Column:
    """Return whole seconds since midnight. `timestamp_diff` would apply the session time zone."""
    return (F.hour(timestamp) * 60 + minute(timestamp)) * 60 + second(timestamp)


def _start_of_hour(text: Column, hour: Column) -> Column:
    date_parts = (
        _substring_to_int(text, 1, length=4),
        _substring_to_int(text, 5),
        _substring_to_int(text, 7),
    )
    return try_make_timestamp_ntz(*date_parts, hour, lit(0), lit(0))


def _substring_to_int(text: Column, start: int, length: int = 2) -> Column:
    return substring(text, start, length).try_cast("int")
