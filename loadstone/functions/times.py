"""Arithmetic on timestamps without a time zone.

Spark's ``date_trunc`` and ``unix_timestamp`` convert a ``timestamp_ntz`` using the session time zone,
which shifts values around DST transitions. These functions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hour, minute, second, timestamp_add, unix_date

SECONDS_PER_DAY = 86_400


def start_of_day(day: Column) -> Column:
    return day.cast("date").cast("timestamp_ntz")


def start_of_hour(timestamp: Column) -> Column:
    return timestamp_add("HOUR", hour(timestamp), start_of_day(timestamp))


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, dropping fractional seconds."""
    days = unix_date(timestamp.cast("date")).cast("bigint")
    return (
        days * SECONDS_PER_DAY
        + hour(timestamp) * 3600
        + minute(timestamp) * 60
        + second(timestamp)
    )
