"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc`` and ``timestampdiff`` are avoided because they convert through the session time zone
and would shift timestamps that fall in its daylight-saving gap.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    day,
    expr,
    floor,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    month,
    year,
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal. Naive datetimes are treated as UTC."""
    utc_timestamp = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return lit(utc_timestamp.isoformat()).cast("timestamp_ntz")


def now() -> Column:
    """Return the current UTC time as a literal, so it is stable across actions and retries."""
    return timestamp_literal(datetime.now(UTC))


def file_modification_time() -> Column:
    """Return the modification time of each row's source file, in UTC."""
    return convert_timezone(None, lit("UTC"), "_metadata.file_modification_time")


def floor_minutes(timestamp: Column, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes``, which must divide 60 evenly."""
    floored_minute = minute(timestamp) - minute(timestamp) % minutes
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        day(timestamp),
        hour(timestamp),
        floored_minute,
        lit(0),
    )


def minutes_interval(minutes: int) -> Column:
    """Return an interval literal of the given number of minutes."""
    return expr(f"INTERVAL {minutes:d} MINUTES")


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(18,6)") * 1000).cast("bigint")
