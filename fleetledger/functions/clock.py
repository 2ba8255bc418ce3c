"""Arithmetic on wall-clock (``timestamp_ntz``) timestamps.

Spark's ``date_trunc`` and ``timestamp_diff`` convert naive timestamps through the session time
zone, which shifts values that fall in a daylight-saving gap. These expressions avoid that.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, timestamp_seconds, trunc, unix_seconds

from fleetledger.functions.basic import as_column, int_divide

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Midnight on a Monday before all data, so periods align with calendar hours, days and weeks.
_ORIGIN = datetime(1, 1, 1)
_UNIX_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(
            f"Expected a wall-clock time without a zone, got {value.isoformat()}"
        )
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncating any fraction."""
    return (as_column(end) - as_column(start)).cast("long")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return as_column(timestamp) + lit(seconds).cast("interval second")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the sequential index of the fixed-length period containing the timestamp."""
    return int_divide(
        seconds_between(timestamp_literal(_ORIGIN), timestamp), period_seconds
    )


def period_start_time(period_index: Column | str, period_seconds: int) -> Column:
    """Return the start timestamp of a period indexed by :func:`period_number`."""
    return add_seconds(
        timestamp_literal(_ORIGIN), as_column(period_index) * period_seconds
    )


def floor_time(timestamp: Column | str, period_seconds: int) -> Column:
    """Round a timestamp down to the period boundary at or before it."""
    return period_start_time(period_number(timestamp, period_seconds), period_seconds)


def ceil_time(timestamp: Column | str, period_seconds: int) -> Column:
    """Round a timestamp up to the period boundary at or after it."""
    prev_microsecond = as_column(timestamp) - expr("INTERVAL 1 MICROSECOND")
    return period_start_time(
        period_number(prev_microsecond, period_seconds) + 1, period_seconds
    )


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def to_zoned_timestamp(timestamp: Column | str) -> Column:
    """Interpret a naive timestamp as UTC, since watermarks accept only zoned timestamps."""
    return timestamp_seconds(
        exact_seconds_between(timestamp_literal(_UNIX_EPOCH), timestamp)
    )


def to_naive_timestamp(zoned_timestamp: Column | str) -> Column:
    """Invert :func:`to_zoned_timestamp`, dropping any fractional seconds."""
    return add_seconds(timestamp_literal(_UNIX_EPOCH), unix_seconds(zoned_timestamp))
