"""Conversions for the scheduler's integer-encoded dates, times, durations and statuses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_make_timestamp_ntz, when

from fleetledger.functions.basic import as_column, int_divide
from fleetledger.functions.clock import add_seconds

# The scheduler's run status codes and their labels.
FAILED, SUCCEEDED, RETRIED, CANCELED = 0, 1, 2, 3
STATUS_LABELS = {
    FAILED: "Failure",
    SUCCEEDED: "Success",
    RETRIED: "Retry",
    CANCELED: "Canceled",
}
UNKNOWN_STATUS = "Unknown"

# Valid ranges for scheduler dates (yyyymmdd) and times of day (hhmmss).
DATE_RANGE = (17530101, 99991231)
TIME_RANGE = (0, 235959)


def pack_date(value: datetime) -> int:
    """Encode a date as a yyyymmdd integer."""
    return value.year * 10000 + value.month * 100 + value.day


def unpack_date(packed: Column | str) -> Column:
    """Convert a yyyymmdd integer to a timestamp at midnight, or null if the date is invalid."""
    year, month, day = (part.cast("int") for part in _split_digit_groups(packed))
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(as_column(packed).between(*DATE_RANGE), midnight)


def unpack_seconds(packed: Column | str) -> Column:
    """Convert hhmmss to seconds. Hours are unbounded and the sign is preserved: -130 gives -90."""
    hours, minutes, seconds = _split_digit_groups(packed)
    return hours * 3600 + minutes * 60 + seconds


def unpack_timestamp(packed_date: Column | str, packed_time: Column | str) -> Column:
    """Combine a yyyymmdd date and an hhmmss time into a timestamp, or null if out of range."""
    return when(
        as_column(packed_time).between(*TIME_RANGE),
        add_seconds(unpack_date(packed_date), unpack_seconds(packed_time)),
    )


def status_label(status: Column | str) -> Column:
    """Map a run status code to its label."""
    labels = [
        when(as_column(status) == code, label) for code, label in STATUS_LABELS.items()
    ]
    return coalesce(*labels, lit(UNKNOWN_STATUS))


def _split_digit_groups(packed: Column | str) -> tuple[Column, Column, Column]:
    value = as_column(packed)
    return int_divide(value, 10000), int_divide(value, 100) % 100, value % 100
