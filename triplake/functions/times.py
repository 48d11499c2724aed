"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert via the session time zone and
shift timestamps that fall in a daylight-saving gap. These functions are time zone independent.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.functions.columns import ColumnOrName, as_column

# Inclusive bounds of the years 1 to 9999, in milliseconds since the Unix epoch.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(truncate_to_day(timestamp), "month")


def reverse_time_sort_key(timestamp: ColumnOrName) -> Column:
    """Return a sort key that reverses time order, so the maximum selects the earliest timestamp."""
    return moment(datetime(1970, 1, 1)) - as_column(timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return _whole_units_between(start, end, "MICROSECOND") / 1e6


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return _whole_units_between(start, end, "SECOND")


def minute_boundaries_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute boundaries crossed: 00:00:59 to 00:01:01 counts as one."""
    origin = moment(datetime.min)
    return _whole_units_between(origin, end, "MINUTE") - _whole_units_between(
        origin, start, "MINUTE"
    )


def to_epoch_millis(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to epoch milliseconds, interpreting it as UTC."""
    return (
        _whole_units_between(moment(datetime.min), timestamp, "MILLISECOND")
        + MIN_EPOCH_MILLIS
    )


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in UTC."""
    return moment(datetime(1970, 1, 1)) + F.expr("INTERVAL 1 MILLISECOND") * as_column(
        millis
    )


def _whole_units_between(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(f"INTERVAL 1 {unit}")
    )
