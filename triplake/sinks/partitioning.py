"""Partitioning schemes for stored tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.times import truncate_to_day
from triplake.interval import Interval

GRAINS = ("day", "month", "year")

# A partition value; None for the null partition and for unpartitioned tables.
PartitionLabel = str | None


@dataclass(frozen=True)
class ValuePartitioning:
    """Partitioning by column value, for rows that are already grouped by that column."""

    column: str
    name: str = "part"

    def label(self) -> Column:
        return F.col(self.column)


@dataclass(frozen=True)
class PeriodPartitioning:
    """Partitioning by day, month or year of the SQL expression ``time``, labeled by start date."""

    time: str
    grain: str = "month"
    name: str = "period"

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, not {self.grain!r}")

    def label(self) -> Column:
        day = truncate_to_day(F.expr(self.time))
        return day if self.grain == "day" else F.trunc(day, self.grain)

    def touched(
        self, labels: Iterable[PartitionLabel], interval: Interval
    ) -> set[PartitionLabel]:
        """Return the partitions that overlap the interval."""
        first = self._period(interval.start)
        inclusive_end = interval.end - timedelta.resolution
        last = (math.inf,) if interval.is_endless else self._period(inclusive_end)
        return {
            label
            for label in labels
            if label and first <= _date_sort_key(label) <= last
        }

    def cut(
        self, labels: Iterable[PartitionLabel], interval: Interval
    ) -> set[PartitionLabel]:
        """Return the boundary partitions (at most two) that the interval only partially covers."""
        bounds = (
            [interval.start] if interval.is_endless else [interval.start, interval.end]
        )
        partial_periods = {
            self._period(bound)
            for bound in bounds
            if datetime(*self._period(bound)) != bound
        }
        return {
            label
            for label in labels
            if label and _date_sort_key(label) in partial_periods
        }

    def latest(self, labels: Iterable[PartitionLabel]) -> PartitionLabel:
        return max(filter(None, labels), key=_date_sort_key, default=None)

    def _period(self, timestamp: datetime) -> tuple[int, int, int]:
        month = 1 if self.grain == "year" else timestamp.month
        return timestamp.year, month, timestamp.day if self.grain == "day" else 1


def collect_partition_labels(labels_df: DataFrame) -> set[PartitionLabel]:
    """Collect the distinct partition labels from a single-column DataFrame.

    Empty strings map to None because Spark writes them to the null partition.
    """
    return {label or None for (label,) in labels_df.distinct().collect()}


def _date_sort_key(label: str) -> tuple[int, ...]:
    """Parse a label into (year, month, day). Bad timestamps can be out of range for ``date``."""
    return tuple(int(part) for part in label.rsplit("-", 2))
