"""Half-open intervals of naive datetimes, used to parameterize every incremental job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta


@dataclass(frozen=True)
class Interval:
    """The half-open time range ``[start, end)``. An ``end`` of ``datetime.max`` means unbounded."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start is None or self.end is None:
            raise ValueError("an interval needs both a start and an end")
        if self.start >= self.end:
            raise ValueError(f"the interval from {self.start} to {self.end} is empty")

    @classmethod
    def since(cls, start: datetime) -> Interval:
        """Return an unbounded interval from ``start``, including times beyond the year 9999."""
        return cls(start, datetime.max)

    @classmethod
    def of_days(cls, first_day: date, last_day: date) -> Interval:
        """Return the interval covering ``first_day`` through ``last_day``, inclusive."""
        if first_day is None or last_day is None:
            raise ValueError("a range of days needs both a first and a last day")
        start, last_day_start = (
            datetime.combine(day, time()) for day in (first_day, last_day)
        )
        return cls(start, last_day_start + timedelta(days=1))

    @classmethod
    def of_month(cls, month: date) -> Interval:
        """Return the interval covering the calendar month of the given date."""
        return cls.of_days(month.replace(day=1), _next_month(month) - timedelta(1))

    @classmethod
    def of_year(cls, year: int) -> Interval:
        return cls.of_days(date(year, 1, 1), date(year, 12, 31))

    @property
    def is_endless(self) -> bool:
        return self.end == datetime.max

    @property
    def is_whole_days(self) -> bool:
        return self.start.time() == self.end.time() == time()

    def months(self) -> list[date]:
        """Return the first day of every month that overlaps the interval."""
        months = [self.start.date().replace(day=1)]
        while datetime.combine(_next_month(months[-1]), time()) < self.end:
            months.append(_next_month(months[-1]))
        return months

    def holds(self, column: str) -> str:
        """Return a SQL predicate testing that ``column`` is in the interval. Supports pushdown."""
        lower_bound = f"{column} >= TIMESTAMP_NTZ '{self.start}'"
        return (
            lower_bound
            if self.is_endless
            else f"{lower_bound} AND {column} < TIMESTAMP_NTZ '{self.end}'"
        )


def _next_month(day: date) -> date:
    return (day.replace(day=28) + timedelta(4)).replace(day=1)
