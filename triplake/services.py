"""The three taxi services and the differences between their raw schemas."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Service:
    """A taxi service with its own raw table and monthly files.

    ``operator`` is the raw column identifying the vendor or base that recorded the trip. Only
    ``metered`` services report distances, fares and payments. Their raw timestamp columns start
    with ``time_prefix``.
    """

    name: str
    operator: str
    metered: bool
    time_prefix: str = ""

    @property
    def table(self) -> str:
        return f"{self.name}_tripdata"

    @property
    def label(self) -> str:
        """The service's ``service_type`` in the star schema."""
        return self.name.capitalize()

    def raw_time(self, event: str) -> str:
        """Return the raw timestamp column name for the ``pickup`` or ``dropoff`` event."""
        return f"{self.time_prefix}{event}_datetime"

    def file_name(self, month: date) -> str:
        return f"{self.table}_{month:%Y-%m}.csv.gz"

    def month_of_file(self, file_name: str) -> date | None:
        """Parse the month from a name in :meth:`file_name` format; return None if no match."""
        match = re.fullmatch(
            rf"{self.table}_(\d{{4}})-(0[1-9]|1[0-2])\.csv\.gz", file_name
        )
        return date(int(match[1]), int(match[2]), 1) if match else None


YELLOW = Service("yellow", operator="vendorid", metered=True, time_prefix="tpep_")
GREEN = Service("green", operator="vendorid", metered=True, time_prefix="lpep_")
FHV = Service("fhv", operator="dispatching_base_num", metered=False)

METERED = (YELLOW, GREEN)
ALL_SERVICES = (YELLOW, GREEN, FHV)
