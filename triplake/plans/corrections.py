"""Merge late-arriving and corrected raw trips into a table by composite key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.operators.ranking import deduplicate_by_key
from triplake.services import Service
from triplake.sinks.merges import MergeResult, merge_by_key
from triplake.sinks.table import Table, Warehouse
from triplake.sources.dataset import standard_name

_TRIP_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "fare_amount",
)
_VERSION_ORDER = ("extracted_at", "source_file", "total_amount")


def corrected_trips_table(
    warehouse: Warehouse, service: Service, keeps_repeats: bool = False
) -> Table:
    table_name = f"corrected_{service.name}"
    pickup_column = service.raw_time("pickup")
    return warehouse.table(
        table_name, by_time=pickup_column, keeps_repeats=keeps_repeats
    )


def upsert_trips(table: Table, batch: DataFrame) -> MergeResult:
    """Upsert the batch's latest version of each trip, replacing any existing row in full."""
    key_columns = _get_key_columns(batch)
    latest_df = deduplicate_by_key(
        batch, key_columns, greatest=_VERSION_ORDER, group_by=table.period()
    )
    return merge_by_key(table, latest_df, key_columns, grouped=True)


def replace_trips(table: Table, batch: DataFrame) -> MergeResult:
    """Delete rows matching the batch's trip keys and insert the batch, including duplicates."""
    return merge_by_key(table, batch, _get_key_columns(batch))


def _get_key_columns(trips_df: DataFrame) -> list[str]:
    """Return the service-specific names of the trip key columns."""
    standard_to_raw = {standard_name(column): column for column in trips_df.columns}
    return [standard_to_raw[column] for column in _TRIP_KEY]
