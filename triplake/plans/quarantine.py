"""Split raw trips into clean rows and quarantined rows tagged with their validation failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.columns import any_of
from triplake.operators.joins import join_lookup
from triplake.operators.schemas import union_by_name
from triplake.services import Service
from triplake.session import map_concurrently
from triplake.sinks.table import Table, Warehouse

_LOCATION_COLUMNS = ("pulocationid", "dolocationid")
_AMOUNT_COLUMNS = ("fare_amount", "tip_amount", "total_amount")


def with_quarantine_reasons(
    trips: DataFrame, service: Service, zones: DataFrame
) -> DataFrame:
    """Add ``reasons``: a comma-separated list of failed rules, or an empty string for clean rows."""
    joined = trips
    for column in _LOCATION_COLUMNS:
        joined = join_lookup(
            joined, column, zones, "locationid", {f"listed_{column}": "locationid"}
        )
    failed_rules = (
        F.when(condition, rule)
        for rule, condition in _quarantine_rules(service).items()
    )
    return joined.select(
        *trips.columns, F.concat_ws(",", *failed_rules).alias("reasons")
    )


def clean_trips_table(warehouse: Warehouse, service: Service) -> Table:
    return warehouse.table(f"clean_{service.name}")


def quarantined_trips_table(warehouse: Warehouse, service: Service) -> Table:
    return warehouse.table(f"quarantine_{service.name}")


def split_trips(
    warehouse: Warehouse,
    trips_by_service: Mapping[Service, DataFrame],
    zones: DataFrame,
) -> None:
    """Overwrite each service's clean and quarantine tables. Every row goes to exactly one."""
    outputs = {}
    for service, trips in trips_by_service.items():
        checked_trips = with_quarantine_reasons(trips, service, zones)
        outputs[clean_trips_table(warehouse, service)] = checked_trips.filter(
            "reasons = ''"
        ).drop("reasons")
        outputs[quarantined_trips_table(warehouse, service)] = checked_trips.filter(
            "reasons != ''"
        )
    map_concurrently(
        warehouse.spark, lambda table: table.replace(outputs[table]), outputs
    )


def read_quarantined_trips(
    warehouse: Warehouse, services: Sequence[Service]
) -> DataFrame:
    """Union the quarantined rows of the given services, selecting their common columns."""
    common_columns = (
        "source_file",
        "extracted_at",
        "pickup_datetime",
        "dropoff_datetime",
        *_LOCATION_COLUMNS,
    )
    return union_by_name(
        quarantined_trips_table(warehouse, service)
        .read()
        .select(F.lit(service.name).alias("taxi_type"), *common_columns, "reasons")
        for service in services
    )


def _quarantine_rules(service: Service) -> dict[str, Column]:
    amount_columns = _AMOUNT_COLUMNS if service.metered else ()
    return {
        "no_operator": F.col(service.operator).isNull(),
        "no_pickup_time": F.col("pickup_datetime").isNull(),
        "no_location": any_of(F.col(column).isNull() for column in _LOCATION_COLUMNS),
        "unknown_location": any_of(
            F.col(column).isNotNull() & F.col(f"listed_{column}").isNull()
            for column in _LOCATION_COLUMNS
        ),
        "time_order": F.col("dropoff_datetime") < F.col("pickup_datetime"),
        "negative_amount": any_of(F.col(column) < 0 for column in amount_columns),
    }
