"""Build and incrementally load the trip fact table: one row per yellow or green trip."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.casts import AMOUNT_TYPE
from triplake.functions.keys import surrogate_key
from triplake.functions.times import (
    reverse_time_sort_key,
    minute_boundaries_between,
    moment,
)
from triplake.interval import Interval
from triplake.operators.joins import join_lookup
from triplake.operators.ranking import deduplicate_by_key
from triplake.operators.schemas import ColumnTypes, enforce_schema, union_by_name
from triplake.plans.staging import stage_trips
from triplake.services import YELLOW, Service
from triplake.sinks.merges import get_high_water_mark, merge_by_key
from triplake.sinks.table import Table

FACT_COLUMNS: ColumnTypes = {
    "trip_id": "string",
    "vendor_id": "bigint",
    "service_type": "string",
    "rate_code_id": "int",
    "pickup_location_id": "bigint",
    "pickup_borough": "string",
    "pickup_zone": "string",
    "dropoff_location_id": "bigint",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "passenger_count": "int",
    "trip_distance": AMOUNT_TYPE,
    "trip_type": "int",
    "trip_duration_minutes": "bigint",
    "fare_amount": AMOUNT_TYPE,
    "extra": AMOUNT_TYPE,
    "mta_tax": AMOUNT_TYPE,
    "tip_amount": AMOUNT_TYPE,
    "tolls_amount": AMOUNT_TYPE,
    "ehail_fee": AMOUNT_TYPE,
    "improvement_surcharge": AMOUNT_TYPE,
    "total_amount": AMOUNT_TYPE,
    "payment_type": "bigint",
    "payment_type_description": "string",
}

# The columns of trip_id in hashing order, and the placeholder for nulls. Changing either breaks
# compatibility with the IDs in existing warehouses.
_TRIP_ID_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "pickup_location_id",
    "service_type",
)
_TRIP_ID_NULL = "_dbt_utils_surrogate_key_null_"

NO_LOOKBACK = timedelta(0)
TRIP_DEDUP_KEY = ("pickup_datetime", "pickup_location_id", "vendor_id", "service_type")
_STREET_HAIL = 1
_DEFAULT_PAYMENT_TYPE = 0


def union_trips(
    raw_trips: Mapping[Service, DataFrame], pickup_interval: Interval | None = None
) -> DataFrame:
    """Stage and union the metered services' trips, adding a ``service_type`` column."""

    def stage_service(service: Service) -> DataFrame:
        extra_columns = {"service_type": F.lit(service.label)}
        if service == YELLOW:
            # Yellow cabs are street-hail only, so their records omit these two columns.
            extra_columns |= {
                "trip_type": F.lit(_STREET_HAIL),
                "ehail_fee": F.lit(0).cast(AMOUNT_TYPE),
            }
        return stage_trips(raw_trips[service], service, pickup_interval).withColumns(
            extra_columns
        )

    return union_by_name(map(stage_service, raw_trips))


def deduplicate_trips(
    unioned_trips: DataFrame,
    columns: Sequence[str] | None = None,
    group_by: Column | None = None,
) -> DataFrame:
    """Deduplicate trips by vendor, pickup time, pickup location and service.

    Pass the required ``columns`` to prune most other columns before the shuffle. Pass the target
    table's partition period as ``group_by`` to avoid another shuffle on write.
    """
    return deduplicate_by_key(
        unioned_trips, TRIP_DEDUP_KEY, dedup_order(), columns, group_by
    )


def dedup_order() -> list[Column | str]:
    """Rank duplicates by earliest dropoff, then highest total to keep a trip over its refund."""
    return [reverse_time_sort_key("dropoff_datetime"), "total_amount"]


def with_payment_description(trips: DataFrame, descriptions: DataFrame) -> DataFrame:
    output_column = "payment_type_description"
    filled = trips.fillna({"payment_type": _DEFAULT_PAYMENT_TYPE})
    joined = join_lookup(
        filled,
        "payment_type",
        descriptions,
        "payment_type",
        {output_column: "description"},
    )
    return joined.fillna({output_column: "Unknown"})


def with_zones(
    trips: DataFrame, zones: DataFrame, prefixes: Sequence[str] = ("pickup", "dropoff")
) -> DataFrame:
    """Add the borough and zone name for each location column prefix in ``prefixes``."""
    for prefix in prefixes:
        column_mapping = {f"{prefix}_borough": "borough", f"{prefix}_zone": "zone"}
        trips = join_lookup(
            trips, f"{prefix}_location_id", zones, "locationid", column_mapping
        )
    return trips


def with_duration(trips: DataFrame) -> DataFrame:
    minutes = minute_boundaries_between("pickup_datetime", "dropoff_datetime")
    return trips.withColumn("trip_duration_minutes", minutes)


def with_trip_id(trips: DataFrame) -> DataFrame:
    return trips.select(
        surrogate_key(_TRIP_ID_COLUMNS, "-", _TRIP_ID_NULL).alias("trip_id"), "*"
    )


def build_keyed_trips(
    unioned_trips: DataFrame, descriptions: DataFrame, group_by: Column | None = None
) -> DataFrame:
    """Deduplicate trips and add the ``trip_id`` surrogate key and payment description."""
    trips = deduplicate_trips(unioned_trips, group_by=group_by)
    return with_payment_description(with_trip_id(trips), descriptions)


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff zones and trip duration to the output of :func:`build_keyed_trips`."""
    return with_duration(with_zones(trips, zones))


def build_trip_fact(
    raw_trips: Mapping[Service, DataFrame], zones: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Build fact rows directly from raw trips."""
    return enrich_trips(build_keyed_trips(union_trips(raw_trips), descriptions), zones)


def merge_fact(
    table: Table,
    fact_df: DataFrame,
    *,
    declared: ColumnTypes = FACT_COLUMNS,
    lookback: timedelta = NO_LOOKBACK,
    full_refresh: bool = False,
    latest: datetime | None = None,
    grouped: bool = False,
) -> None:
    """Incrementally load the trips picked up after the fact table's high-water mark.

    The first run, like a ``full_refresh``, writes all of ``fact_df``. Later runs miss late-arriving
    trips and corrections at or before the latest stored pickup minus ``lookback``. The cutoff is a
    literal on a key column, so it is pushed down to the raw scans and only newer trips are shuffled.
    Pass ``latest`` if the high-water mark is already known, and set ``grouped`` if the rows are
    already grouped by the table's partition period.

    To evolve the schema, pass the new one as ``declared``. New columns are added, existing columns
    are retained, and rows read as null in any column they were written without.
    """
    if lookback < NO_LOOKBACK:
        raise ValueError("the lookback cannot be negative")
    fact_df = enforce_schema(fact_df, declared)
    if full_refresh or not table.exists():
        table.replace(fact_df, grouped=grouped)
        return
    latest = latest or get_high_water_mark(table)
    after_cutoff = (
        F.col("pickup_datetime") > moment(latest) - F.lit(lookback)
        if latest
        else F.lit(False)
    )
    if lookback:
        merge_by_key(table, fact_df.filter(after_cutoff), ["trip_id"], grouped=grouped)
    else:
        # trip_id includes the pickup time, so none of these rows can already be in the table.
        table.append(fact_df.filter(after_cutoff), grouped=grouped)
