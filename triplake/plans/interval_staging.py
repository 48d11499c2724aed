"""Staging for the daily report: clean and deduplicate trips.

Files are extracted more than once, and later extractions contain corrections. Trips are therefore
keyed by operator, timestamps and locations, and the most recently extracted version is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions import casts
from triplake.functions.columns import all_not_null
from triplake.functions.keys import surrogate_key
from triplake.operators import checks
from triplake.operators.checks import Check
from triplake.operators.joins import join_lookup
from triplake.operators.ranking import deduplicate_by_key
from triplake.plans.staging import MEASURES, code_conversions
from triplake.services import GREEN, YELLOW, Service

_TIME_AND_LOCATION_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
)
_LINEAGE_COLUMNS = ("extracted_at", "source_file")
_NON_NEGATIVE_COLUMNS = ("fare_amount", "tip_amount", "total_amount")


def stage_latest_trips(
    trips_df: DataFrame,
    service: Service,
    payment_names_df: DataFrame | None,
    group_by: Column | None = None,
) -> DataFrame:
    """Stage raw trips with standard column names. Only metered services need ``payment_names_df``.

    Pass the target table's partition period as ``group_by`` to avoid an extra shuffle on write.
    """
    valid_df = trips_df.filter(
        all_not_null(
            service.operator, "pickup_datetime", "pulocationid", "dolocationid"
        )
    )
    column_exprs = _staging_expressions(service)
    cleaned_df = valid_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()), *_LINEAGE_COLUMNS
    )
    latest_df = get_latest_versions(cleaned_df, service, group_by)
    columns = list(column_exprs)
    if service.metered:
        label = "payment_type_name"
        latest_df = join_lookup(
            latest_df,
            "payment_type",
            payment_names_df,
            "payment_type_id",
            {label: label},
        )
        columns.append(label)
    return latest_df.select(
        surrogate_key(
            [_operator_column(service), *_TIME_AND_LOCATION_COLUMNS], "||"
        ).alias("trip_id"),
        *columns,
        *_LINEAGE_COLUMNS,
        F.lit(service.name).alias("taxi_type"),
    )


def get_latest_versions(
    staged_df: DataFrame, service: Service, group_by: Column | None = None
) -> DataFrame:
    """Keep each trip's latest extraction, breaking ties by latest file, then highest total."""
    order_columns = (
        [*_LINEAGE_COLUMNS, "total_amount"] if service.metered else _LINEAGE_COLUMNS
    )
    key_columns = [*_TIME_AND_LOCATION_COLUMNS, _operator_column(service)]
    return deduplicate_by_key(
        staged_df, key_columns, greatest=order_columns, group_by=group_by
    )


def staging_checks(service: Service) -> Sequence[Check]:
    required_columns = ["pickup_datetime", "pickup_location_id", "dropoff_location_id"]
    if not service.metered:
        required_columns.append(service.operator)
    service_checks = [
        *checks.primary_key("trip_id"),
        checks.no_duplicates_or_nulls("trip_id").named("no_duplicate_trip_id"),
        *map(checks.not_null, required_columns),
    ]
    if service != YELLOW:
        time_order_check = checks.not_before("dropoff_datetime", "pickup_datetime")
        service_checks.append(time_order_check.named("valid_trip_time_order"))
    return service_checks


def _operator_column(service: Service) -> str:
    return "vendor_id" if service.metered else service.operator


def _staging_expressions(service: Service) -> dict[str, str]:
    """Map staged column names to the SQL expressions that derive them from the raw row."""
    timestamps = {name: name for name in ("pickup_datetime", "dropoff_datetime")}
    locations = {
        "pickup_location_id": "pulocationid",
        "dropoff_location_id": "dolocationid",
    }
    if not service.metered:
        for_hire_exprs = {name: name for name in ("sr_flag", "affiliated_base_number")}
        return {
            service.operator: service.operator,
            **timestamps,
            **locations,
            **for_hire_exprs,
        }
    code_exprs = code_conversions(service)
    is_green = service == GREEN
    return {
        "vendor_id": "vendorid",
        "rate_code_id": code_exprs["rate_code_id"],
        **locations,
        **timestamps,
        "store_and_fwd_flag": "store_and_fwd_flag",
        "passenger_count": casts.rounded_int("passenger_count"),
        **({"trip_type": code_exprs["trip_type"]} if is_green else {}),
        **{
            name: (
                casts.null_if_negative(name) if name in _NON_NEGATIVE_COLUMNS else name
            )
            for name in MEASURES
        },
        **({"ehail_fee": "ehail_fee"} if is_green else {}),
        "payment_type": code_exprs["payment_type"],
    }
