"""Staging layer for the star schema: standardize the column names and types of raw trips.

Staging drops only rows with a null vendor or base. Duplicates, negative amounts and implausible
timestamps are left for downstream layers to handle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.functions import casts
from triplake.interval import Interval
from triplake.services import GREEN, Service
from triplake.sources.dataset import standard_name

# The distance and monetary columns common to both metered services.
MEASURES = (
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)


def stage_trips(
    raw_trips: DataFrame, service: Service, pickup_interval: Interval | None = None
) -> DataFrame:
    """Stage a service's trips, optionally filtered to ``pickup_interval``."""
    select_exprs, condition = _build_staging_sql(service, raw_trips, pickup_interval)
    return raw_trips.filter(condition).selectExpr(*select_exprs)


def publish_staging_view(
    spark: SparkSession,
    service: Service,
    source_path: str,
    pickup_interval: Interval | None = None,
) -> DataFrame:
    """Create and return the temporary view ``stage_<service>_trips`` over a Parquet source.

    The view is defined in SQL, so every query lists the source files again. A view created from a
    DataFrame would see only the files that existed when it was created.
    """
    view_name = f"stage_{service.name}_trips"
    select_exprs, condition = _build_staging_sql(
        service, spark.read.parquet(source_path), pickup_interval
    )
    escaped_path = source_path.replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS "
        f"SELECT {', '.join(select_exprs)} FROM parquet.`{escaped_path}` WHERE {condition}"
    )
    return spark.table(view_name)


def code_conversions(service: Service) -> dict[str, str]:
    """Return SQL to cast a metered service's codes to integers. Green's are unreliable strings."""
    if service == GREEN:
        return {
            "rate_code_id": casts.try_parse_int("ratecodeid"),
            "payment_type": f"CAST({casts.try_parse_int('payment_type')} AS bigint)",
            "trip_type": casts.try_parse_int("trip_type"),
        }
    return {
        "rate_code_id": casts.rounded_int("ratecodeid"),
        "payment_type": casts.strict_cast("payment_type", "bigint"),
    }


def _build_staging_sql(
    service: Service, raw_trips: DataFrame, pickup_interval: Interval | None
) -> tuple[list[str], str]:
    """Return the SELECT expressions and WHERE condition of a service's staging query."""
    raw_names = {standard_name(column): column for column in raw_trips.columns}
    raw_types = {
        standard_name(column): data_type for column, data_type in raw_trips.dtypes
    }

    def cast_if_needed(name: str, data_type: str) -> str:
        """Cast the column only if its type differs, to preserve predicate pushdown."""
        column = raw_names[name]
        return (
            column
            if raw_types[name] == data_type
            else casts.strict_cast(column, data_type)
        )

    timestamps = {
        name: cast_if_needed(name, "timestamp_ntz")
        for name in ("pickup_datetime", "dropoff_datetime")
    }
    locations = {
        "pickup_location_id": cast_if_needed("pulocationid", "bigint"),
        "dropoff_location_id": cast_if_needed("dolocationid", "bigint"),
    }
    if service.metered:
        codes = code_conversions(service)
        columns = {
            "vendor_id": cast_if_needed("vendorid", "bigint"),
            "rate_code_id": codes.pop("rate_code_id"),
            **locations,
            **timestamps,
            "store_and_fwd_flag": cast_if_needed("store_and_fwd_flag", "string"),
            "passenger_count": casts.rounded_int("passenger_count"),
            **{name: casts.amount(name) for name in MEASURES},
            **codes,
            **({"ehail_fee": casts.amount("ehail_fee")} if service == GREEN else {}),
        }
    else:
        columns = {
            service.operator: cast_if_needed(service.operator, "string"),
            **timestamps,
            **locations,
            **{
                name: cast_if_needed(name, "string")
                for name in ("sr_flag", "affiliated_base_number")
            },
        }
    condition = f"{service.operator} IS NOT NULL"
    if pickup_interval:
        condition += f" AND {pickup_interval.holds(raw_names['pickup_datetime'])}"
    return [f"{expr} AS {name}" for name, expr in columns.items()], condition
