"""Explicit raw trip file schemas for readers that cannot infer them, such as streaming sources."""

from __future__ import annotations

from triplake.operators.schemas import ColumnTypes
from triplake.services import FHV, GREEN, YELLOW, Service

_LOCATION_COLUMNS = {"pulocationid": "bigint", "dolocationid": "bigint"}
_LINEAGE_COLUMNS = {"source_file": "string", "extracted_at": "timestamp_ntz"}
_METER_COLUMNS = {
    "vendorid": "bigint",
    "store_and_fwd_flag": "string",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}


def _get_time_columns(service: Service) -> ColumnTypes:
    return {service.raw_time(event): "timestamp_ntz" for event in ("pickup", "dropoff")}


RAW_COLUMNS: dict[Service, ColumnTypes] = {
    YELLOW: {
        **_get_time_columns(YELLOW),
        **_LOCATION_COLUMNS,
        **_METER_COLUMNS,
        "ratecodeid": "double",
        "payment_type": "bigint",
        **_LINEAGE_COLUMNS,
    },
    GREEN: {
        **_get_time_columns(GREEN),
        **_LOCATION_COLUMNS,
        **_METER_COLUMNS,
        "ehail_fee": "double",
        "ratecodeid": "string",
        "payment_type": "string",
        "trip_type": "string",
        **_LINEAGE_COLUMNS,
    },
    FHV: {
        **_get_time_columns(FHV),
        **_LOCATION_COLUMNS,
        "dispatching_base_num": "string",
        "sr_flag": "string",
        "affiliated_base_number": "string",
        **_LINEAGE_COLUMNS,
    },
}
