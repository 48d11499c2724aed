"""DuckDB SQL equivalents of the interval jobs."""

from __future__ import annotations

from triplake.queries.common_sql import (
    check_sql,
    desc_nulls_last,
    key_checks_sql,
    loose_int,
    not_null_checks_sql,
    row_check_sql,
    union_all,
)

_RAW_ROWS = {
    "yellow": """SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime) FROM yellow_tripdata""",
    "green": """SELECT * RENAME (lpep_pickup_datetime AS pickup_datetime,
        lpep_dropoff_datetime AS dropoff_datetime) FROM green_tripdata""",
    "fhv": "SELECT * FROM fhv_tripdata",
}
_FIRST_RUN_ROWS = {
    service: f"{raw_sql} WHERE extracted_at < '2021-03-15'"
    for service, raw_sql in _RAW_ROWS.items()
}


def _trip_id_sql(operator_column: str) -> str:
    return f"""md5(concat({operator_column}, '||', pickup_datetime, '||', dropoff_datetime, '||',
        pulocationid, '||', dolocationid)) AS trip_id"""


def _valid_rows_sql(raw_sql: str, operator_column: str, start: str, end: str) -> str:
    return f"""(FROM ({raw_sql}) WHERE pickup_datetime >= '{start}' AND pickup_datetime < '{end}'
        AND {operator_column} IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL)"""


def _staged_fhv_sql(raw_sql: str, start: str, end: str) -> str:
    return f"""
SELECT DISTINCT ON (trip_id) {_trip_id_sql("dispatching_base_num")}, dispatching_base_num,
    pickup_datetime, dropoff_datetime, pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id, sr_flag, affiliated_base_number, extracted_at,
    source_file, 'fhv' AS taxi_type
FROM {_valid_rows_sql(raw_sql, "dispatching_base_num", start, end)}
ORDER BY {desc_nulls_last("extracted_at", "source_file", "affiliated_base_number", "sr_flag")}
"""


def _staged_trips_sql(
    service: str, raw_sql: str, start: str = "2021-01-01", end: str = "2025-12-01"
) -> str:
    if service == "fhv":
        return _staged_fhv_sql(raw_sql, start, end)
    is_green = service == "green"
    parse_code = loose_int if is_green else str
    tiebreakers = (
        "extra fare_amount improvement_surcharge mta_tax passenger_count payment_type "
    )
    tiebreakers += (
        "rate_code_id store_and_fwd_flag tip_amount tolls_amount trip_distance"
    )
    tiebreakers = f"ehail_fee {tiebreakers} trip_type" if is_green else tiebreakers
    return f"""
SELECT DISTINCT ON (trip_id) cleaned.* EXCLUDE (extracted_at, source_file), payment_type_name,
    extracted_at, source_file, '{service}' AS taxi_type
FROM (
    SELECT {_trip_id_sql("vendorid")}, vendorid AS vendor_id,
        CAST({parse_code("ratecodeid")} AS INTEGER) AS rate_code_id, pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag,
        passenger_count::INTEGER AS passenger_count,
        {loose_int("trip_type") + " AS trip_type," if is_green else ""} trip_distance,
        if(fare_amount >= 0, fare_amount, NULL) AS fare_amount, extra, mta_tax,
        if(tip_amount >= 0, tip_amount, NULL) AS tip_amount, tolls_amount, improvement_surcharge,
        if(total_amount >= 0, total_amount, NULL) AS total_amount, {"ehail_fee," if is_green else ""}
        CAST({parse_code("payment_type")} AS BIGINT) AS payment_type, extracted_at, source_file
    FROM {_valid_rows_sql(raw_sql, "vendorid", start, end)}
) cleaned
LEFT JOIN payment_names ON payment_type_id = payment_type
ORDER BY {desc_nulls_last("extracted_at", "source_file", "total_amount", *tiebreakers.split())}
"""


def daily_report_sql(raw_queries: dict[str, str], start: str, end: str) -> str:
    """Build the daily report SQL for pickups in ``[start, end)`` from each service's raw query."""
    payment_columns = "pickup_datetime, taxi_type, payment_type_name, total_amount, fare_amount, tip_amount"
    staged_queries = {
        service: _staged_trips_sql(service, raw_sql, start, end)
        for service, raw_sql in raw_queries.items()
    }
    return f"""
SELECT pickup_datetime::DATE AS report_date, taxi_type, payment_type_name, count(*) AS trip_count,
    fsum(total_amount) AS total_amount, fsum(fare_amount) AS total_fare_amount,
    fsum(tip_amount) AS total_tip_amount, fsum(trip_distance) AS total_trip_distance,
    favg(trip_distance) AS avg_trip_distance
FROM (
    SELECT {payment_columns}, trip_distance FROM ({staged_queries["yellow"]})
    UNION ALL SELECT {payment_columns}, trip_distance FROM ({staged_queries["green"]})
    UNION ALL SELECT pickup_datetime, taxi_type, 'unknown', 0, 0, 0, 0 FROM ({staged_queries["fhv"]})
)
GROUP BY ALL
"""


LATEST_YELLOW_TRIPS = _staged_trips_sql("yellow", _RAW_ROWS["yellow"])

LATEST_GREEN_TRIPS = _staged_trips_sql("green", _RAW_ROWS["green"])

LATEST_FHV_TRIPS = _staged_trips_sql("fhv", _RAW_ROWS["fhv"])

LATEST_GREEN_TRIPS_OF_ANY_DATE = _staged_trips_sql(
    "green", _RAW_ROWS["green"], "-infinity", "infinity"
)

REPROCESSED_YELLOW_TRIPS = union_all(
    _staged_trips_sql("yellow", _FIRST_RUN_ROWS["yellow"], end="2021-01-20 12:00:00"),
    _staged_trips_sql("yellow", _RAW_ROWS["yellow"], start="2021-01-20 12:00:00"),
)

DAILY_REPORT = daily_report_sql(_RAW_ROWS, "2021-01-01", "2025-12-01")

CAUGHT_UP_REPORT = union_all(
    daily_report_sql(_FIRST_RUN_ROWS, "2021-01-01", "2021-02-01"),
    daily_report_sql(_RAW_ROWS, "2021-02-01", "2025-12-01"),
)


def _staging_checks_sql(table: str) -> list[str]:
    duplicate_count_sql = (
        f"SELECT count(trip_id) - count(DISTINCT trip_id) FROM {table}"
    )
    return [
        *key_checks_sql(table, "trip_id"),
        *not_null_checks_sql(
            table, "pickup_datetime", "pickup_location_id", "dropoff_location_id"
        ),
        check_sql(table, "no_duplicate_trip_id", "trip_id", duplicate_count_sql),
    ]


_DROPOFF_BEFORE_PICKUP = "dropoff_datetime < pickup_datetime"

QUALITY_CHECK_RESULTS = f"""
WITH interval_stage_yellow AS ({LATEST_YELLOW_TRIPS}),
    interval_stage_green AS ({LATEST_GREEN_TRIPS}),
    interval_stage_fhv AS ({LATEST_FHV_TRIPS}),
    daily_trips_report AS ({DAILY_REPORT})
""" + union_all(
    *key_checks_sql("payment_names", "payment_type_id"),
    *not_null_checks_sql("payment_names", "payment_type_name"),
    *(
        check
        for service in _RAW_ROWS
        for check in _staging_checks_sql(f"interval_stage_{service}")
    ),
    row_check_sql(
        "interval_stage_green",
        "valid_trip_time_order",
        "dropoff_datetime",
        _DROPOFF_BEFORE_PICKUP,
    ),
    row_check_sql(
        "interval_stage_fhv",
        "valid_trip_time_order",
        "dropoff_datetime",
        _DROPOFF_BEFORE_PICKUP,
    ),
    *not_null_checks_sql("interval_stage_fhv", "dispatching_base_num"),
    *not_null_checks_sql(
        "daily_trips_report", "report_date", "taxi_type", "payment_type_name"
    ),
    *(
        row_check_sql("daily_trips_report", "non_negative", measure, f"{measure} < 0")
        for measure in "trip_count total_amount total_fare_amount total_tip_amount "
        "total_trip_distance avg_trip_distance".split()
    ),
)
