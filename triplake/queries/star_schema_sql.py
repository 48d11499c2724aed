"""DuckDB SQL equivalents of the star schema queries."""

from __future__ import annotations

from triplake.queries.common_sql import (
    ALL_ROWS,
    check_sql,
    desc_nulls_last,
    key_checks_sql,
    loose_int,
    not_null_checks_sql,
    row_check_sql,
    union_all,
)

_MEASURES = ", ".join(
    f"CAST({name} AS DECIMAL(18,3)) AS {name}"
    for name in "trip_distance fare_amount extra mta_tax tip_amount tolls_amount "
    "improvement_surcharge total_amount".split()
)

STAGED_YELLOW_TRIPS = f"""
SELECT vendorid AS vendor_id, CAST(ratecodeid AS INTEGER) AS rate_code_id,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
    tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count, {_MEASURES},
    payment_type
FROM yellow_tripdata
WHERE vendorid IS NOT NULL
"""

STAGED_GREEN_TRIPS = f"""
SELECT vendorid AS vendor_id, {loose_int("ratecodeid")} AS rate_code_id,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
    lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
    store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count, {_MEASURES},
    CAST({loose_int("payment_type")} AS BIGINT) AS payment_type,
    {loose_int("trip_type")} AS trip_type, CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee
FROM green_tripdata
WHERE vendorid IS NOT NULL
"""

STAGED_FHV_TRIPS = """
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id, sr_flag, affiliated_base_number
FROM fhv_tripdata
WHERE dispatching_base_num IS NOT NULL
"""

_TIEBREAK_ORDER = desc_nulls_last(
    *"total_amount dropoff_location_id ehail_fee extra fare_amount improvement_surcharge mta_tax "
    "passenger_count payment_type rate_code_id store_and_fwd_flag tip_amount tolls_amount "
    "trip_distance trip_type".split()
)


def trip_fact_sql(source_filter: str) -> str:
    return f"""
WITH united AS (
    SELECT *, 'Green' AS service_type FROM ({STAGED_GREEN_TRIPS} AND {source_filter})
    UNION ALL
    SELECT *, 1, CAST(0 AS DECIMAL(18,3)), 'Yellow' FROM ({STAGED_YELLOW_TRIPS} AND {source_filter})
), winners AS (
    SELECT DISTINCT ON (service_type, vendor_id, pickup_location_id, pickup_datetime) *
    FROM united
    ORDER BY dropoff_datetime NULLS LAST, {_TIEBREAK_ORDER}
)
SELECT md5(array_to_string(
        [coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [vendor_id::VARCHAR,
            pickup_datetime::VARCHAR, pickup_location_id::VARCHAR, service_type]], '-')) AS trip_id,
    vendor_id, service_type, rate_code_id,
    pickup_location_id, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
    dropoff_location_id, goal.borough AS dropoff_borough, goal.zone AS dropoff_zone,
    pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
    trip_type, (epoch_ms(date_trunc('minute', dropoff_datetime))
        - epoch_ms(date_trunc('minute', pickup_datetime))) // 60000 AS trip_duration_minutes,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
    total_amount, ifnull(winners.payment_type, 0) AS payment_type,
    ifnull(description, 'Unknown') AS payment_type_description
FROM winners
LEFT JOIN payment_descriptions labels ON labels.payment_type = ifnull(winners.payment_type, 0)
LEFT JOIN taxi_zones origin ON origin.locationid = pickup_location_id
LEFT JOIN taxi_zones goal ON goal.locationid = dropoff_location_id
"""


TRIP_FACT = trip_fact_sql("true")

DEV_TRIP_FACT = (
    f"SELECT * FROM ({TRIP_FACT}) WHERE strftime(pickup_datetime, '%Y-%m') = '2019-01'"
)


def _two_run_ctes(lookback_days: int) -> str:
    return f"""
WITH first_run AS ({trip_fact_sql("extracted_at < '2021-03-15'")}),
second_run AS (
    SELECT * FROM ({TRIP_FACT})
    WHERE pickup_datetime + INTERVAL {lookback_days} DAY
        > (SELECT max(pickup_datetime) FROM first_run)
)"""


_MERGED = """
SELECT * FROM first_run ANTI JOIN second_run USING (trip_id) UNION ALL SELECT * FROM second_run
"""

INCREMENTAL_TRIP_FACT = _two_run_ctes(0) + _MERGED

LOOKBACK_TRIP_FACT = _two_run_ctes(30) + _MERGED

EVOLVED_TRIP_FACT = f"""{_two_run_ctes(0)}
SELECT * FROM first_run
UNION ALL BY NAME
SELECT second_run.* EXCLUDE (store_and_fwd_flag), service_zone AS pickup_service_zone
FROM second_run LEFT JOIN taxi_zones ON locationid = pickup_location_id
"""

FACT_DRIFT = f"""
WITH kept AS ({INCREMENTAL_TRIP_FACT}),
differing AS (SELECT * FROM ({TRIP_FACT}) EXCEPT SELECT * FROM kept)
SELECT differing.trip_id, if(kept.trip_id IS NULL, 'missing', 'stale') AS status,
    differing.service_type, differing.pickup_datetime, kept.total_amount AS stored_total_amount,
    differing.total_amount AS current_total_amount
FROM differing LEFT JOIN kept ON kept.trip_id = differing.trip_id
"""

_REVENUES = ", ".join(
    f"CAST(sum({name}) AS DECIMAL(28,3)) AS revenue_monthly_{name.replace('fare_amount', 'fare')}"
    for name in "fare_amount extra mta_tax tip_amount tolls_amount ehail_fee "
    "improvement_surcharge total_amount".split()
)


def revenue_mart_sql(fact_sql: str) -> str:
    return f"""
SELECT * REPLACE (ifnull(pickup_zone, 'Unknown Zone') AS pickup_zone)
FROM (
    SELECT pickup_zone, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
        service_type, {_REVENUES}, count(*) AS total_monthly_trips,
        mean(passenger_count) AS avg_monthly_passenger_count,
        mean(trip_distance) AS avg_monthly_trip_distance
    FROM ({fact_sql})
    GROUP BY ALL
)
"""


MONTHLY_ZONE_REVENUE = revenue_mart_sql(TRIP_FACT)

REQUESTED_REVENUE = f"""
WITH chosen AS (
    SELECT request_no, ifnull(pickup_zone, 'Unknown Zone') AS label, total_amount,
        date_trunc('month', pickup_datetime)::TIMESTAMP AS month
    FROM ({TRIP_FACT})
    JOIN (VALUES (1, ['Yellow'], '2019-01-01', '2020-01-01', NULL),
                 (2, ['Yellow', 'Green'], '2020-12-15', '2021-03-10', NULL),
                 (3, ['Green'], '2025-10-01', '2025-12-01', 'Tallow Quay North')
        ) requests(request_no, services, since, until, zone)
        ON list_contains(services, service_type) AND (zone IS NULL OR zone = pickup_zone)
            AND pickup_datetime >= since::DATE AND pickup_datetime < until::DATE
), totals AS (
    SELECT request_no, breakdown, pickup_zone, revenue_month, count(*) AS total_trips,
        CAST(sum(total_amount) AS DECIMAL(28,3)) AS total_revenue
    FROM (SELECT *, 'zone' AS breakdown, label AS pickup_zone, NULL AS revenue_month FROM chosen
          UNION ALL SELECT *, 'month', NULL, month FROM chosen)
    GROUP BY ALL
)
SELECT request_no, breakdown, row_number() OVER (PARTITION BY request_no, breakdown
        ORDER BY total_revenue DESC NULLS LAST, pickup_zone, revenue_month)::INT AS revenue_rank,
    * EXCLUDE (request_no, breakdown)
FROM totals
"""

REFRESHED_ZONE_REVENUE = f"""
SELECT *, EXISTS (
    SELECT 1 FROM ({ALL_ROWS})
    WHERE extracted_at >= '2025-12-01' AND vendorid IS NOT NULL AND taxi_type = lower(service_type)
        AND date_trunc('month', pickup_datetime) IS NOT DISTINCT FROM revenue_month
) AS refreshed
FROM ({MONTHLY_ZONE_REVENUE})
"""

VENDOR_DIMENSION = """
SELECT vendor_id, vendor_name
FROM (SELECT vendorid FROM yellow_tripdata UNION SELECT vendorid FROM green_tripdata) ids(vendor_id)
LEFT JOIN (VALUES (1, 'Creative Mobile Technologies'), (2, 'VeriFone Inc.'), (4, 'Unknown/Other'))
    names(vendor_id, vendor_name) USING (vendor_id)
WHERE vendor_id IS NOT NULL
"""


def _service_check_sql(table: str) -> str:
    failure_condition = "service_type NOT IN ('Green', 'Yellow')"
    return row_check_sql(table, "accepted_values", "service_type", failure_condition)


def _trip_checks_sql(table: str) -> list[str]:
    required_columns = ("vendor_id", "service_type", "pickup_datetime", "total_amount")
    not_null_checks = not_null_checks_sql(table, *required_columns)
    return [
        *key_checks_sql(table, "trip_id"),
        *not_null_checks,
        _service_check_sql(table),
    ]


_MART = "monthly_zone_revenue"
_MART_KEY = "pickup_zone,revenue_month,service_type"
_DUPLICATE_MART_KEYS = f"SELECT 1 FROM {_MART} GROUP BY {_MART_KEY} HAVING count(*) > 1"
_NOT_IN_ZONE_LOOKUP = "NOT IN (SELECT locationid FROM taxi_zones)"

DATA_TEST_RESULTS = f"""
WITH stage_green_trips AS ({STAGED_GREEN_TRIPS}), fct_trips AS ({TRIP_FACT}),
    int_trips AS (FROM fct_trips), vendor_dimension AS ({VENDOR_DIMENSION}),
    {_MART} AS ({MONTHLY_ZONE_REVENUE})
""" + union_all(
    *not_null_checks_sql("stage_green_trips", "vendor_id", "pickup_datetime"),
    *_trip_checks_sql("int_trips"),
    *_trip_checks_sql("fct_trips"),
    *(
        row_check_sql(
            "fct_trips",
            "relationships",
            column,
            f"{column} IS NOT NULL AND {column} {_NOT_IN_ZONE_LOOKUP}",
        )
        for column in ("pickup_location_id", "dropoff_location_id")
    ),
    *key_checks_sql("taxi_zones", "locationid"),
    *key_checks_sql("vendor_dimension", "vendor_id"),
    *key_checks_sql("payment_descriptions", "payment_type"),
    *not_null_checks_sql(_MART, *_MART_KEY.split(",")),
    *not_null_checks_sql(_MART, "revenue_monthly_total_amount", "total_monthly_trips"),
    _service_check_sql(_MART),
    check_sql(
        _MART,
        "unique_combination",
        _MART_KEY,
        f"SELECT count(*) FROM ({_DUPLICATE_MART_KEYS})",
    ),
)

SOURCE_FRESHNESS = """
WITH latest(source_name, max_loaded_at) AS (
    SELECT 'yellow_tripdata', max(tpep_pickup_datetime) FROM yellow_tripdata
    UNION ALL SELECT 'green_tripdata', max(lpep_pickup_datetime) FROM green_tripdata
    UNION ALL SELECT 'fhv_tripdata', max(pickup_datetime) FROM fhv_tripdata
)
SELECT source_name, as_of, max_loaded_at,
    (epoch_us(as_of) - epoch_us(max_loaded_at)) / 3600e6 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error'
         WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT *, make_timestamp(2025, 12, unnest([1, 2, 3]), 12, 0, 0) AS as_of FROM latest)
"""
