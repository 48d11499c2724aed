"""DuckDB SQL equivalents of the raw trip audits."""

from __future__ import annotations

from triplake.queries.common_sql import (
    ALL_ROWS,
    METERED_ROWS,
    ROW_HASH_INPUT,
    loose_int,
    union_all,
)
from triplake.queries.star_schema_sql import TRIP_FACT

QUARANTINE = f"""
SELECT taxi_type, source_file, extracted_at, pickup_datetime, dropoff_datetime, pulocationid,
    dolocationid, concat_ws(',',
        if(operator IS NULL, 'no_operator', NULL),
        if(pickup_datetime IS NULL, 'no_pickup_time', NULL),
        if(pulocationid IS NULL OR dolocationid IS NULL, 'no_location', NULL),
        if(pulocationid IS DISTINCT FROM origin.locationid
            OR dolocationid IS DISTINCT FROM goal.locationid, 'unknown_location', NULL),
        if(dropoff_datetime < pickup_datetime, 'time_order', NULL),
        if(least(fare_amount, tip_amount, total_amount) < 0, 'negative_amount', NULL)) AS reasons
FROM ({ALL_ROWS})
LEFT JOIN taxi_zones origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones goal ON goal.locationid = dolocationid
WHERE reasons != ''
"""

RAW_VALUE_CHECKS = f"""
SELECT taxi_type, source_file, check_name, rows_checked, failures, failures = 0 AS passed
FROM (
    UNPIVOT (
        SELECT taxi_type, source_file, count(*) AS rows_checked,
            count(*) FILTER (vendorid IS NULL) AS vendor_not_null,
            count(*) FILTER (store_and_fwd_flag NOT IN ('Y', 'N')) AS flag_accepted,
            count(*) FILTER (passenger_count <= 0) AS passengers_positive,
            count(*) FILTER (trip_distance <= 0) AS distance_positive,
            count(*) FILTER (fare_amount < 0) AS fare_non_negative,
            count(*) FILTER (tip_amount < 0) AS tip_non_negative,
            count(*) FILTER (total_amount < 0) AS total_non_negative,
            count(*) FILTER (dropoff_datetime < pickup_datetime) AS time_order
        FROM ({METERED_ROWS})
        GROUP BY ALL
    )
    ON COLUMNS(* EXCLUDE (taxi_type, source_file, rows_checked)) INTO NAME check_name VALUE failures
)
"""


def _orphan_values_sql(table: str, column: str, lookup_select: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_value,
    count(*) AS row_count, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM {table}
WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {lookup_select})
GROUP BY {column}"""


ORPHAN_VALUES = union_all(
    _orphan_values_sql(
        "yellow_tripdata", "payment_type", "payment_type_id FROM payment_names"
    ),
    *(
        _orphan_values_sql(f"{service}_tripdata", column, "locationid FROM taxi_zones")
        for service in ("yellow", "green", "fhv")
        for column in ("pulocationid", "dolocationid")
    ),
)

LOOSE_CODE_OUTCOMES = f"""
SELECT column_name, raw_value, {loose_int("raw_value")} AS cast_value,
    CASE WHEN cast_value IS NULL THEN 'failed'
         WHEN regexp_matches(raw_value, '[.][0-9]*[1-9]') THEN 'rounded'
         ELSE 'exact' END AS outcome,
    count(*) AS row_count
FROM (UNPIVOT green_tripdata ON ratecodeid, payment_type, trip_type
      INTO NAME column_name VALUE raw_value)
GROUP BY column_name, raw_value
"""

_KEYS = {
    "fact": "COLUMNS('vendorid|pickup|pulocationid')",
    "interval": "COLUMNS('vendorid|datetime|locationid')",
    "merge": "COLUMNS('vendorid|datetime|locationid|fare_amount|trip_distance')",
    "row": "* EXCLUDE (source_file, extracted_at)",
}

KEY_PROFILE = union_all(
    *(
        f"""SELECT '{service}' AS taxi_type, '{key_name}' AS key_name,
            ifnull(sum(copies), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
            row_count - distinct_keys AS surplus_rows,
            count(*) FILTER (copies > 1) AS repeated_keys, ifnull(max(copies), 0) AS largest_group
        FROM (SELECT {key_columns}, count(*) AS copies FROM {service}_tripdata GROUP BY ALL)"""
        for service in ("yellow", "green")
        for key_name, key_columns in _KEYS.items()
    )
)

ROW_HASH_COLLISIONS = f"""
SELECT taxi_type, md5({ROW_HASH_INPUT}) AS unique_row_id,
    count(DISTINCT (vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
        fare_amount, trip_distance)) AS variant_count,
    count(*) AS row_count
FROM ({METERED_ROWS})
GROUP BY ALL
HAVING variant_count > 1
"""

TRIP_COUNT_RECONCILIATION = f"""
SELECT taxi_type, pickup_month, raw_rows, no_vendor_rows,
    raw_rows - no_vendor_rows - fact_trips AS duplicate_rows, fact_trips, interval_trips,
    interval_trips - fact_trips AS trip_difference
FROM (
    SELECT taxi_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
        count(*) AS raw_rows, count(*) - count(vendorid) AS no_vendor_rows,
        count(DISTINCT (vendorid, pickup_datetime, pulocationid))
            FILTER (vendorid IS NOT NULL) AS fact_trips,
        count(DISTINCT (vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid))
            FILTER (vendorid IS NOT NULL AND pickup_datetime IS NOT NULL
                AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL) AS interval_trips
    FROM ({METERED_ROWS})
    GROUP BY ALL
)
"""

LOOKBACK_COVERAGE = f"""
WITH dated AS (FROM ({METERED_ROWS}) WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL),
trips AS (
    SELECT pickup_datetime, min(extracted_at) AS first_fetch
    FROM dated
    GROUP BY taxi_type, vendorid, pickup_datetime, pulocationid
), marked AS (
    SELECT *, (SELECT max(pickup_datetime) FROM dated WHERE extracted_at < first_fetch) AS mark
    FROM trips
)
SELECT lookback_days, (SELECT count(*) FROM marked) AS trip_count,
    (SELECT count(*) FROM marked WHERE pickup_datetime + to_days(lookback_days) <= mark)
        AS missed_trips
FROM unnest([0, 7, 30, 60, 90, 365]) lookbacks(lookback_days)
"""

MONTHLY_REFUNDS = f"""
WITH refunds AS (
    SELECT DISTINCT taxi_type, pickup_datetime, -total_amount::DECIMAL(18,3) AS amount,
        (taxi_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid) AS trip
    FROM ({METERED_ROWS})
    WHERE amount > 0
)
SELECT taxi_type, date_trunc('month', refunds.pickup_datetime)::DATE AS pickup_month,
    count(*) AS refund_count, count(trip_id) AS matched_refunds,
    CAST(sum(total_amount) AS DECIMAL(28,3)) AS refunded_amount
FROM refunds
LEFT JOIN ({TRIP_FACT}) fact ON total_amount = amount AND trip IS NOT DISTINCT FROM (
    lower(service_type), vendor_id, fact.pickup_datetime, dropoff_datetime, pickup_location_id,
    dropoff_location_id)
GROUP BY ALL
"""
