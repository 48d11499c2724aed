"""DuckDB reference SQL for the Parquet, lookup and paginated API loads."""

from __future__ import annotations

from triplake.queries.common_sql import METERED_ROWS, ROW_HASH_INPUT, desc_nulls_last

BACKFILL_LOG = f"""
SELECT taxi_type, source_file, extracted_at, count(*) AS rows_read,
    count(*) FILTER (sighting = 1) AS rows_inserted,
    CAST(sum(rows_inserted) OVER (PARTITION BY taxi_type ORDER BY extracted_at, source_file)
         AS BIGINT) AS table_rows
FROM (
    SELECT *, rank() OVER (
        PARTITION BY taxi_type, {ROW_HASH_INPUT} ORDER BY extracted_at, source_file) AS sighting
    FROM ({METERED_ROWS})
)
GROUP BY taxi_type, source_file, extracted_at
"""

_NEWEST_FIRST = desc_nulls_last(
    *"extracted_at source_file total_amount congestion_surcharge extra improvement_surcharge "
    "mta_tax passenger_count payment_type ratecodeid store_and_fwd_flag tip_amount tolls_amount "
    "trip_distance vendorid".split()
)

UPSERTED_TRIPS = f"""
SELECT *, CASE WHEN extracted_at < '2021-03-15' THEN 'kept'
               WHEN min(extracted_at) OVER trip < '2021-03-15' THEN 'updated'
               ELSE 'inserted' END AS last_action
FROM yellow_tripdata
WINDOW trip AS (PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
    dolocationid, fare_amount)
QUALIFY row_number() OVER (trip ORDER BY {_NEWEST_FIRST}) = 1
"""

REPLACED_TRIPS = """
SELECT * FROM green_tripdata
QUALIFY extracted_at >= '2021-03-15' OR max(extracted_at) OVER (PARTITION BY lpep_pickup_datetime,
    lpep_dropoff_datetime, pulocationid, dolocationid, fare_amount) < '2021-03-15'
"""

ZONE_DIMENSION = """
SELECT locationid AS location_id, nullif(borough, '') AS borough, nullif(zone, '') AS zone,
    nullif(service_zone, '') AS service_zone
FROM taxi_zones
"""

DROPOFF_DATE_INVENTORY = """
SELECT tpep_dropoff_datetime::DATE AS dropoff_date, vendorid, count(*) AS row_count,
    sum(total_amount::DECIMAL(18,3))::DECIMAL(28,3) AS total_amount
FROM yellow_tripdata
GROUP BY ALL
"""

VENDORS_IN_RANGE = """
SELECT unnest(['plain', 'partitioned']) AS layout, count(DISTINCT vendorid) AS vendor_count,
    count(*) AS row_count
FROM yellow_tripdata
WHERE tpep_dropoff_datetime::DATE BETWEEN '2024-03-01' AND '2024-03-15'
"""

YELLOW_PROFILE = """
WITH rarest AS (
    SELECT zone, count(*) AS trips
    FROM yellow_tripdata JOIN taxi_zones ON locationid = pulocationid AND zone IS NOT NULL
    GROUP BY zone ORDER BY trips, zone LIMIT 1
)
SELECT count(*) AS row_count,
    count(*) FILTER (tpep_pickup_datetime::DATE = '2025-11-15') AS trips_on_day,
    max((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000) / 3600
        AS longest_trip_hours,
    (SELECT zone FROM rarest) AS rarest_zone, (SELECT trips FROM rarest) AS rarest_zone_trips
FROM yellow_tripdata
"""


def _json_field_sql(field: str, json_types: str, sql_type: str) -> str:
    type_matches = f"json_type(record, '{field}') IN ({json_types})"
    return (
        f"CASE WHEN {type_matches} THEN TRY_CAST(record->>'{field}' AS {sql_type}) END"
    )


def _json_number_sql(field: str) -> str:
    return _json_field_sql(field, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def _json_timestamp_sql(field: str) -> str:
    timestamp = _json_field_sql(field, "'VARCHAR'", "TIMESTAMP")
    return f"CASE WHEN strftime({timestamp}, '%Y-%m-%d %H:%M:%S') = (record->>'{field}') THEN {timestamp} END"


LISTED_TRIPS = f"""
WITH pages AS (
    SELECT export_id, page_no, if(json_valid(body), body, 'null')::JSON AS document
    FROM trip_api_pages
    WHERE page_no >= 1 AND json(document)::VARCHAR != '[]'
    QUALIFY page_no = row_number() OVER (PARTITION BY export_id ORDER BY page_no)
), records AS (
    SELECT export_id, page_no, generate_subscripts(document->'$[*]', 1)::INTEGER AS record_no,
        unnest(document->'$[*]') AS record
    FROM pages
    WHERE list_distinct(json_type(document, '$[*]')) = ['OBJECT']
)
SELECT export_id, page_no, record_no,
    {_json_timestamp_sql("Trip_Pickup_DateTime")} AS trip_pickup_date_time,
    {_json_timestamp_sql("Trip_Dropoff_DateTime")} AS trip_dropoff_date_time,
    {_json_field_sql("Passenger_Count", "'BIGINT', 'UBIGINT'", "BIGINT")} AS passenger_count,
    {_json_number_sql("Trip_Distance")} AS trip_distance,
    {_json_field_sql("Payment_Type", "'VARCHAR'", "VARCHAR")} AS payment_type,
    {_json_number_sql("Fare_Amt")} AS fare_amt, {_json_number_sql("Tip_Amt")} AS tip_amt,
    {_json_number_sql("Total_Amt")} AS total_amt
FROM records
"""

LISTING_SUMMARY = f"""
SELECT count(*) AS trip_count, min(trip_pickup_date_time) AS first_pickup,
    max(trip_dropoff_date_time) AS last_dropoff,
    avg(if(payment_type = 'Credit', 1, 0)) AS credit_share, fsum(tip_amt) AS total_tips
FROM ({LISTED_TRIPS})
"""
