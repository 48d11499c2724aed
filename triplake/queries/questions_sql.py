"""DuckDB reference SQL for the ad hoc analytical queries."""

from __future__ import annotations

from triplake.queries.common_sql import METERED_ROWS
from triplake.queries.star_schema_sql import MONTHLY_ZONE_REVENUE

SHORT_TRIP_COUNT = """
SELECT count(*) FILTER (trip_distance <= 1) AS trip_count
FROM green_tripdata
WHERE lpep_pickup_datetime >= '2025-11-01' AND lpep_pickup_datetime <= '2025-12-01'
"""

LONGEST_TRIP_PER_DAY = """
SELECT DISTINCT ON (pickup_date) lpep_pickup_datetime::DATE AS pickup_date,
    lpep_pickup_datetime AS pickup_datetime, trip_distance, place = 1 AS is_overall_longest
FROM (
    SELECT *, row_number() OVER (ORDER BY -trip_distance, lpep_pickup_datetime NULLS LAST) AS place
    FROM green_tripdata
    WHERE trip_distance < 100
)
ORDER BY place
"""

TOP_ZONE_BY_DISTANCE = """
SELECT lpep_pickup_datetime::DATE AS pickup_date, zone AS pickup_zone,
    sum(trip_distance::DECIMAL(18,3))::DECIMAL(28,3) AS total_distance
FROM green_tripdata LEFT JOIN taxi_zones ON locationid = pulocationid
WHERE pickup_date = '2025-11-18'
GROUP BY ALL
ORDER BY total_distance DESC NULLS LAST, pickup_zone NULLS LAST
LIMIT 1
"""

BEST_TIPPED_TRIP = """
SELECT lpep_pickup_datetime AS pickup_datetime, zone AS dropoff_zone, tip_amount
FROM green_tripdata LEFT JOIN taxi_zones ON locationid = dolocationid
WHERE strftime(lpep_pickup_datetime, '%Y-%m') = '2025-11' AND tip_amount IS NOT NULL
    AND pulocationid IN (SELECT locationid FROM taxi_zones WHERE zone = 'Tallow Quay North')
ORDER BY tip_amount DESC, pickup_datetime, dropoff_zone NULLS LAST
LIMIT 1
"""

ROWS_BY_FILE_PERIOD = f"""
SELECT taxi_type, regexp_extract(source_file, '^[^_]*_[^_]*_([^_.]*)', 1) AS file_month,
    regexp_extract(file_month, '^[^-]*') AS file_year, count(*) AS row_count,
    CAST(sum(row_count) OVER (PARTITION BY taxi_type, file_year) AS BIGINT) AS year_row_count
FROM ({METERED_ROWS})
GROUP BY taxi_type, file_month
"""

ZERO_FARE_COUNT = """
SELECT count(*) AS row_count, count(*) FILTER (fare_amount = 0) AS zero_fare_count
FROM yellow_tripdata
"""

PICKUP_ZONE_FREQUENCY = """
SELECT zone, count(*) AS trip_count,
    CAST(row_number() OVER (ORDER BY trip_count, zone NULLS LAST) AS INTEGER) AS rarity_rank
FROM yellow_tripdata JOIN taxi_zones ON locationid = pulocationid
GROUP BY zone
"""

ANNUAL_GREEN_REVENUE = f"""
SELECT pickup_zone, sum(revenue_monthly_total_amount)::DECIMAL(28,3) AS revenue_year_total_amount,
    CAST(row_number() OVER (ORDER BY revenue_year_total_amount DESC NULLS LAST, pickup_zone)
         AS INTEGER) AS revenue_rank
FROM ({MONTHLY_ZONE_REVENUE})
WHERE (service_type, date_trunc('year', revenue_month)) = ('Green', TIMESTAMP '2020-01-01')
GROUP BY pickup_zone
"""

GREEN_TRIPS_IN_MONTH = """
SELECT date_trunc('month', lpep_pickup_datetime)::TIMESTAMP AS revenue_month,
    count(DISTINCT (vendorid, lpep_pickup_datetime, pulocationid)) AS total_trips
FROM green_tripdata
WHERE vendorid IS NOT NULL AND revenue_month = '2019-10-01'
GROUP BY ALL
"""
