"""DuckDB reference SQL for the business reports."""

from __future__ import annotations

from triplake.queries.common_sql import ALL_ROWS, DURATION_SECONDS
from triplake.queries.star_schema_sql import (
    MONTHLY_ZONE_REVENUE,
    TRIP_FACT,
    VENDOR_DIMENSION,
)

_YEAR = "year(pickup_datetime)::INTEGER AS pickup_year"
_MONTH = "date_trunc('month', pickup_datetime)::DATE AS pickup_month"
_REVENUE = "sum(total_amount)::DECIMAL(28,3) AS total_amount"

BOROUGH_FLOWS = f"""
SELECT {_YEAR}, service_type, pickup_borough, dropoff_borough, count(*) AS trip_count, {_REVENUE},
    avg(trip_duration_minutes) AS avg_duration_minutes,
    trip_count / sum(trip_count) OVER (PARTITION BY pickup_year, service_type, pickup_borough)
        AS origin_share
FROM ({TRIP_FACT})
GROUP BY 1, 2, 3, 4
"""

TOP_ROUTES = f"""
SELECT {_MONTH}, service_type,
    CAST(row_number() OVER (PARTITION BY pickup_month, service_type
        ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id) AS INTEGER) AS route_rank,
    pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone, count(*) AS trip_count,
    {_REVENUE}
FROM ({TRIP_FACT})
WHERE COLUMNS('pickup_datetime|location_id') IS NOT NULL
GROUP BY 1, 2, 4, 5, 6, 7
QUALIFY route_rank <= 10
"""

PAYMENT_MIX = f"""
SELECT {_MONTH}, service_type, payment_type_description, count(*) AS trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY pickup_month, service_type) AS trip_share,
    sum(tip_amount)::DECIMAL(28,3) AS total_tips, sum(fare_amount)::DECIMAL(28,3) AS total_fares,
    CASE WHEN total_fares > 0 THEN total_tips::DOUBLE / total_fares::DOUBLE END AS tip_rate
FROM ({TRIP_FACT})
GROUP BY 1, 2, 3
"""

HOURLY_DEMAND = f"""
SELECT pickup_borough, isodow(pickup_datetime)::INTEGER AS weekday,
    hour(pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trip_count,
    count(*) FILTER (timed) AS timed_trips,
    (sum(trip_distance) FILTER (timed))::DOUBLE * 3600 / sum({DURATION_SECONDS}) FILTER (timed)
        AS miles_per_hour
FROM (
    SELECT *, trip_distance > 0 AND trip_distance < 100 AND {DURATION_SECONDS} BETWEEN 60 AND 10800 AS timed
    FROM ({TRIP_FACT})
    WHERE pickup_datetime IS NOT NULL
)
GROUP BY ALL
"""

VENDOR_SCORECARD = f"""
SELECT vendor_id, service_type, {_YEAR}, vendor_name, count(*) AS trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY service_type, pickup_year) AS trip_share,
    {_REVENUE}, count(*) FILTER (store_and_fwd_flag = 'Y') AS stored_trips,
    count(*) FILTER (fare_amount = 0) AS zero_fare_trips,
    count(*) FILTER (dropoff_datetime < pickup_datetime) AS reversed_trips
FROM ({TRIP_FACT}) JOIN ({VENDOR_DIMENSION}) USING (vendor_id)
GROUP BY 1, 2, 3, 4
"""

ZONE_REVENUE_GROWTH = f"""
WITH months AS (
    SELECT pickup_zone, service_type, revenue_month,
        ifnull(sum(revenue_monthly_total_amount), 0)::DECIMAL(28,3) AS revenue
    FROM ({MONTHLY_ZONE_REVENUE})
    WHERE revenue_month IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT months.*, earlier.revenue AS before, earlier.revenue_month AS since,
        date_diff('month', since, months.revenue_month) AS distance,
        CASE WHEN before > 0 THEN (months.revenue - before)::DOUBLE / before::DOUBLE END AS growth
    FROM months JOIN months earlier USING (pickup_zone, service_type)
    WHERE distance >= 0
)
SELECT pickup_zone, service_type, revenue_month, revenue,
    max(growth) FILTER (distance = 1) AS month_growth,
    max(growth) FILTER (distance = 12) AS year_growth,
    (sum(before) FILTER (year(since) = year(revenue_month)))::DECIMAL(28,3) AS year_to_date
FROM compared
GROUP BY 1, 2, 3, 4
"""

ZONE_SERVICE_SHARE = f"""
SELECT {_YEAR}, pulocationid AS pickup_location_id, borough, zone,
    count(*) FILTER (taxi_type = 'yellow') AS yellow_trips,
    count(*) FILTER (taxi_type = 'green') AS green_trips,
    count(*) FILTER (taxi_type = 'fhv') AS fhv_trips, fhv_trips / count(*) AS fhv_share,
    CASE WHEN yellow_trips >= greatest(green_trips, fhv_trips) THEN 'yellow'
         WHEN green_trips >= fhv_trips THEN 'green' ELSE 'fhv' END AS leading_service
FROM (SELECT DISTINCT taxi_type, operator, COLUMNS('datetime|locationid') FROM ({ALL_ROWS})
      WHERE COLUMNS('operator|pickup_datetime|locationid') IS NOT NULL)
LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY 1, 2, 3, 4
"""

BASE_ACTIVITY = f"""
SELECT base_num, {_MONTH}, count(DISTINCT trip) AS trip_count,
    count(DISTINCT trip) FILTER (sr_flag IS NOT NULL) AS shared_trips,
    count(DISTINCT trip) FILTER (pulocationid IS NULL OR dolocationid IS NULL) AS unlocated_trips,
    count(DISTINCT pulocationid) AS pickup_zone_count
FROM (
    SELECT *, (pickup_datetime, dropoff_datetime, pulocationid, dolocationid) AS trip,
        translate(trim(dispatching_base_num, ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS base_num
    FROM fhv_tripdata
)
WHERE base_num != '' AND pickup_datetime IS NOT NULL
GROUP BY ALL
"""
