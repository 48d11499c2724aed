"""DuckDB reference SQL for deterministic models and exact baselines for approximate aggregates."""

from __future__ import annotations

from triplake.queries.common_sql import ALL_ROWS, METERED_ROWS, DURATION_SECONDS

EXACT_DISTINCT_TRIPS = f"""
SELECT taxi_type, period, count(*) AS row_count,
    count(DISTINCT (operator, pickup_datetime, dropoff_datetime, pulocationid, dolocationid))
        AS distinct_trips
FROM (
    SELECT *, unnest([strftime(pickup_datetime, '%Y-%m'), strftime(pickup_datetime, '%Y'), 'all'])
        AS period
    FROM ({ALL_ROWS})
    WHERE pickup_datetime IS NOT NULL
)
GROUP BY ALL
"""

SORTED_METRIC_VALUES = f"""
SELECT taxi_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month, metric,
    list(value ORDER BY value) AS sorted_values
FROM (UNPIVOT (SELECT *, {DURATION_SECONDS} AS duration_seconds FROM ({METERED_ROWS}))
      ON fare_amount, trip_distance, duration_seconds INTO NAME metric VALUE value)
WHERE pickup_datetime IS NOT NULL AND value > 0
GROUP BY ALL
"""

_KNOWN_ZONE_TRIPS = f"""
FROM ({ALL_ROWS})
WHERE pulocationid IN (SELECT locationid FROM taxi_zones)
    AND dolocationid IN (SELECT locationid FROM taxi_zones)
"""

ZONE_FLOWS = f"SELECT pulocationid, dolocationid, count(*) AS trips {_KNOWN_ZONE_TRIPS} GROUP BY ALL"

ZONE_LINKS = f"""
SELECT pulocationid, dolocationid, quantile_disc(floor({DURATION_SECONDS}), 0.5)::BIGINT AS seconds
FROM (SELECT DISTINCT COLUMNS('datetime|locationid') {_KNOWN_ZONE_TRIPS})
WHERE pulocationid != dolocationid AND {DURATION_SECONDS} BETWEEN 60 AND 10800
GROUP BY ALL
HAVING count(*) >= 3
"""

TARIFF_OBSERVATIONS = f"""
SELECT taxi_type, year(pickup_datetime) AS pickup_year,
    list([trip_distance, {DURATION_SECONDS} / 60, fare_amount]) AS miles_minutes_fare
FROM ({METERED_ROWS})
WHERE trip_distance > 0 AND trip_distance < 100 AND fare_amount > 0 AND fare_amount < 500
    AND {DURATION_SECONDS} BETWEEN 60 AND 10800
GROUP BY ALL
HAVING count(*) >= 30
"""

PICKUP_HOURS = f"""
SELECT pulocationid, list(hour(pickup_datetime)) AS hours
FROM ({ALL_ROWS})
WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 20
"""

_ROUTED_YELLOW_TRIPS = """
FROM (
    SELECT * RENAME (
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
    FROM yellow_tripdata
)
WHERE trip_distance > 0 AND trip_distance < 100 AND COLUMNS('pickup|locationid') IS NOT NULL
"""

DURATION_EXAMPLES = f"""
SELECT DISTINCT pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_distance,
    {DURATION_SECONDS} / 60 AS minutes
{_ROUTED_YELLOW_TRIPS} AND {DURATION_SECONDS} BETWEEN 60 AND 10800
"""

TIP_EXAMPLES = f"""
SELECT pickup_datetime, pulocationid, dolocationid, trip_distance, bool_or(tip_amount > 0) AS tipped
{_ROUTED_YELLOW_TRIPS} AND payment_type = 1 AND tip_amount >= 0
GROUP BY ALL
"""
