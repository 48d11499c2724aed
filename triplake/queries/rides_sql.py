"""DuckDB reference SQL for the final streaming job outputs and the ride topic reports."""

from __future__ import annotations

from triplake.queries.common_sql import union_all

_ID_FIELDS = ("PULocationID", "DOLocationID")
_TIME_FIELDS = ("lpep_pickup_datetime", "lpep_dropoff_datetime")
_NUMERIC_FIELDS = ("trip_distance", "total_amount", "passenger_count", "tip_amount")


def _is_valid_field_sql(field: str) -> str:
    raw_value = f"(document->>'{field}')"
    if field in _NUMERIC_FIELDS:
        json_types = "'BIGINT', 'UBIGINT', 'DOUBLE'"
        in_range = f"isfinite(TRY_CAST({raw_value} AS DOUBLE))"
    else:
        bounds = (
            "BETWEEN -62135596800000 AND 253402300799999"
            if field in _TIME_FIELDS
            else "IS NOT NULL"
        )
        json_types = "'BIGINT', 'UBIGINT'"
        in_range = f"TRY_CAST({raw_value} AS BIGINT) {bounds}"
    return f"({raw_value} IS NULL OR json_type(document, '{field}') IN ({json_types}) AND {in_range})"


def _field_value_sql(field: str) -> str:
    data_type = "DOUBLE" if field in _NUMERIC_FIELDS else "BIGINT"
    value = f"CAST(if(is_ride, document, NULL)->>'{field}' AS {data_type})"
    if field in _TIME_FIELDS:
        value = f"epoch_ms({value})"
    return f"{value} AS {field.lower().removeprefix('lpep_')}"


_MESSAGES = f"""
SELECT published_at, message_id, is_ride, {", ".join(map(_field_value_sql, _ID_FIELDS + _TIME_FIELDS + _NUMERIC_FIELDS))}
FROM (
    SELECT *, if(json_valid(payload), payload, 'null')::JSON AS document,
        ((document->>'lpep_pickup_datetime') IS NOT NULL
            AND {" AND ".join(map(_is_valid_field_sql, _ID_FIELDS + _TIME_FIELDS + _NUMERIC_FIELDS))}) IS TRUE AS is_ride
    FROM ride_messages
)
"""

DECODED_MESSAGES = f"SELECT * EXCLUDE (published_at) FROM ({_MESSAGES})"

_RIDES_CTE = f"""
WITH rides AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, pickup_datetime) AS slot,
        slot + INTERVAL 5 MINUTE AS slot_end, date_trunc('hour', pickup_datetime) AS clock_hour,
        max(pickup_datetime) OVER (ORDER BY published_at, message_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM ({_MESSAGES})
    WHERE is_ride
)"""
_TOTALS = "count(*) AS num_trips, fsum(total_amount) AS total_revenue"

ZONE_REVENUE = f"""{_RIDES_CTE}
SELECT slot AS window_start, pulocationid, {_TOTALS} FROM rides GROUP BY ALL
"""

ZONE_REVENUE_AFTER_RESTART = f"""{_RIDES_CTE}
SELECT slot AS window_start, pulocationid, {_TOTALS}
FROM rides
WHERE (published_at >= '2025-12-16 18:02:30' AND slot_end + INTERVAL 5 SECOND <= (
    SELECT max(pickup_datetime) FROM rides WHERE published_at < '2025-12-16 18:02:30')) IS NOT TRUE
GROUP BY ALL
"""

ZONE_COUNT_BOUNDS = f"""{_RIDES_CTE}
SELECT slot AS window_start, pulocationid,
    count(*) FILTER ((slot_end + INTERVAL 5 SECOND <= latest_before) IS NOT TRUE) AS on_time,
    count(*) AS sent
FROM rides
GROUP BY ALL
"""

HOURLY_TIPS = f"""{_RIDES_CTE}
SELECT clock_hour AS window_start, fsum(tip_amount) AS total_tip_amount FROM rides GROUP BY ALL
"""

BOROUGH_HOURLY_REVENUE = f"""{_RIDES_CTE}
SELECT clock_hour AS window_start, origin.borough AS pickup_borough, count(*) AS num_trips,
    count(*) FILTER (origin.borough != goal.borough) AS cross_borough_trips,
    fsum(total_amount) AS total_revenue
FROM rides
LEFT JOIN taxi_zones origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones goal ON goal.locationid = dolocationid
GROUP BY ALL
"""


def _sessions_sql(partition_key: str) -> str:
    window_spec = f"(PARTITION BY {partition_key} ORDER BY pickup_datetime)"
    return f"""{_RIDES_CTE},
paused AS (
    SELECT *, pickup_datetime > lag(pickup_datetime) OVER {window_spec} + INTERVAL 5 MINUTE AS pause
    FROM rides
), numbered AS (
    SELECT *, count(*) FILTER (pause) OVER {window_spec} AS session FROM paused
), bounded AS (
    SELECT *, min(pickup_datetime) OVER whole AS window_start,
        max(pickup_datetime) OVER whole + INTERVAL 5 MINUTE AS window_end
    FROM numbered
    WINDOW whole AS (PARTITION BY {partition_key}, session)
)
SELECT window_start, window_end, pulocationid, {_TOTALS} FROM bounded GROUP BY ALL
"""


ZONE_SESSIONS = _sessions_sql("pulocationid")

CITYWIDE_SESSIONS = _sessions_sql("is_ride")

RIDE_COUNTERS = f"""
SELECT count(*) FILTER (is_ride) AS ride_count,
    count(*) FILTER (trip_distance > 5) AS long_ride_count,
    count(*) FILTER (NOT is_ride) AS rejected_count
FROM ({_MESSAGES})
"""

DISTINCT_RIDES = f"""
SELECT DISTINCT * EXCLUDE (message_id, is_ride) FROM ({DECODED_MESSAGES}) WHERE is_ride
"""

PUBLISHED_VALUES = """
SELECT pulocationid, dolocationid,
    epoch_ms(date_trunc('millisecond', lpep_pickup_datetime)) AS lpep_pickup_datetime,
    epoch_ms(date_trunc('millisecond', lpep_dropoff_datetime)) AS lpep_dropoff_datetime,
    trip_distance, total_amount, ifnull(passenger_count, 0) AS passenger_count, tip_amount
FROM green_tripdata
WHERE COLUMNS('locationid|datetime') IS NOT NULL
"""

LATENESS_BY_DELAY = f"""{_RIDES_CTE}
SELECT delay_seconds, count(message_id) AS ride_count,
    count(*) FILTER (pickup_datetime + to_seconds(delay_seconds) < latest_before) AS behind_count,
    count(*) FILTER (slot_end + to_seconds(delay_seconds) <= latest_before) AS lost_count,
    ifnull(fsum(total_amount) FILTER (slot_end + to_seconds(delay_seconds) <= latest_before), 0)
        AS lost_revenue
FROM unnest([0, 5, 60, 600, 3600, 86400]) delays(delay_seconds) LEFT JOIN rides ON true
GROUP BY delay_seconds
"""

_PEAK_CANDIDATES = union_all(
    f"""SELECT 'zone_session' AS kind, window_start, window_end, pulocationid,
        num_trips::DECIMAL(28,3) AS peak_value FROM ({ZONE_SESSIONS})""",
    f"""SELECT 'zone_window', window_start, window_start + INTERVAL 5 MINUTE, pulocationid,
        num_trips::DECIMAL(28,3) FROM ({ZONE_REVENUE})""",
    f"""SELECT 'tip_hour', window_start, window_start + INTERVAL 1 HOUR, NULL,
        total_tip_amount::DECIMAL(28,3) FROM ({HOURLY_TIPS}) WHERE total_tip_amount IS NOT NULL""",
)

PEAK_WINDOWS = f"""
SELECT kind, CAST(row_number() OVER (PARTITION BY kind
        ORDER BY peak_value DESC, window_start, pulocationid NULLS LAST) AS INTEGER) AS peak_rank,
    * EXCLUDE (kind)
FROM ({_PEAK_CANDIDATES})
QUALIFY peak_rank <= 10
"""

REPLAYED_ZONE_REVENUE = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, lpep_pickup_datetime) AS window_start, pulocationid, {_TOTALS}
FROM green_tripdata
WHERE COLUMNS('_datetime$|locationid$') IS NOT NULL
GROUP BY ALL
"""

OUTAGE_RIDES = f"""
SELECT (published_at >= '2025-12-10 08:30')::INT + (published_at >= '2025-12-20 18:00')::INT AS run,
    epoch_ms(pickup_datetime) AS pickup_ms, pulocationid, total_amount
FROM ({_MESSAGES.replace("ride_messages", "outage_ride_messages")})
WHERE is_ride
"""
