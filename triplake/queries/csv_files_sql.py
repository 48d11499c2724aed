"""DuckDB SQL equivalents of the CSV jobs."""

from __future__ import annotations

from triplake.queries.common_sql import ROW_HASH_INPUT, format_plain_number
from triplake.queries.daily_report_sql import daily_report_sql
from triplake.queries.star_schema_sql import TRIP_FACT, trip_fact_sql, revenue_mart_sql

_COLUMNS = dict(
    column.split()
    for column in """vendorid bigint, pickup_datetime timestamp, dropoff_datetime timestamp,
    passenger_count bigint, ratecodeid bigint, store_and_fwd_flag string, pulocationid bigint,
    dolocationid bigint, payment_type bigint, trip_type bigint, trip_distance double,
    fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
    improvement_surcharge double, total_amount double, ehail_fee double,
    congestion_surcharge double, airport_fee double, dispatching_base_num string, sr_flag string,
    affiliated_base_number string""".split(
        ","
    )
)
_TYPES = ", ".join(f"('{name}', '{data_type}')" for name, data_type in _COLUMNS.items())
_PIVOT = ", ".join(f"max(text) FILTER (name = '{name}') AS {name}" for name in _COLUMNS)

# ``cells`` has one row per field of each well-formed line; ``good`` has one row of string
# columns per line that also passes type validation.
_PARSED_CTES = rf"""
WITH shaped AS (
    SELECT line_id, file_name, string_split(lower(header_line), ',') AS header,
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS fields
    FROM trip_csv_lines JOIN trip_csv_files USING (file_name)
    WHERE array_to_string(fields, ',') = line_text AND len(fields) = len(header)
), cells AS (
    SELECT *, regexp_replace(column_name, '^(tpep|lpep)_', '') AS name,
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') AS text,
        text IS NULL OR regexp_full_match(text, '-?[0-9]+')
            AND TRY_CAST(text AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(text, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') AS is_double,
        text IS NULL OR strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
            IS NOT DISTINCT FROM text AS is_timestamp
    FROM (
        SELECT line_id, file_name, unnest(header) AS column_name, unnest(fields) AS field,
            generate_subscripts(fields, 1) AS column_no
        FROM shaped
    )
), misfits AS (
    SELECT line_id, arg_min(column_name, column_no) AS column_name
    FROM cells JOIN (VALUES {_TYPES}) types(name, kind) USING (name)
    WHERE NOT CASE kind WHEN 'bigint' THEN is_bigint WHEN 'double' THEN is_double
                        WHEN 'timestamp' THEN is_timestamp END
    GROUP BY line_id
), good AS (
    SELECT split_part(file_name, '_', 1) AS taxi_type, file_name, {_PIVOT}
    FROM cells ANTI JOIN misfits USING (line_id)
    GROUP BY line_id, file_name
)"""


def _typed_rows_sql(*string_columns: str) -> str:
    columns = (
        name if name in string_columns else f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in _COLUMNS.items()
    )
    return f"SELECT taxi_type, file_name, {', '.join(columns)} FROM good"


RAW_TABLES = f"{_PARSED_CTES} {_typed_rows_sql()}"

REJECTED_LINES = f"""{_PARSED_CTES}
SELECT line_id, file_name, if(column_name IS NULL, 'shape', 'value') AS reason, column_name,
    line_text
FROM trip_csv_lines SEMI JOIN trip_csv_files USING (file_name) LEFT JOIN misfits USING (line_id)
WHERE column_name IS NOT NULL OR line_id NOT IN (SELECT line_id FROM shaped)
"""

COLUMN_PROFILE = f"""{_PARSED_CTES},
layouts AS (
    SELECT file_name, split_part(file_name, '_', 1) AS service,
        string_split(lower(header_line), ',') AS header
    FROM trip_csv_files
), named AS (
    SELECT file_name, service, generate_subscripts(header, 1) AS column_no,
        unnest(header) AS column_name
    FROM layouts
)
SELECT file_name, column_no::INTEGER AS column_no, column_name,
    CASE WHEN count(text) = 0 THEN 'string' WHEN bool_and(is_bigint) THEN 'bigint'
         WHEN bool_and(is_double) THEN 'double' WHEN bool_and(is_timestamp) THEN 'timestamp'
         ELSE 'string' END AS inferred_type,
    count(text) AS value_count, count(line_id) - count(text) AS empty_count,
    (SELECT bool_and(list_contains(header, named.column_name)) FROM layouts
     WHERE layouts.service = named.service) AS in_all_files
FROM named LEFT JOIN cells USING (file_name, column_no, column_name)
GROUP BY file_name, service, column_no, column_name
"""

FILE_SIZES = """
SELECT file_name, count(line_id) AS line_count,
    CAST(strlen(header_line) + ifnull(sum(strlen(line_text)), 0) + line_count + 1 AS BIGINT)
        AS uncompressed_bytes
FROM trip_csv_files LEFT JOIN trip_csv_lines USING (file_name)
GROUP BY file_name, header_line
"""

MERGED_FILES = f"""{_PARSED_CTES}
SELECT taxi_type, md5({ROW_HASH_INPUT}) AS unique_row_id, file_name[:-4] AS filename,
    * EXCLUDE (taxi_type, file_name, airport_fee, dispatching_base_num, sr_flag,
        affiliated_base_number)
FROM ({_typed_rows_sql("vendorid", "ratecodeid", "pulocationid", "dolocationid")})
WHERE taxi_type IN ('yellow', 'green')
    AND file_name NOT IN (SELECT file_name FROM ({REJECTED_LINES}))
QUALIFY file_name = min(file_name) OVER (PARTITION BY taxi_type, unique_row_id)
"""

INGESTION_INVENTORY = f"""{_PARSED_CTES}
SELECT taxi_type, file_name AS source_file, extracted_at, count(*) AS row_count,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM ({_typed_rows_sql()})
JOIN (VALUES ('2020-11', '2021-02', TIMESTAMP '2021-03-01 06:00:00'),
             ('2021-02', '2021-04', TIMESTAMP '2021-05-01 06:00:00')) runs(low, high, extracted_at)
    ON file_name[-14:-8] BETWEEN low AND high
GROUP BY ALL
"""


def _ingested_rows_sql(service: str, *string_columns: str) -> str:
    return f"""SELECT *, file_name AS source_file, TIMESTAMP '2021-05-01' AS extracted_at
        FROM ({_typed_rows_sql(*string_columns)})
        WHERE taxi_type = '{service}' AND file_name[-14:-8] BETWEEN '2021-01' AND '2021-04'"""


REPORT_FROM_FILES = _PARSED_CTES + daily_report_sql(
    {
        "yellow": _ingested_rows_sql("yellow"),
        "green": _ingested_rows_sql("green", "ratecodeid", "payment_type", "trip_type"),
        "fhv": _ingested_rows_sql("fhv"),
    },
    "2021-01-01",
    "2021-05-01",
)


def _raw_table_cte(service: str, prefix: str, *string_columns: str) -> str:
    renames = ", ".join(
        f"{event}_datetime AS {prefix}_{event}_datetime"
        for event in ("pickup", "dropoff")
    )
    query = f"SELECT * RENAME ({renames}) FROM ({_typed_rows_sql(*string_columns)}) WHERE taxi_type = '{service}'"
    return f"{service}_tripdata AS ({query})"


MART_AFTER_TWO_CYCLES = f"""{_PARSED_CTES},
{_raw_table_cte("yellow", "tpep")},
{_raw_table_cte("green", "lpep", "ratecodeid", "payment_type", "trip_type")},
first_run AS ({trip_fact_sql("file_name[-14:-8] <= '2021-02'")}),
both_runs AS (
    FROM first_run UNION ALL
    FROM ({TRIP_FACT}) WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM first_run)
){revenue_mart_sql("FROM both_runs")}"""

INFERRED_COLUMNS = f"""{_PARSED_CTES},
loaded AS (
    FROM cells ANTI JOIN (
        FROM trip_csv_lines JOIN trip_csv_files USING (file_name) WHERE line_text = header_line
    ) USING (line_id)
    QUALIFY column_no = min(column_no) OVER (PARTITION BY file_name, column_name)
), file_types AS (
    SELECT file_name, split_part(file_name, '_', 1) AS taxi_type, column_name,
        CASE WHEN bool_and(is_bigint) THEN 'bigint' WHEN bool_and(is_double) THEN 'double'
             WHEN bool_and(is_timestamp) THEN 'timestamp' ELSE 'string' END AS own_type
    FROM loaded WHERE text IS NOT NULL GROUP BY ALL
), table_types AS (
    SELECT taxi_type, column_name,
        CASE WHEN count(DISTINCT own_type) = 1 THEN min(own_type)
             WHEN bool_and(own_type IN ('bigint', 'double')) THEN 'double'
             ELSE 'string' END AS column_type
    FROM (SELECT split_part(file_name, '_', 1) AS taxi_type,
              unnest(string_split(lower(header_line), ',')) AS column_name FROM trip_csv_files)
    LEFT JOIN file_types USING (taxi_type, column_name)
    GROUP BY ALL
), numbered AS (
    SELECT *, TRY_CAST(text AS DOUBLE) + 0 AS number FROM loaded WHERE text IS NOT NULL
), spelt AS (
    SELECT file_name, column_name,
        CASE own_type WHEN 'bigint' THEN text::BIGINT::VARCHAR
                      WHEN 'double' THEN {format_plain_number("number")} ELSE text END AS value,
        (if(column_type = 'bigint', text::BIGINT, 0), if(column_type = 'double', number, 0), value)
            AS place
    FROM numbered JOIN file_types USING (file_name, column_name)
    JOIN table_types USING (taxi_type, column_name)
)
SELECT taxi_type, file_name, column_name, column_type, row_count, count(value) AS value_count,
    arg_min(value, place) AS min_value, arg_max(value, place) AS max_value
FROM (SELECT split_part(file_name, '_', 1) AS taxi_type, file_name,
          count(DISTINCT line_id) AS row_count FROM loaded GROUP BY ALL)
JOIN table_types USING (taxi_type) LEFT JOIN spelt USING (file_name, column_name)
GROUP BY ALL
"""
