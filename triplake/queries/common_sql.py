"""DuckDB SQL fragments shared across the query modules."""

from __future__ import annotations


def loose_int(text: str) -> str:
    number = f"TRY_CAST(trim({text}, ' ') AS DECIMAL(38,25))"
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') THEN
        TRY_CAST(CASE WHEN abs({number} % 2) = 0.5 THEN trunc({number}) ELSE round({number}) END
                 AS INTEGER) END"""


def format_plain_number(number: str) -> str:
    text = f"CAST({number} + 0.0 AS VARCHAR)"
    return rf"""regexp_replace(
        CASE WHEN contains({text}, 'e') THEN CAST(CAST({text} AS DECIMAL(38,18)) AS VARCHAR)
             ELSE {text} END, '\.?0*$', '')"""


def desc_nulls_last(*columns: str) -> str:
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


ROW_HASH_INPUT = f"""concat(vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
    {format_plain_number("fare_amount")}, {format_plain_number("trip_distance")})"""

METERED_ROWS = """
SELECT 'yellow' AS taxi_type, * EXCLUDE (ratecodeid, payment_type)
    RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
FROM yellow_tripdata
UNION ALL BY NAME
SELECT 'green' AS taxi_type, * EXCLUDE (ratecodeid, payment_type)
    RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
FROM green_tripdata
"""

ALL_ROWS = f"""
SELECT CAST(vendorid AS VARCHAR) AS operator, * FROM ({METERED_ROWS})
UNION ALL BY NAME
SELECT dispatching_base_num AS operator, 'fhv' AS taxi_type, * FROM fhv_tripdata
"""

DURATION_SECONDS = "((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6)"


def check_sql(table: str, check_name: str, column: str, failure_count_sql: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{check_name}' AS check_name, '{column}' AS column_name,
        failures, failures = 0 AS passed FROM ({failure_count_sql}) counted(failures)"""


def row_check_sql(
    table: str, check_name: str, column: str, failure_condition: str
) -> str:
    return check_sql(
        table,
        check_name,
        column,
        f"SELECT count(*) FROM {table} WHERE {failure_condition}",
    )


def not_null_checks_sql(table: str, *columns: str) -> list[str]:
    return [
        row_check_sql(table, "not_null", column, f"{column} IS NULL")
        for column in columns
    ]


def key_checks_sql(table: str, column: str) -> list[str]:
    duplicate_keys_sql = (
        f"SELECT 1 FROM {table} GROUP BY {column} HAVING count({column}) > 1"
    )
    unique_check = check_sql(
        table, "unique", column, f"SELECT count(*) FROM ({duplicate_keys_sql})"
    )
    return [unique_check, *not_null_checks_sql(table, column)]


def union_all(*statements: str) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)
