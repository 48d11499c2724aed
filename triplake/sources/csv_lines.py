"""Parse monthly trip CSV lines into typed rows, handling schema drift across files.

Both inputs are DataFrames: ``lines`` has ``file_name`` and ``line_text``, and ``headers`` has one
``header_line`` per ``file_name``. Column positions are resolved from each file's header, so one
query plan parses any number of layouts in a single pass.
"""

from __future__ import annotations

import csv
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.columns import prevent_inlining
from triplake.functions.text_values import (
    unescape_field,
    split_fields,
    parse_typed_value,
)
from triplake.operators.joins import broadcast_if_small
from triplake.operators.schemas import ColumnTypes
from triplake.services import FHV, GREEN, YELLOW, Service
from triplake.sources.dataset import TIME_PREFIX, standard_name

# All known trip file columns, keyed by standardized name.
TRIP_FILE_COLUMNS: ColumnTypes = {
    "vendorid": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "trip_type": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "ehail_fee": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "dispatching_base_num": "string",
    "sr_flag": "string",
    "affiliated_base_number": "string",
}
_REQUIRED_COLUMNS = {
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
}

# Columns specific to one service. All others are shared by the metered services.
_SERVICE_SPECIFIC_COLUMNS = {
    "airport_fee": YELLOW,
    "trip_type": GREEN,
    "ehail_fee": GREEN,
    "dispatching_base_num": FHV,
    "sr_flag": FHV,
    "affiliated_base_number": FHV,
}

# Error details for a rejected line. All three are null for a valid line.
_VALIDATION_COLUMNS = ("reason", "column_name", "line_text")

HEADER_NAMES = split_fields("lower(header_line)")


def get_expected_columns(service: Service) -> list[str]:
    """Return the columns expected in the service's files."""

    def is_expected(name: str) -> bool:
        if name in _SERVICE_SPECIFIC_COLUMNS:
            return _SERVICE_SPECIFIC_COLUMNS[name] == service
        return service.metered or name in _REQUIRED_COLUMNS

    return list(filter(is_expected, TRIP_FILE_COLUMNS))


def split_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the file's lowercase ``header`` names and the line's ``fields``.

    ``fields`` is null if the line has unclosed quotes or its field count differs from the
    header's. Lines from files without a header are dropped.
    """
    parsed_headers = headers.withColumn("header", F.expr(HEADER_NAMES)).drop(
        "header_line"
    )
    return (
        lines.join(broadcast_if_small(parsed_headers), "file_name")
        .select(
            "*", prevent_inlining(F.expr(split_fields("line_text"))).alias("fields")
        )
        .withColumn("fields", F.expr("if(size(fields) = size(header), fields, NULL)"))
    )


def parse_lines(
    lines: DataFrame, headers: DataFrame, keep_as_string: Collection[str] = ()
) -> DataFrame:
    """Parse each line into a row with all known columns typed, plus validation columns.

    ``reason`` is null for a valid line, ``shape`` if it cannot be split, and ``value`` if a field
    is invalid for its type; ``column_name`` then names the leftmost invalid field. Columns missing
    from the file are null. Columns in ``keep_as_string`` are validated but returned as strings.
    """
    names_sql = (
        f"transform({HEADER_NAMES}, name -> regexp_replace(name, '{TIME_PREFIX}', ''))"
    )
    positions = headers.withColumn("names", F.expr(names_sql)).selectExpr(
        "file_name",
        "header_line",
        *(
            f"int(array_position(names, '{name}')) - 1 AS at_{name}"
            for name in TRIP_FILE_COLUMNS
        ),
    )
    raw_df = split_lines(lines, positions).selectExpr(
        "*", *(f"get(fields, at_{name}) AS text_{name}" for name in TRIP_FILE_COLUMNS)
    )
    typed_columns = {
        name: dtype for name, dtype in TRIP_FILE_COLUMNS.items() if dtype != "string"
    }
    typed_df = raw_df.selectExpr(
        "*",
        *(
            f"{parse_typed_value(f'text_{name}', dtype)} AS {name}"
            for name, dtype in typed_columns.items()
        ),
    )
    invalid_positions = (
        f"if({name} IS NULL AND text_{name} != '', at_{name}, NULL)"
        for name in typed_columns
    )
    validated_df = typed_df.withColumn(
        "misfit", prevent_inlining(F.expr(f"least({', '.join(invalid_positions)})"))
    )
    cast_columns = typed_columns.keys() - set(keep_as_string)
    return validated_df.selectExpr(
        *(column for column in lines.columns if column != "line_text"),
        *(
            (
                name
                if name in cast_columns
                else f"{unescape_field(f'text_{name}')} AS {name}"
            )
            for name in TRIP_FILE_COLUMNS
        ),
        "CASE WHEN fields IS NULL THEN 'shape' WHEN misfit IS NOT NULL THEN 'value' END AS reason",
        "get(header, misfit) AS column_name",
        "if(fields IS NULL OR misfit IS NOT NULL, line_text, NULL) AS line_text",
    )


def names_a_typed_column(header_line: str) -> bool:
    """Return whether the header has a numeric or timestamp column, so it fails to parse as data."""
    names = map(standard_name, next(csv.reader([header_line])))
    return any(TRIP_FILE_COLUMNS.get(name, "string") != "string" for name in names)


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNull()).drop(
        *_VALIDATION_COLUMNS, "header_of"
    )


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, with their file name and rejection reason."""
    rejected_df = parsed_df.filter(F.col("reason").isNotNull()).drop(*TRIP_FILE_COLUMNS)
    return (
        drop_header_lines(rejected_df)
        if "header_of" in rejected_df.columns
        else rejected_df
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop one line flagged by ``header_of`` per part file, keeping any repeated headers."""
    is_header = F.col("header_of").isNotNull()
    row_number = F.row_number().over(
        Window.partitionBy("header_of").orderBy("header_of")
    )
    repeated_headers = (
        lines.filter(is_header)
        .withColumn("copy", row_number)
        .filter("copy > 1")
        .drop("copy")
    )
    return lines.filter(~is_header).unionByName(repeated_headers).drop("header_of")
