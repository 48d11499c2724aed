"""Load monthly CSV files with schema inference, so new columns are preserved.

Each file is converted to its own Parquet table, with column names from its header and types
inferred from all values. A service's raw table is the union of its files by column name. On a type
conflict, a mix of integers and doubles widens to double, and anything else falls back to string.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake import files
from triplake.functions.text_values import unescape_field
from triplake.operators.schemas import ColumnTypes, quote_identifier, union_by_name
from triplake.plans.csv_loads import BY_FILE, group_files_by_service
from triplake.session import map_concurrently
from triplake.sinks.table import Snapshot, Table, Warehouse
from triplake.sources.csv_lines import split_lines, drop_header_lines
from triplake.sources.csv_types import infer_field_types
from triplake.sources.landing import Landing

log = logging.getLogger(__name__)

_INVENTORY_SCHEMA = (
    "taxi_type string, file_name string, column_name string, column_type string, "
    "row_count bigint, value_count bigint, min_value string, max_value string"
)

# A number format with enough decimal places for any double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def load_inferred(landing: Landing, warehouse: Warehouse) -> dict[str, int]:
    """Convert new files, update each ``inferred_<service>`` table and return the row counts.

    Repeated headers and lines with unclosed quotes or the wrong field count are quarantined in
    ``inferred_set_aside``. All other lines are loaded. An interrupted load can safely be rerun.
    """
    file_names = landing.file_names()
    if pending_files := [
        name for name in file_names if not _converted_table(warehouse, name).exists()
    ]:
        _convert_files(landing, warehouse, pending_files)
    files_by_service = group_files_by_service(file_names)
    row_counts = map_concurrently(
        warehouse.spark,
        lambda service: _load_converted_files(
            warehouse, service, files_by_service[service]
        ),
        files_by_service,
    )
    return dict(zip(files_by_service, row_counts))


def inferred_trips_table(warehouse: Warehouse, service: str) -> Table:
    return warehouse.table(f"inferred_{service}")


def build_column_inventory(
    warehouse: Warehouse, services: Collection[str]
) -> DataFrame:
    """Return each table column's type, non-null count and value range per loaded file."""

    def profile_columns(service: str) -> DataFrame:
        trips_df = inferred_trips_table(warehouse, service).read()
        _, *columns = trips_df.dtypes
        renamed_df = trips_df.toDF("file_name", *(f"c{i}" for i in range(len(columns))))
        column_stats = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(dtype.removesuffix("_ntz")).alias("column_type"),
                F.count("*").alias("row_count"),
                F.count(f"c{i}").alias("value_count"),
                F.expr(_cast_sql(f"min(c{i})", dtype, "string")).alias("min_value"),
                F.expr(_cast_sql(f"max(c{i})", dtype, "string")).alias("max_value"),
            )
            for i, (name, dtype) in enumerate(columns)
        )
        file_stats_df = renamed_df.groupBy("file_name").agg(
            F.array(*column_stats).alias("columns")
        )
        return file_stats_df.select(
            F.lit(service).alias("taxi_type"), "file_name", F.inline("columns")
        )

    empty_df = warehouse.spark.read.schema(_INVENTORY_SCHEMA).parquet()
    return union_by_name([empty_df, *map(profile_columns, services)])


def _converted_table(warehouse: Warehouse, file_name: str) -> Table:
    return warehouse.section("converted_inferred").table(quote(file_name, safe=""))


def _convert_files(
    landing: Landing, warehouse: Warehouse, file_names: Sequence[str]
) -> None:
    """Decompress and tokenize the files once, then write each with its inferred schema."""
    spark = warehouse.spark
    csv_files = landing.open(file_names)
    tokenized_df = split_lines(csv_files.marked_lines, csv_files.headers)
    is_valid = F.col("fields").isNotNull() & F.col("header_of").isNull()
    classified_df = tokenized_df.select(
        "file_name",
        "header_of",
        F.when(is_valid, F.col("fields")).alias("fields"),
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
    )
    with files.temporary_folder(spark) as temp_dir:
        staged_snapshot = Table(spark, temp_dir, BY_FILE).write(classified_df)
        quarantine = Table(spark, warehouse.path("inferred_set_aside"), BY_FILE)
        rejected_df = drop_header_lines(
            staged_snapshot.read().filter("fields IS NULL").drop("fields")
        )
        quarantine.publish(
            quarantine.snapshot().without(file_names) + quarantine.write(rejected_df)
        )

        profile = (
            infer_field_types(staged_snapshot.read())
            .filter("value_count > 0")
            .collect()
        )
        types = {(row.file_name, row.position): row.inferred_type for row in profile}
        headers = csv_files.column_names()

        def write_converted_file(name: str) -> None:
            positions = {
                column: i for i, column in reversed(list(enumerate(headers[name])))
            }
            cast_exprs = (
                f"CAST({unescape_field(f'fields[{i}]')} AS {types.get((name, i), 'string')}) "
                f"AS {quote_identifier(headers[name][i])}"
                for i in sorted(positions.values())
            )
            typed_df = (
                staged_snapshot.only([name])
                .read()
                .filter("fields IS NOT NULL")
                .selectExpr(*cast_exprs)
            )
            column_types = {
                column: types[name, i]
                for column, i in positions.items()
                if (name, i) in types
            }
            table = _converted_table(warehouse, name)
            table.publish(table.write(typed_df).noting({"types": column_types}))

        map_concurrently(spark, write_converted_file, file_names)


def _load_converted_files(
    warehouse: Warehouse, service: str, file_names: Collection[str]
) -> int:
    """Append new files to the table. Loaded files are rewritten only on a schema conflict."""
    table = inferred_trips_table(warehouse, service)
    snapshot = table.snapshot()
    loaded_files = snapshot.progress.get("files", [])
    file_snapshots = {
        name: _converted_table(warehouse, name).snapshot()
        for name in sorted({*file_names, *loaded_files})
    }
    target_types = _merge_column_types(file_snapshots)
    file_column = "file_name"
    while file_column in target_types:
        file_column += "_"
    current_fields = [
        (field.name, field.dataType.simpleString()) for field in snapshot.schema
    ]
    if current_fields and (
        current_fields[0][0] != file_column
        or not set(current_fields[1:]) <= set(target_types.items())
    ):
        snapshot, loaded_files = (
            Snapshot(snapshot.spark, snapshot.root, StructType()),
            [],
        )

    def conform_to_schema(name: str) -> DataFrame:
        source_types = file_snapshots[name].progress["types"]
        cast_exprs = (
            (
                _cast_sql(quote_identifier(column), source_types[column], dtype)
                if column in source_types
                else f"CAST(NULL AS {dtype})"
            )
            for column, dtype in target_types.items()
        )
        df = file_snapshots[name].read().select(F.lit(name), *map(F.expr, cast_exprs))
        return df.toDF(file_column, *target_types)

    if pending_files := [name for name in file_snapshots if name not in loaded_files]:
        new_snapshot = table.write(union_by_name(map(conform_to_schema, pending_files)))
        table.publish((snapshot + new_snapshot).noting({"files": list(file_snapshots)}))
    row_count = table.read().count()
    log.info("%s holds %d rows", table.path, row_count)
    return row_count


def _merge_column_types(file_snapshots: Mapping[str, Snapshot]) -> ColumnTypes:
    types_by_column = defaultdict(set)
    for snapshot in file_snapshots.values():
        for column in snapshot.schema.names:
            types_by_column[column].add(snapshot.progress["types"].get(column))

    def find_common_type(types: set[str]) -> str:
        if len(types) == 1:
            return types.pop()
        return "double" if types == {"bigint", "double"} else "string"

    return {
        column: find_common_type(types - {None})
        for column, types in types_by_column.items()
    }


def _cast_sql(expr: str, source_type: str, target_type: str) -> str:
    """Build a SQL cast. Doubles cast to string have no scientific notation or trailing zeros."""
    if (source_type, target_type) == ("double", "string"):
        return f"format_number({expr} + 0D, '{_PLAIN_DECIMAL_FORMAT}')"
    return f"CAST({expr} AS {target_type})"
