"""Load paginated trip listings into a table, using an explicit or inferred schema.

Each load commits its records atomically with a checkpoint of every listing's read position. It can
therefore be resumed, or rerun as more pages arrive, without scanning the existing records.
"""

from __future__ import annotations

import logging
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake import files
from triplake.functions.json_values import JsonValue
from triplake.operators.schemas import ColumnTypes
from triplake.session import materialize, settings
from triplake.sinks.table import Table
from triplake.sources.pages import (
    RECORD_KEY,
    find_listing_ranges,
    parse_page_records,
    filter_pages_in_range,
)

log = logging.getLogger(__name__)

# The source field names of a trip record, with their types.
LISTING_FIELDS: ColumnTypes = {
    "Trip_Pickup_DateTime": "timestamp_ntz",
    "Trip_Dropoff_DateTime": "timestamp_ntz",
    "Passenger_Count": "bigint",
    "Trip_Distance": "double",
    "Payment_Type": "string",
    "Fare_Amt": "double",
    "Tip_Amt": "double",
    "Total_Amt": "double",
}

# Maps a type to the wider type that can also store its values.
_WIDER_TYPES = {"bigint": "double", "timestamp_ntz": "string"}


@dataclass(frozen=True)
class PageLoadResult:
    """The number of records a load appended and the number of pages they came from."""

    pages: int
    records: int


def parse_listing_trips(pages: DataFrame) -> DataFrame:
    """Parse all listings into typed trips. Missing fields and type mismatches become null."""
    with files.temporary_tables(
        pages.sparkSession
    ) as materializer, _allow_duplicate_json_keys(pages):
        return materialize(
            _parse_typed_trips(
                filter_pages_in_range(pages, materializer(find_listing_ranges(pages)))
            )
        )


def load_listings(table: Table, pages: DataFrame) -> PageLoadResult:
    """Append the trips that are not yet loaded, parsed as in :func:`parse_listing_trips`."""
    return _append_new_pages(table, pages, _parse_typed_trips)


def load_listings_inferred(table: Table, pages: DataFrame) -> PageLoadResult:
    """Append the records that are not yet loaded, evolving the table schema as needed.

    A new field gets a snake-case column of its most common type. Values of another type go to a
    suffixed column such as ``tip_amt__string``. A single ``"n/a"`` is therefore preserved without
    widening a numeric column to string, and existing rows never need rewriting. Objects and arrays
    are stored as JSON strings. Types are inferred from all new values, not from a sample, and there
    is no limit on the number of fields. Fields that are always null get no column.
    """
    existing_columns = [
        _InferredColumn(column.name, column.metadata["field"], column.metadata["holds"])
        for column in table.snapshot().schema
        if column.name not in RECORD_KEY
    ]
    with files.temporary_tables(table.spark) as materializer:

        def parse_with_inferred_schema(pending_pages: DataFrame) -> DataFrame:
            records = materializer(_parse_field_maps(pending_pages))
            columns = _evolve_columns(existing_columns, _count_types(records))
            types_by_field = defaultdict(set)
            for column in columns:
                types_by_field[column.field].add(column.holds)
            return records.select(
                *RECORD_KEY, *(col.value(types_by_field[col.field]) for col in columns)
            )

        return _append_new_pages(table, pages, parse_with_inferred_schema)


def to_snake_case(field: str) -> str:
    """Convert a name to snake case, e.g. ``Trip_Pickup_DateTime`` to ``trip_pickup_date_time``."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", field)
    return re.sub(r"[\W_]+", "_", words).strip("_").lower() or "field"


@dataclass(frozen=True)
class _InferredColumn:
    """A column ``name`` that stores the values of ``field`` compatible with the type ``holds``."""

    name: str
    field: str
    holds: str

    def value(self, field_types: Collection[str]) -> Column:
        """Build the column expression, given the types of all columns for the same field."""
        narrower_types = (
            narrow for narrow, wide in _WIDER_TYPES.items() if wide == self.holds
        )
        accepted_types = ", ".join(
            map(
                repr, [self.holds, *(t for t in narrower_types if t not in field_types)]
            )
        )
        entry_sql = f"record[string(X'{self.field.encode().hex()}')]"
        text_sql = f"if({entry_sql}.type IN ({accepted_types}), {entry_sql}.text, NULL)"
        value = F.expr(
            f"CAST({text_sql} AS {'string' if self.holds == 'json' else self.holds})"
        )
        return value.alias(
            self.name, metadata={"field": self.field, "holds": self.holds}
        )


def _allow_duplicate_json_keys(pages: DataFrame) -> AbstractContextManager:
    """Allow duplicate JSON keys, since a single duplicate would make its whole page unparseable."""
    return settings(
        pages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )


def _parse_typed_trips(pages: DataFrame) -> DataFrame:
    record_type = (
        f"struct<{', '.join(f'{field}: variant' for field in LISTING_FIELDS)}>"
    )
    select_exprs = (
        f"{JsonValue.of_variant(f'record.{field}').as_type(data_type)} AS {to_snake_case(field)}"
        for field, data_type in LISTING_FIELDS.items()
    )
    return parse_page_records(pages, record_type).selectExpr(*RECORD_KEY, *select_exprs)


def _parse_field_maps(pages: DataFrame) -> DataFrame:
    """Parse each ``record`` into a map from field name to the value's ``type`` and ``text``."""
    variant_value = JsonValue.of_variant("value")
    struct_value = JsonValue("value.kind", "value.text")
    transforms = (
        f"struct({variant_value.kind} AS kind, {variant_value.text} AS text)",
        f"struct({struct_value.narrowest_type()} AS type, {struct_value.text} AS text)",
    )
    records = parse_page_records(pages, "map<string, variant>")
    for transform in transforms:
        records = records.selectExpr(
            *RECORD_KEY,
            f"transform_values(record, (field, value) -> {transform}) AS record",
        )
    return records


def _append_new_pages(
    table: Table, pages: DataFrame, parse_pages: Callable[[DataFrame], DataFrame]
) -> PageLoadResult:
    """Append the records of each listing's pages, starting from the last checkpoint."""
    snapshot = table.snapshot()
    checkpoint_table = Table(table.spark, f"{table.path}/listings")
    ranges = find_listing_ranges(pages)
    if folders := snapshot.progress.get("listings"):
        previous_ranges = replace(
            checkpoint_table.snapshot(), schema=ranges.schema, folders=tuple(folders)
        ).read()
        combined_ranges = ranges.unionByName(
            previous_ranges.withColumn("start", F.col("end"))
        )
        ranges = (
            combined_ranges.groupBy("export_id")
            .max("start", "end")
            .toDF(*ranges.columns)
        )
    checkpoint = checkpoint_table.write(ranges)
    pending_pages = filter_pages_in_range(
        pages, checkpoint.read().filter("start < end")
    )
    with _allow_duplicate_json_keys(pages):
        new_batch = table.write(parse_pages(pending_pages))
    table.publish((snapshot + new_batch).noting({"listings": checkpoint.folders}))
    result = PageLoadResult(
        *new_batch.read().agg(F.count_if(F.col("record_no") == 1), F.count("*")).first()
    )
    log.info(
        "loaded %d records from %d pages into %s",
        result.records,
        result.pages,
        table.path,
    )
    return result


def _count_types(records: DataFrame) -> dict[str, Counter[str]]:
    """Count each field's non-null values by inferred type."""
    counts_df = (
        records.select(F.explode("record").alias("field", "value"))
        .filter("value.type IS NOT NULL")
        .groupBy("field", "value.type")
        .count()
    )
    type_counts = defaultdict(Counter)
    for field, data_type, count in counts_df.collect():
        type_counts[field][data_type] = count
    return type_counts


def _evolve_columns(
    existing_columns: Sequence[_InferredColumn], type_counts: dict[str, Counter[str]]
) -> list[_InferredColumn]:
    """Return the existing columns plus one for each field and type with no compatible column."""
    columns = list(existing_columns)
    used_names = {*RECORD_KEY, *(column.name for column in existing_columns)}
    for field in sorted(type_counts):
        field_types = {
            column.holds for column in existing_columns if column.field == field
        }
        missing_types = Counter()
        for data_type, count in type_counts[field].items():
            wider_type = _WIDER_TYPES.get(data_type)
            if data_type not in field_types and wider_type not in field_types:
                widen_to_double = (
                    data_type == "bigint" and wider_type in type_counts[field]
                )
                missing_types[wider_type if widen_to_double else data_type] += count
        for data_type in sorted(
            missing_types, key=lambda data_type: (-missing_types[data_type], data_type)
        ):
            name = (
                f"{to_snake_case(field)}__{data_type}"
                if field_types
                else to_snake_case(field)
            )
            while name in used_names:
                name += "_"
            columns.append(_InferredColumn(name, field, data_type))
            field_types.add(data_type)
            used_names.add(name)
    return columns
