"""Schema alignment, evolution and enforcement for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Ordered mapping of column names to SQL types.
ColumnTypes = Mapping[str, str]


class SchemaError(ValueError):
    """Raised when columns do not match the declared or stored schema."""


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: ColumnTypes) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, filling missing ones with nulls."""
    existing_cols = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name.lower() in existing_cols else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def enforce_schema(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Select columns in ``schema`` order, raising :class:`SchemaError` if names or types differ."""
    missing = [column for column in schema.items() if column not in df.dtypes]
    undeclared = [column for column in df.dtypes if column not in schema.items()]
    if missing or undeclared:
        raise SchemaError(
            f"declared but missing: {missing}; present but undeclared: {undeclared}"
        )
    return df.select(*schema)


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema, raising :class:`SchemaError` on a type change."""
    types = {field.name.lower(): field.dataType.simpleString() for field in stored}
    for field in incoming:
        incoming_type = field.dataType.simpleString()
        if types.get(field.name.lower(), incoming_type) != incoming_type:
            raise SchemaError(
                f"{field.name} is {types[field.name.lower()]}, not {incoming_type}"
            )
    return StructType(
        [*stored, *(field for field in incoming if field.name.lower() not in types)]
    )
