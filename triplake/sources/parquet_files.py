"""Read Parquet files with schema drift in their columns and types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from triplake.operators.schemas import conform_to_schema, union_by_name
from triplake.session import map_concurrently

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_NUMERIC_TYPES = _INTEGER_TYPES | {"float", "double"}


def read_union_by_name(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and union Parquet files or directories by column name, ignoring case and order.

    Missing columns are filled with nulls. Type conflicts, which ``mergeSchema`` would reject, are
    resolved by widening integers to ``bigint``, other numerics to ``double``, and any other mix to
    ``string``. Paths with the same schema share one scan.
    """
    if not paths:
        raise ValueError("no files were chosen")
    schemas = map_concurrently(
        spark, lambda path: spark.read.parquet(path).schema, paths
    )
    paths_by_schema: dict[StructType, list[str]] = defaultdict(list)
    for path, schema in zip(paths, schemas):
        paths_by_schema[schema].append(path)

    canonical_names = {}
    types_by_column = defaultdict(set)
    for column in (column for schema in paths_by_schema for column in schema):
        name = canonical_names.setdefault(column.name.lower(), column.name)
        types_by_column[name].add(column.dataType.simpleString())
    merged_schema = {
        name: _resolve_common_type(types) for name, types in types_by_column.items()
    }
    return union_by_name(
        conform_to_schema(
            spark.read.schema(schema).parquet(*group_paths), merged_schema
        )
        for schema, group_paths in paths_by_schema.items()
    )


def _resolve_common_type(types: set[str]) -> str:
    if len(types) == 1:
        return next(iter(types))
    if types <= _INTEGER_TYPES:
        return "bigint"
    return "double" if types <= _NUMERIC_TYPES else "string"
