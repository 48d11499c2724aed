"""Helpers for running built-in queries on the shared datasets and comparing results with DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Query = Callable[[SparkSession, str], DataFrame]

# Spark config overrides keyed by dataset fixture name. The edge-case dataset runs with
# settings that must not affect any query result.
DATASETS = {
    "small_dir": {},
    "awkward_dir": {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty_dir": {},
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def parametrize_datasets(
    *queries: Query, datasets=tuple(DATASETS)
) -> pytest.MarkDecorator:
    """Parametrize a test over each query and dataset. The ``result`` fixture holds the output."""
    params = [(query, dataset) for query in queries for dataset in datasets]
    test_ids = [f"{query.__name__}-{dataset}" for query, dataset in params]
    return pytest.mark.parametrize("result", params, ids=test_ids, indirect=True)


@dataclass(frozen=True)
class Result:
    """The schema and collected rows from running ``query`` on the tables in ``folder``."""

    query: Query
    folder: str
    schema: StructType
    rows: list[tuple]

    @classmethod
    def of(cls, query: Query, spark: SparkSession, folder: str) -> Result:
        result_df = query(spark, folder)
        columns = (column.to_pylist() for column in result_df.toArrow().columns)
        return cls(query, folder, result_df.schema, list(zip(*columns)))

    @property
    def columns(self) -> str:
        return ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in self.schema
        )

    def by_key(self, num_key_cols: int) -> dict[tuple, tuple]:
        """Index the rows by their first ``num_key_cols`` columns, which must form a unique key."""
        rows_by_key = {row[:num_key_cols]: row[num_key_cols:] for row in self.rows}
        assert len(rows_by_key) == len(self.rows)
        return rows_by_key

    def sql(self, statement: str) -> duckdb.DuckDBPyRelation:
        """Run ``statement`` in DuckDB against the same input tables."""
        connection = duckdb.connect()
        for table_path in Path(self.folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement)

    def assert_matches(self, statement: str) -> None:
        """Assert that the schema and rows match the DuckDB result for ``statement``.

        Column names, order and types must be identical. Doubles may differ by rounding error.
        """
        expected = self.sql(statement)
        types = [
            _SPARK_TYPE_NAMES.get(name, name)
            for name in map(str.lower, map(str, expected.types))
        ]
        assert self.columns == ", ".join(map(" ".join, zip(expected.columns, types)))

        def sort_key(row: tuple) -> tuple:
            exact_values = [
                repr(value) for value, dtype in zip(row, types) if dtype != "double"
            ]
            doubles = (value for value, dtype in zip(row, types) if dtype == "double")
            return exact_values, [
                (value is None, round(value or 0, 5)) for value in doubles
            ]

        expected_rows = expected.fetchall()
        assert len(self.rows) == len(expected_rows)
        if Counter(self.rows) != Counter(expected_rows):
            for row, expected_row in zip(
                sorted(self.rows, key=sort_key), sorted(expected_rows, key=sort_key)
            ):
                assert all(
                    map(_close, row, expected_row)
                ), f"{row} is not {expected_row}"


def _close(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
