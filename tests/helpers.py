"""Test helpers for building small DataFrames, inspecting results and injecting job failures."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triplake.operators.schemas import to_ddl
from triplake.services import Service
from triplake.sinks.table import Snapshot, Table
from triplake.sources.dataset import standard_name, with_standard_names
from triplake.sources.raw_schemas import RAW_COLUMNS

ts = datetime.fromisoformat


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_trip(service: Service, pickup: str | None, **overrides: object) -> tuple:
    """Build a raw row with a default vendor or base, route and lineage. The rest default to null."""
    row = {
        "pickup_datetime": pickup and ts(pickup),
        "vendorid": 1,
        "dispatching_base_num": "Q1",
        "pulocationid": 1,
        "dolocationid": 2,
        "source_file": "first.csv.gz",
        "extracted_at": ts("2021-03-01"),
    }
    return tuple(
        (row | overrides).get(standard_name(column)) for column in RAW_COLUMNS[service]
    )


def raw_trips(
    spark: SparkSession, service: Service, rows: Sequence[tuple]
) -> DataFrame:
    return create_df(spark, to_ddl(RAW_COLUMNS[service]), rows)


def trips(spark: SparkSession, service: Service, rows: Sequence[tuple]) -> DataFrame:
    return with_standard_names(raw_trips(spark, service, rows))


@contextmanager
def stopped_before_publishing(table_name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to the table, fail the next one, and assert that the block raises."""
    original_publish, snapshots = Table.publish, []

    def publish_or_fail(table: Table, snapshot: Snapshot) -> None:
        if table.path.endswith(f"/{table_name}"):
            if len(snapshots) == after:
                raise RuntimeError("stopped by the test")
            snapshots.append(snapshot)
        original_publish(table, snapshot)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "publish", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [
        row[0]
        for row in df.select(name).coalesce(1).sortWithinPartitions(name).collect()
    ]


def to_multiset(rows: DataFrame | Sequence[tuple]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparisons that count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
