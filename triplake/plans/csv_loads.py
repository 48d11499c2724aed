"""Loading monthly CSV files: conversion to Parquet, and appending a range of months."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake import files
from triplake.functions.times import moment, utc_now
from triplake.interval import Interval
from triplake.operators.checks import CheckReport
from triplake.operators.schemas import ColumnTypes, to_ddl, union_by_name
from triplake.plans.daily_report import ReportTables, run_interval
from triplake.services import Service
from triplake.session import map_concurrently, run_concurrently
from triplake.sinks.partitioning import ValuePartitioning
from triplake.sinks.table import Table, Warehouse
from triplake.sources.csv_lines import (
    TRIP_FILE_COLUMNS,
    bad_lines,
    get_expected_columns,
    filter_valid_rows,
)
from triplake.sources.landing import Landing

log = logging.getLogger(__name__)

BY_FILE = ValuePartitioning("file_name", name="file")

RAW_TABLE_COLUMNS: ColumnTypes = {
    "taxi_type": "string",
    "file_name": "string",
    **TRIP_FILE_COLUMNS,
}


def converted_files(warehouse: Warehouse) -> Table:
    """Every parsed line, good or bad, in one Parquet folder per monthly file."""
    return Table(warehouse.spark, warehouse.path("converted_files"), BY_FILE)


def convert_files(landing: Landing, warehouse: Warehouse) -> list[str]:
    """Convert, in one job, the files that have no Parquet output yet, and return their names.

    Output counts only once it is published, so what a stopped run left behind is converted again.
    """
    converted = converted_files(warehouse)
    done = converted.snapshot().partitions
    pending = [name for name in landing.file_names() if name not in done]
    if pending:
        converted.append(landing.open(pending).parse())
    return pending


def group_files_by_service(names: Iterable[str]) -> dict[str, set[str]]:
    """A file belongs to the service that its name starts with."""
    by_service = defaultdict(set)
    for name in sorted(names):
        by_service[name.partition("_")[0]].add(name)
    return by_service


def load_raw_tables(
    landing: Landing, warehouse: Warehouse, always: Sequence[Service] = ()
) -> dict[str, int]:
    """Convert new files, then renew each ``<service>_tripdata`` and ``rejected_lines``.

    Only the rows of files that a table lacks are written. Raw tables are stored by pickup period,
    so later jobs read just the periods they need. Services in ``always`` get a table even without
    any file. Returns each raw table's row count.
    """
    convert_files(landing, warehouse)
    converted = converted_files(warehouse).snapshot()
    by_service = {service.name: set() for service in always}
    by_service |= group_files_by_service(
        converted.partitions.union(landing.file_names())
    )

    def renew(
        table: Table, names: set[str], pick: Callable[[DataFrame], DataFrame]
    ) -> None:
        stored = table.resumable("files")
        loaded = stored.progress.get("files", [])
        if pending := names.difference(loaded):
            written = table.write_grouped(pick(converted.only(pending).read()))
            table.publish(
                (stored + written).noting({"files": sorted(pending.union(loaded))})
            )

    def renew_trips(service: str) -> tuple[str, int]:
        name = f"{service}_tripdata"
        label = F.lit(service).alias("taxi_type")
        table = warehouse.table(name, by_time="pickup_datetime")
        renew(
            table,
            by_service[service],
            lambda lines: filter_valid_rows(lines).select(label, "*"),
        )
        table.create_if_absent(StructType.fromDDL(to_ddl(RAW_TABLE_COLUMNS)))
        row_count = warehouse.read(name).count()
        log.info("%s holds %d rows", name, row_count)
        return name, row_count

    all_files = set().union(*by_service.values())
    counts, _ = run_concurrently(
        warehouse.spark,
        lambda: map_concurrently(warehouse.spark, renew_trips, by_service),
        lambda: renew(warehouse.table("rejected_lines"), all_files, bad_lines),
    )
    return dict(counts)


def ingested_trips_table(warehouse: Warehouse, service: Service) -> Table:
    return warehouse.table(
        f"ingested_{service.name}", "pickup_datetime", keeps_repeats=True
    )


def ingest_months(
    landing: Landing,
    warehouse: Warehouse,
    services: Sequence[Service],
    start: date,
    end: date,
    run_time: datetime | None = None,
) -> None:
    """Append the whole files of the months from ``start`` to ``end`` to the ingestion tables.

    Rows are stamped with the run time (by default now, in UTC), their file and their service.
    Nothing is deduplicated: a month that is ingested twice is stored twice, and staging keeps the
    later copy. Bad lines go to ``ingest_rejects``. A missing file fails the run before any write.
    """
    spark = warehouse.spark
    months = Interval.of_days(start, end).months()
    names = {
        service: [service.file_name(month) for month in months] for service in services
    }
    chosen = landing.open([name for service in names for name in names[service]])
    extracted_at = moment(run_time or utc_now()).alias("extracted_at")

    with files.temporary_folder(spark) as scratch:
        parsed = Table(spark, scratch, BY_FILE).write(chosen.parse())

        def append(service: Service) -> None:
            rows = filter_valid_rows(parsed.only(names[service]).read()).select(
                *get_expected_columns(service),
                extracted_at,
                F.col("file_name").alias("source_file"),
                F.lit(service.name).alias("taxi_type"),
            )
            table = ingested_trips_table(warehouse, service)
            table.add(table.write_grouped(rows))

        rejects = bad_lines(parsed.read()).select("*", extracted_at)
        run_concurrently(
            spark,
            lambda: map_concurrently(spark, append, names),
            lambda: warehouse.table("ingest_rejects").append(rejects),
        )


def build_ingestion_inventory(
    warehouse: Warehouse, services: Sequence[Service]
) -> DataFrame:
    """The rows and the range of pickups that each run stored from each file."""
    return (
        union_by_name(
            ingested_trips_table(warehouse, service).read() for service in services
        )
        .groupBy("taxi_type", "source_file", "extracted_at")
        .agg(
            F.count("*").alias("row_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


def run_report_from_files(
    landing: Landing,
    warehouse: Warehouse,
    payment_names: DataFrame,
    start: date,
    end: date,
    services: Sequence[Service],
    full_refresh: bool = False,
    run_time: datetime | None = None,
) -> CheckReport:
    """Ingest, stage, check and report the days from ``start`` to ``end``, both included.

    ``full_refresh`` starts the staged tables and the report afresh. The ingestion tables are the
    history from which they can be rebuilt, so those only ever grow.
    """
    ingest_months(landing, warehouse, services, start, end, run_time)
    days = Interval.of_days(start, end)
    raw = {
        service: ingested_trips_table(warehouse, service).read(days)
        for service in services
    }
    return run_interval(ReportTables(warehouse), raw, payment_names, days, full_refresh)
