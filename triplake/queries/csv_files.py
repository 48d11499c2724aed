"""Queries over the monthly CSV files, which the dataset archives as tables of headers and lines."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.analytics.csv_profile import column_profile, file_sizes
from triplake.operators.schemas import conform_to_schema, union_by_name
from triplake.plans import csv_loads, inferred_loads, merge_loads, monthly_cycle
from triplake.plans.daily_report import ReportTables
from triplake.plans.star_schema import StarSchema
from triplake.queries.common import create_temp_warehouse, get_raw_dataset
from triplake.services import ALL_SERVICES, METERED, Service
from triplake.session import map_concurrently
from triplake.sinks.table import Warehouse
from triplake.sources.csv_lines import bad_lines
from triplake.sources.landing import CsvFiles, Landing, restore_files

# Start date, end date and run time of two ingestion runs that overlap in February.
INGEST_RUNS = (
    (date(2020, 11, 15), date(2021, 2, 1), datetime(2021, 3, 1, 6)),
    (date(2021, 2, 10), date(2021, 4, 30), datetime(2021, 5, 1, 6)),
)
REPORTED_FROM = date(2021, 1, 1)
REPORTED_TO = date(2021, 4, 30)
FIRST_CYCLE_LAST_MONTH = "2021-02"


def csv_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the gzip CSV files to Parquet, and return the raw tables rebuilt from them."""
    landing, warehouse = _prepare_landing(spark, data_dir)
    table_names = csv_loads.load_raw_tables(landing, warehouse)
    raw_trips = union_by_name(
        [warehouse.read(name) for name in table_names] or [spark.range(0)]
    )
    return conform_to_schema(raw_trips, csv_loads.RAW_TABLE_COLUMNS)


def csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files with schema inference, and return column statistics for each file."""
    landing, warehouse = _prepare_landing(spark, data_dir)
    services = inferred_loads.load_inferred(landing, warehouse)
    return inferred_loads.build_column_inventory(warehouse, services)


def csv_to_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly cycle on two successive batches of files, and return the revenue mart."""
    data = get_raw_dataset(spark, data_dir)
    archive = _read_csv_archive(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    for lookup in ("taxi_zones", "payment_descriptions"):
        warehouse.table(lookup).replace(data.table(lookup))
    service_name = F.substring_index("file_name", "_", 1)
    metered_headers = archive.headers.filter(
        service_name.isin([service.name for service in METERED])
    )
    in_first_cycle = (
        F.regexp_extract("file_name", r"\d{4}-\d\d", 0) <= FIRST_CYCLE_LAST_MONTH
    )
    for batch_headers in (
        metered_headers.filter(in_first_cycle),
        metered_headers.filter(~in_first_cycle),
    ):
        landing = restore_files(
            CsvFiles(batch_headers, archive.lines), warehouse.path("landing")
        )
        monthly_cycle.run_cycle(landing, warehouse)
    return StarSchema.open(warehouse).mart.read()


def monthly_csv_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow and green files month by month, inserting only rows with a new hash."""
    landing, warehouse = _prepare_landing(spark, data_dir)

    def load_service(service: Service) -> DataFrame:
        merge_loads.load_months(landing, warehouse, service, landing.months(service))
        trips = merge_loads.loaded_trips_table(warehouse, service).read()
        return trips.select(F.lit(service.name).alias("taxi_type"), "*")

    # Green has all of yellow's columns plus two more, so it goes first to set the column order.
    return union_by_name(reversed(map_concurrently(spark, load_service, METERED)))


def month_range_append_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two overlapping ingestions, and summarize the ingested rows by file and run."""
    landing, warehouse = _prepare_landing(spark, data_dir)
    for start, end, run_time in INGEST_RUNS:
        csv_loads.ingest_months(landing, warehouse, ALL_SERVICES, start, end, run_time)
    return csv_loads.build_ingestion_inventory(warehouse, ALL_SERVICES)


def csv_to_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report end to end from four months of CSV files."""
    landing, warehouse = _prepare_landing(spark, data_dir)
    payment_names = get_raw_dataset(spark, data_dir).payment_names
    csv_loads.run_report_from_files(
        landing, warehouse, payment_names, REPORTED_FROM, REPORTED_TO, ALL_SERVICES
    )
    return ReportTables(warehouse).report.read()


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, and flag the columns present in all files of its service."""
    return column_profile(_read_csv_archive(spark, data_dir))


def csv_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and uncompressed size of each monthly file."""
    return file_sizes(_read_csv_archive(spark, data_dir))


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that a typed load would reject, with the reason for each."""
    return bad_lines(_read_csv_archive(spark, data_dir).parse())


def _read_csv_archive(spark: SparkSession, data_dir: str) -> CsvFiles:
    data = get_raw_dataset(spark, data_dir)
    return CsvFiles(
        headers=data.table("trip_csv_files"), lines=data.table("trip_csv_lines")
    )


def _prepare_landing(spark: SparkSession, data_dir: str) -> tuple[Landing, Warehouse]:
    warehouse = create_temp_warehouse(spark)
    return (
        restore_files(_read_csv_archive(spark, data_dir), warehouse.path("landing")),
        warehouse,
    )
