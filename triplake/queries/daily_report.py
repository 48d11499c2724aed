"""Queries that run the interval jobs: staging, the daily report, catch-up and quality checks."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from triplake.interval import Interval
from triplake.plans.catch_up import catch_up
from triplake.plans.daily_report import (
    ReportTables,
    check_report_tables,
    report_interval,
    stage_interval,
    write_report,
    write_staged_trips,
)
from triplake.plans.interval_staging import stage_latest_trips
from triplake.queries.common import (
    FIRST_RUN_CUTOFF,
    REPORT_INTERVAL,
    create_temp_warehouse,
    get_raw_dataset,
)
from triplake.services import ALL_SERVICES, FHV, GREEN, YELLOW, Service
from triplake.session import map_concurrently
from triplake.sources.dataset import Dataset

INITIAL_STAGING_INTERVAL = Interval.of_days(date(2021, 1, 1), date(2021, 2, 28))
REPROCESSED_INTERVAL = Interval(datetime(2021, 1, 20, 12), REPORT_INTERVAL.end)

FINISHED_BEFORE_PAUSE = Interval.of_month(date(2021, 1, 1))
INTERRUPTED_DAY = Interval.of_days(date(2021, 2, 1), date(2021, 2, 1))


def interval_stage_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, enrich and stage the latest record of each yellow trip in the report interval."""
    return _build_staged_trips(get_raw_dataset(spark, data_dir), YELLOW)


def interval_stage_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, enrich and stage the latest record of each green trip in the report interval."""
    return _build_staged_trips(get_raw_dataset(spark, data_dir), GREEN)


def interval_stage_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest record of each for-hire trip in the report interval."""
    return _build_staged_trips(get_raw_dataset(spark, data_dir), FHV)


def interval_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged yellow trips after reprocessing an overlapping interval starting at noon."""
    data = get_raw_dataset(spark, data_dir)
    tables = ReportTables(create_temp_warehouse(spark))
    for snapshot, interval in (
        (data.extracted_before(FIRST_RUN_CUTOFF), INITIAL_STAGING_INTERVAL),
        (data, REPROCESSED_INTERVAL),
    ):
        stage_interval(
            tables, snapshot.trips_by_service([YELLOW]), data.payment_names, interval
        )
    return tables.staged(YELLOW).read()


def daily_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the daily report without materializing the staging tables."""
    data = get_raw_dataset(spark, data_dir)
    tables = ReportTables(create_temp_warehouse(spark))
    staged_trips = {
        service: stage_latest_trips(data.trips(service), service, data.payment_names)
        for service in ALL_SERVICES
    }
    report_interval(tables, staged_trips, REPORT_INTERVAL)
    return tables.report.read()


def daily_report_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a run interrupted after staging a day, then catch up and return the report."""
    data = get_raw_dataset(spark, data_dir)
    tables = ReportTables(create_temp_warehouse(spark))
    first_run_trips = data.extracted_before(FIRST_RUN_CUTOFF).trips_by_service(
        ALL_SERVICES
    )
    catch_up(tables, first_run_trips, data.payment_names, FINISHED_BEFORE_PAUSE)
    stage_interval(tables, first_run_trips, data.payment_names, INTERRUPTED_DAY)
    catch_up(
        tables, data.trips_by_service(ALL_SERVICES), data.payment_names, REPORT_INTERVAL
    )
    return tables.report.read()


def interval_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging and report tables, then run the quality checks and return failure counts."""
    data = get_raw_dataset(spark, data_dir)
    tables = ReportTables(create_temp_warehouse(spark))

    def stage_service(service: Service) -> DataFrame:
        return write_staged_trips(
            tables, service, data.trips(service), data.payment_names, REPORT_INTERVAL
        )

    staged_trips = dict(
        zip(ALL_SERVICES, map_concurrently(spark, stage_service, ALL_SERVICES))
    )
    write_report(tables, staged_trips, REPORT_INTERVAL)
    return check_report_tables(tables, data.payment_names).results


def _build_staged_trips(data: Dataset, service: Service) -> DataFrame:
    tables = ReportTables(create_temp_warehouse(data.spark))
    payment_names = data.payment_names if service.metered else None
    stage_interval(
        tables, data.trips_by_service([service]), payment_names, REPORT_INTERVAL
    )
    return tables.staged(service).read()
