"""Build the daily trips and revenue report and refresh it by interval."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.times import truncate_to_day
from triplake.interval import Interval
from triplake.operators import checks
from triplake.operators.checks import Check, CheckReport, run_checks
from triplake.operators.schemas import union_by_name
from triplake.plans.interval_staging import stage_latest_trips, staging_checks
from triplake.plans.lookup_loads import PAYMENT_NAMES
from triplake.services import ALL_SERVICES, Service
from triplake.session import map_concurrently
from triplake.sinks.check_results import record_checks
from triplake.sinks.merges import replace_interval
from triplake.sinks.table import Table, Warehouse

_REPORT_TABLE = "daily_trips_report"
_GROUP_COLUMNS = ("report_date", "taxi_type", "payment_type_name")

# Maps each staged measure to the report column holding its sum.
_TOTAL_COLUMNS = {
    "total_amount": "total_amount",
    "fare_amount": "total_fare_amount",
    "tip_amount": "total_tip_amount",
    "trip_distance": "total_trip_distance",
}


@dataclass(frozen=True)
class ReportTables:
    """Accessors for the staging and report tables."""

    warehouse: Warehouse

    def staged(self, service: Service) -> Table:
        return self.warehouse.table(
            _staged_table_name(service), by_time="pickup_datetime"
        )

    def existing_staged(self) -> dict[Service, Table]:
        tables = {service: self.staged(service) for service in ALL_SERVICES}
        return {service: table for service, table in tables.items() if table.exists()}

    @property
    def report(self) -> Table:
        return self.warehouse.table(_REPORT_TABLE, by_time="report_date", grain="year")

    @property
    def finished_days(self) -> Table:
        return self.warehouse.table("reported_days")

    @property
    def check_results(self) -> Table:
        return self.warehouse.table("report_check_results")


def build_daily_report(staged_dfs: Mapping[Service, DataFrame]) -> DataFrame:
    """Aggregate trip count, revenue and distance by pickup day, service and payment type.

    For-hire records have no amounts or distance, so they get zeros and payment type 'unknown'.
    """

    def select_report_columns(service: Service) -> DataFrame:
        trips_df = staged_dfs[service].withColumn(
            "report_date", truncate_to_day("pickup_datetime")
        )
        if not service.metered:
            zero_measures = dict.fromkeys(_TOTAL_COLUMNS, F.lit(0.0))
            trips_df = trips_df.withColumns(
                {"payment_type_name": F.lit("unknown"), **zero_measures}
            )
        return trips_df.select(*_GROUP_COLUMNS, *_TOTAL_COLUMNS)

    return (
        union_by_name(map(select_report_columns, staged_dfs))
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.count("*").alias("trip_count"),
            *(
                F.sum(measure).alias(total_column)
                for measure, total_column in _TOTAL_COLUMNS.items()
            ),
            F.avg("trip_distance").alias("avg_trip_distance"),
        )
    )


def write_staged_trips(
    tables: ReportTables,
    service: Service,
    raw_df: DataFrame,
    payment_names_df: DataFrame | None,
    interval: Interval,
    full_refresh: bool = False,
) -> DataFrame:
    """Overwrite a pickup interval in the service's staging table and return the written rows."""
    table = tables.staged(service)
    interval_df = raw_df.filter(interval.holds("pickup_datetime"))
    staged_df = stage_latest_trips(
        interval_df, service, payment_names_df, table.period()
    )
    return replace_interval(
        table, staged_df, interval, full_refresh, grouped=True
    ).read()


def write_report(
    tables: ReportTables,
    staged_dfs: Mapping[Service, DataFrame],
    interval: Interval,
    full_refresh: bool = False,
) -> DataFrame:
    """Overwrite whole report days with totals from ``staged_dfs`` and return the written rows."""
    require_whole_days(interval)
    if full_refresh:
        _clear_completed_days(tables)
    in_interval = interval.holds("pickup_datetime")
    interval_dfs = {
        service: df.filter(in_interval) for service, df in staged_dfs.items()
    }
    return replace_interval(
        tables.report, build_daily_report(interval_dfs), interval, full_refresh
    ).read()


def stage_interval(
    tables: ReportTables,
    raw_dfs: Mapping[Service, DataFrame],
    payment_names_df: DataFrame | None,
    interval: Interval,
    full_refresh: bool = False,
) -> CheckReport:
    """Run :func:`write_staged_trips` for each service and validate the new rows.

    The trip ID includes the pickup time, so new IDs cannot collide with those outside the interval.
    """

    def stage_service(service: Service) -> CheckReport:
        staged_df = write_staged_trips(
            tables, service, raw_dfs[service], payment_names_df, interval, full_refresh
        )
        return CheckReport.of(
            run_checks(_staged_table_name(service), staged_df, staging_checks(service))
        )

    return CheckReport.combined(
        map_concurrently(tables.warehouse.spark, stage_service, raw_dfs)
    )


def report_interval(
    tables: ReportTables,
    staged_dfs: Mapping[Service, DataFrame],
    interval: Interval,
    full_refresh: bool = False,
) -> CheckReport:
    """Run :func:`write_report` and validate the new rows."""
    report_df = write_report(tables, staged_dfs, interval, full_refresh)
    return CheckReport.of(run_checks(_REPORT_TABLE, report_df, _report_checks()))


def run_interval(
    tables: ReportTables,
    raw_dfs: Mapping[Service, DataFrame],
    payment_names_df: DataFrame,
    interval: Interval,
    full_refresh: bool = False,
) -> CheckReport:
    """Stage and report an interval of whole days. Reruns are idempotent.

    The report reads every staging table, so a run for one service preserves the others' rows.
    ``full_refresh`` deletes all other days, which a later catch-up then treats as pending.
    """
    require_whole_days(interval)
    if full_refresh:
        _clear_completed_days(tables)
    staging_report = stage_interval(
        tables, raw_dfs, payment_names_df, interval, full_refresh
    )
    staged_dfs = {
        service: table.read(interval)
        for service, table in tables.existing_staged().items()
    }
    return CheckReport.combined(
        [staging_report, report_interval(tables, staged_dfs, interval, full_refresh)]
    )


def check_report_tables(
    tables: ReportTables, payment_names_df: DataFrame
) -> CheckReport:
    """Run all data quality checks on the full tables without modifying them."""
    results = [
        run_checks(PAYMENT_NAMES.name, payment_names_df, PAYMENT_NAMES.checks()),
        *(
            run_checks(
                _staged_table_name(service), table.read(), staging_checks(service)
            )
            for service, table in tables.existing_staged().items()
        ),
        run_checks(_REPORT_TABLE, tables.report.read(), _report_checks()),
    ]
    return record_checks(tables.check_results, results)


def require_whole_days(interval: Interval) -> None:
    """Reject partial days, which would overwrite a day's rows with incomplete totals."""
    if not interval.is_whole_days:
        raise ValueError(
            f"the report needs whole days, not {interval.start} to {interval.end}"
        )


def _clear_completed_days(tables: ReportTables) -> None:
    """Reset the checkpoint of completed days.

    Call this before deleting any rows, so an interrupted run never leaves deleted days marked
    complete.
    """
    checkpoint_table = tables.finished_days
    if (snapshot := checkpoint_table.snapshot()).folders:
        checkpoint_table.publish(snapshot.only(()))


def _staged_table_name(service: Service) -> str:
    return f"interval_stage_{service.name}"


def _report_checks() -> Sequence[Check]:
    measures = ("trip_count", *_TOTAL_COLUMNS.values(), "avg_trip_distance")
    return [*map(checks.not_null, _GROUP_COLUMNS), *map(checks.non_negative, measures)]
