"""Subcommands that build and validate the star schema and the daily report."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from triplake.cli.command import (
    DATA,
    DATA_OR_LOADED,
    DAYS,
    FULL_REFRESH,
    LANDING,
    TARGET,
    WAREHOUSE,
    Call,
    Command,
    Option,
    make_services_option,
)
from triplake.functions.times import utc_now
from triplake.interval import Interval
from triplake.plans import (
    catch_up,
    csv_loads,
    daily_report,
    quarantine,
    revenue_mart,
    star_schema,
)
from triplake.plans.daily_report import ReportTables
from triplake.plans.monthly_cycle import run_cycle
from triplake.plans.star_schema import StarSchema
from triplake.services import METERED


def build_star(ctx: Call) -> bool:
    """Update the trip fact table, rebuild the dimensions and the mart, and run the data tests."""
    return star_schema.build_star_schema(
        ctx.data,
        _open_star_schema(ctx),
        full_refresh=ctx.options.full_refresh,
        lookback=timedelta(ctx.options.lookback_days),
    ).passed


def monthly_cycle(ctx: Call) -> bool:
    """Load new monthly CSV files, then run the build-star steps."""
    return run_cycle(
        ctx.landing, ctx.warehouse, timedelta(ctx.options.lookback_days)
    ).passed


def refresh_mart(ctx: Call) -> None:
    """Recompute the mart from raw trips for the months affected by recent extracts."""
    dataset = ctx.data
    mart = StarSchema.open(ctx.warehouse).mart
    raw_trips = dataset.trips_by_service(METERED)
    if mart.exists():
        new_trips = dataset.extracted_since(ctx.options.since).trips_by_service(METERED)
        revenue_mart.refresh_mart_from_raw(mart, raw_trips, new_trips, dataset.zones)
    else:
        mart.replace(revenue_mart.build_mart_from_raw(raw_trips, dataset.zones))


def check_star(ctx: Call) -> bool:
    """Run the star schema's data tests without building anything."""
    return star_schema.run_data_tests(ctx.data, _open_star_schema(ctx)).passed


def check_freshness(ctx: Call) -> bool:
    """Report each raw source's freshness. Fail if its latest pickup is over 48 hours old."""
    trips = ctx.data.trips_by_service(ctx.services)
    sources = star_schema.check_source_freshness(
        trips, [ctx.options.as_of or utc_now()]
    ).collect()
    for source in sources:
        print(
            f"{source.source_name}: {source.status} (latest pickup {source.max_loaded_at})"
        )
    return all(source.status != "error" for source in sources)


def report(ctx: Call) -> bool:
    """Stage and validate raw trips and build the daily report for a date range."""
    dataset = ctx.data
    tables = ReportTables(ctx.warehouse)
    raw_trips = dataset.trips_by_service(ctx.services)
    full_refresh = ctx.options.full_refresh
    check_results = daily_report.run_interval(
        tables, raw_trips, dataset.payment_names, _days(ctx), full_refresh
    )
    return check_results.passed


def report_from_files(ctx: Call) -> bool:
    """Ingest the monthly CSV files for a date range, then stage, validate and report on it."""
    return csv_loads.run_report_from_files(
        ctx.landing,
        ctx.warehouse,
        ctx.data.payment_names,
        ctx.options.start,
        ctx.options.end,
        ctx.services,
        ctx.options.full_refresh,
    ).passed


def report_unfinished(ctx: Call) -> bool:
    """Stage, validate and report on only the days in a date range that are not yet complete."""
    dataset = ctx.data
    tables = ReportTables(ctx.warehouse)
    raw_trips = dataset.trips_by_service(ctx.services)
    runs = catch_up.catch_up(tables, raw_trips, dataset.payment_names, _days(ctx))
    return all(check_results.passed for check_results in runs.values())


def check_report(ctx: Call) -> bool:
    """Run data quality checks on the staged trips and the daily report without modifying them."""
    tables = ReportTables(ctx.warehouse)
    return daily_report.check_report_tables(tables, ctx.data.payment_names).passed


def split_trips(ctx: Call) -> None:
    """Split raw trips into clean tables and quarantine tables that record the failed rules."""
    dataset = ctx.data
    quarantine.split_trips(
        ctx.warehouse, dataset.trips_by_service(ctx.services), dataset.zones
    )


def _open_star_schema(ctx: Call) -> StarSchema:
    sample_dates = ctx.options.sample
    sample_interval = (
        Interval.of_days(*sample_dates) if sample_dates else star_schema.DEV_SAMPLE
    )
    return StarSchema.open(ctx.warehouse, ctx.options.target, sample_interval)


def _days(ctx: Call) -> Interval:
    return Interval.of_days(ctx.options.start, ctx.options.end)


_SAMPLE = Option(
    "--sample",
    "the days that the dev target holds (default: January 2019)",
    nargs=2,
    type=date.fromisoformat,
    metavar=("FIRST", "LAST"),
)
_LOOKBACK = Option(
    "--lookback-days", "also merge late trips this far back", type=int, default=0
)
_AS_OF = Option("--as-of", "default: now, in UTC", type=datetime.fromisoformat)
_SINCE = Option(
    "--since", "earliest new extraction", type=datetime.fromisoformat, required=True
)
_SERVICES = make_services_option()

COMMANDS = (
    Command(
        build_star, *WAREHOUSE, DATA_OR_LOADED, TARGET, _SAMPLE, FULL_REFRESH, _LOOKBACK
    ),
    Command(monthly_cycle, *WAREHOUSE, LANDING, _LOOKBACK),
    Command(refresh_mart, *WAREHOUSE, DATA, _SINCE),
    Command(check_star, *WAREHOUSE, DATA_OR_LOADED, TARGET, _SAMPLE),
    Command(check_freshness, *WAREHOUSE, DATA_OR_LOADED, _SERVICES, _AS_OF),
    Command(report, *WAREHOUSE, DATA, *DAYS, _SERVICES, FULL_REFRESH),
    Command(
        report_from_files,
        *WAREHOUSE,
        LANDING,
        DATA_OR_LOADED,
        *DAYS,
        _SERVICES,
        FULL_REFRESH,
    ),
    Command(report_unfinished, *WAREHOUSE, DATA, *DAYS, _SERVICES),
    Command(check_report, *WAREHOUSE, DATA_OR_LOADED),
    Command(split_trips, *WAREHOUSE, DATA_OR_LOADED, _SERVICES),
)
