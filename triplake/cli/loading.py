"""Subcommands that load raw data into the warehouse."""

from __future__ import annotations

from triplake.cli.command import (
    DATA,
    DAYS,
    LANDING,
    WAREHOUSE,
    Call,
    Command,
    Option,
    make_services_option,
)
from triplake.interval import Interval
from triplake.plans import (
    corrections,
    csv_loads,
    layouts,
    lookup_loads,
    merge_loads,
    paged_loads,
)
from triplake.plans.inferred_loads import load_inferred
from triplake.services import METERED


def load_csv(ctx: Call) -> None:
    """Convert new monthly CSV files to Parquet, and add them to each service's raw table."""
    load_fn = load_inferred if ctx.options.infer else csv_loads.load_raw_tables
    load_fn(ctx.landing, ctx.warehouse)


def load_parquet(ctx: Call) -> None:
    """Overwrite a table with the contents of Parquet files, unioned by column name."""
    layouts.replace_from_parquet(
        ctx.warehouse.table(ctx.options.table), *ctx.options.paths
    )


def load_lookups(ctx: Call) -> None:
    """Validate the zone and payment CSV files and overwrite their lookup tables."""
    lookup_loads.load_lookups(
        ctx.options.folder, ctx.warehouse, ctx.options.null_values
    )


def load_pages(ctx: Call) -> None:
    """Incrementally append records from paginated API responses."""
    load_fn = (
        paged_loads.load_listings_inferred
        if ctx.options.infer
        else paged_loads.load_listings
    )
    load_fn(ctx.warehouse.table(ctx.options.table), ctx.data.table("trip_api_pages"))


def merge_months(ctx: Call) -> bool:
    """Insert new rows from the given months' CSV files, rejecting files with malformed lines."""
    months = Interval.of_days(ctx.options.start, ctx.options.end).months()
    load_results = [
        result
        for service in ctx.services
        for result in merge_loads.load_months(
            ctx.landing, ctx.warehouse, service, months
        )
    ]
    return not any(result.bad_lines for result in load_results)


def backfill(ctx: Call) -> None:
    """Insert new rows from every raw batch that is not yet logged as complete."""
    merge_loads.backfill(ctx.warehouse, ctx.data.trips_by_service(ctx.services))


def ingest(ctx: Call) -> None:
    """Append the given months' CSV files to the ingestion tables with this run's timestamp."""
    start, end = ctx.options.start, ctx.options.end
    csv_loads.ingest_months(ctx.landing, ctx.warehouse, ctx.services, start, end)


def apply_corrections(ctx: Call) -> None:
    """Merge a batch of late and corrected raw trips into the stored trips by composite key."""
    keep_duplicates = ctx.options.keep_repeats
    merge_fn = (
        corrections.replace_trips if keep_duplicates else corrections.upsert_trips
    )
    for service in ctx.services:
        table = corrections.corrected_trips_table(
            ctx.warehouse, service, keep_duplicates
        )
        merge_fn(table, ctx.data.raw_trips(service))


def partition_trips(ctx: Call) -> None:
    """Write raw trips partitioned by dropoff date and clustered by vendor."""
    for service in ctx.services:
        layouts.TripsByDropoffDate(ctx.warehouse, service).replace(
            ctx.data.raw_trips(service)
        )


_TABLE = Option("--table", "name of the table to load", required=True)
_INFER = Option(
    "--infer", "keep every field found, in inferred types", action="store_true"
)

COMMANDS = (
    Command(load_csv, *WAREHOUSE, LANDING, _INFER),
    Command(
        load_parquet, *WAREHOUSE, _TABLE, Option("paths", "files or folders", nargs="+")
    ),
    Command(
        load_lookups,
        *WAREHOUSE,
        Option("--folder", "folder of the three lookup files", required=True),
        Option("--null-values", "texts that count as missing", nargs="+", default=()),
    ),
    Command(load_pages, *WAREHOUSE, DATA, _TABLE, _INFER),
    Command(merge_months, *WAREHOUSE, LANDING, *DAYS, make_services_option(METERED)),
    Command(backfill, *WAREHOUSE, DATA, make_services_option(METERED)),
    Command(ingest, *WAREHOUSE, LANDING, *DAYS, make_services_option()),
    Command(
        apply_corrections,
        *WAREHOUSE,
        DATA,
        make_services_option(METERED),
        Option(
            "--keep-repeats",
            "store all of a key's rows, not the latest",
            action="store_true",
        ),
    ),
    Command(partition_trips, *WAREHOUSE, DATA, make_services_option(METERED)),
)
