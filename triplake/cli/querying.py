"""Subcommands for ad hoc SQL over the warehouse and for predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.analytics.stored_revenue import revenue_report
from triplake.cli.command import (
    DATA,
    DAYS,
    TARGET,
    WAREHOUSE,
    Call,
    Command,
    Option,
    make_services_option,
)
from triplake.interval import Interval
from triplake.plans.staging import publish_staging_view
from triplake.plans.star_schema import StarSchema
from triplake.queries.catalog import discover_queries
from triplake.services import ALL_SERVICES, METERED
from triplake.sinks.jdbc import replace_jdbc_table


def sql(ctx: Call) -> None:
    """Run a Spark SQL query with the warehouse tables registered as views."""
    ctx.warehouse.publish_views()
    ctx.warehouse.section(ctx.options.target).publish_views()
    if ctx.options.data:
        for service in ALL_SERVICES:
            ctx.data.raw_trips(service).createOrReplaceTempView(service.table)
            publish_staging_view(ctx.spark, service, ctx.data.path(service.table))
    _write_result(ctx, ctx.spark.sql(ctx.options.statement))


def revenue(ctx: Call) -> None:
    """Rank zones and months by revenue for a date range, using the stored mart and fact table."""
    options = ctx.options
    star = StarSchema.open(ctx.warehouse, options.target)
    interval = Interval.of_days(options.start, options.end)
    report = revenue_report(star, ctx.services, interval, options.zone)
    _write_result(ctx, report.orderBy("breakdown", "revenue_rank"))


def run(ctx: Call) -> None:
    """Run a predefined query, such as a report or an audit, on a directory of raw tables."""
    _write_result(
        ctx, discover_queries()[ctx.options.name](ctx.spark, ctx.options.data)
    )


def _write_result(ctx: Call, result: DataFrame) -> None:
    if ctx.options.output:
        result.write.parquet(ctx.options.output)
    elif ctx.options.jdbc:
        replace_jdbc_table(result, *ctx.options.jdbc)
    else:
        result.show(ctx.options.rows, truncate=False)


_OUTPUT_OPTIONS = (
    Option("--rows", "how many rows to print", type=int, default=20),
    Option("--output", "write all rows to this new Parquet folder instead"),
    Option(
        "--jdbc",
        "replace this database table instead",
        nargs=2,
        metavar=("URL", "TABLE"),
    ),
)
_RAW = Option("--data", "folder of raw trips to offer too, with their staging views")
_ZONE = Option("--zone", "only trips from the pickup zone of this name")
_NAME = Option(
    "name", "one of: %(choices)s", choices=list(discover_queries()), metavar="NAME"
)

COMMANDS = (
    Command(
        sql,
        Option("statement", "the query"),
        *WAREHOUSE,
        TARGET,
        _RAW,
        *_OUTPUT_OPTIONS,
    ),
    Command(
        revenue,
        *WAREHOUSE,
        TARGET,
        *DAYS,
        make_services_option(METERED),
        _ZONE,
        *_OUTPUT_OPTIONS,
    ),
    Command(run, _NAME, DATA, *_OUTPUT_OPTIONS),
)
