"""Backfill missing days of the daily report."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.interval import Interval
from triplake.operators.checks import CheckReport
from triplake.plans.daily_report import ReportTables, require_whole_days, run_interval
from triplake.services import Service


def catch_up(
    tables: ReportTables,
    raw_dfs: Mapping[Service, DataFrame],
    payment_names_df: DataFrame,
    schedule: Interval,
) -> dict[Interval, CheckReport]:
    """Stage and report the pending days in ``schedule`` for each service in ``raw_dfs``.

    Consecutive days are batched, so even a multi-year backfill scans the trips once rather than
    once per day. A service's days are marked complete only after their report is written, so an
    interrupted day is reprocessed in full.
    """
    reports = {}
    for interval, services in find_pending_intervals(tables, schedule, raw_dfs).items():
        pending_dfs = {service: raw_dfs[service] for service in services}
        reports[interval] = run_interval(
            tables, pending_dfs, payment_names_df, interval
        )
        _mark_days_completed(tables, interval, services)
    return reports


def find_pending_intervals(
    tables: ReportTables, schedule: Interval, services: Collection[Service]
) -> dict[Interval, list[Service]]:
    """Map each contiguous range of incomplete days in ``schedule`` to its pending services."""
    require_whole_days(schedule)
    checkpoint_table, completed = tables.finished_days, set()
    if checkpoint_table.exists():
        completed = set(
            checkpoint_table.read()
            .filter(schedule.holds("day"))
            .select("day", "service")
            .collect()
        )

    def get_pending_services(day: date) -> list[Service]:
        return [service for service in services if (day, service.name) not in completed]

    start_date = schedule.start.date()
    dates = (
        start_date + timedelta(offset)
        for offset in range((schedule.end - schedule.start).days)
    )
    date_ranges = (
        (list(days), pending)
        for pending, days in groupby(dates, get_pending_services)
        if pending
    )
    return {
        Interval.of_days(days[0], days[-1]): pending for days, pending in date_ranges
    }


def _mark_days_completed(
    tables: ReportTables, interval: Interval, services: Collection[Service]
) -> None:
    table = tables.finished_days
    completed_df = table.spark.range(
        0, (interval.end - interval.start).days, numPartitions=1
    ).select(
        F.expr(f"date_add(DATE '{interval.start.date()}', int(id)) AS day"),
        F.explode(F.lit([service.name for service in services])).alias("service"),
    )
    table.replace(
        table.read().union(completed_df).coalesce(1) if table.exists() else completed_df
    )
