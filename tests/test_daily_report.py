"""Tests for interval runs and catch-up runs of the daily report."""

from __future__ import annotations

from datetime import date

import pytest

from tests.helpers import ts, create_df, stopped_before_publishing, make_trip, trips
from triplake.interval import Interval
from triplake.plans.catch_up import catch_up, find_pending_intervals
from triplake.plans.daily_report import ReportTables, check_report_tables, run_interval
from triplake.services import FHV, YELLOW


def days(first_day: int, last_day: int) -> Interval:
    return Interval.of_days(date(2021, 1, first_day), date(2021, 1, last_day))


def make_fhv_trips(spark, daily_count: int) -> dict:
    pickups = (
        f"2021-01-0{day}T0{hour}:00"
        for day in (1, 2, 3, 4)
        for hour in range(daily_count)
    )
    return {FHV: trips(spark, FHV, [make_trip(FHV, pickup) for pickup in pickups])}


def trips_per_day(tables: ReportTables) -> dict[int, int]:
    daily_counts_df = tables.report.read().groupBy("report_date").sum("trip_count")
    return {report_date.day: count for report_date, count in daily_counts_df.collect()}


@pytest.fixture
def tables(warehouse) -> ReportTables:
    return ReportTables(warehouse)


@pytest.fixture
def names(spark):
    return create_df(
        spark, "payment_type_id bigint, payment_type_name string", [(1, "card")]
    )


def test_interval_lists_overlapping_months():
    months = Interval.of_days(date(2020, 11, 15), date(2021, 1, 1)).months()
    assert months == [date(2020, 11, 1), date(2020, 12, 1), date(2021, 1, 1)]
    assert Interval.of_month(date(2020, 2, 10)).months() == [date(2020, 2, 1)]


def test_run_interval_rejects_partial_days(spark, tables, names):
    with pytest.raises(ValueError, match="whole days"):
        run_interval(
            tables,
            make_fhv_trips(spark, 1),
            names,
            Interval(ts("2021-01-01T12"), days(1, 2).end),
        )
    assert tables.warehouse.table_names() == []


def test_single_service_run_preserves_others_and_reports_failed_checks(
    spark, tables, names
):
    assert run_interval(tables, make_fhv_trips(spark, 1), names, days(1, 2)).passed
    unknown_payment_trips = {
        YELLOW: trips(spark, YELLOW, [make_trip(YELLOW, "2021-01-02", payment_type=9)])
    }
    check_report = run_interval(tables, unknown_payment_trips, names, days(2, 2))
    assert trips_per_day(tables) == {1: 1, 2: 2}
    assert [(row.column_name, row.failures) for row in check_report.failed] == [
        ("payment_type_name", 1)
    ]

    snapshot_before = tables.report.snapshot()
    assert check_report_tables(tables, names).failed == check_report.failed
    assert tables.report.snapshot() == snapshot_before


def test_catch_up_retries_interrupted_day_and_skips_completed_days(
    spark, tables, names
):
    catch_up(tables, make_fhv_trips(spark, 1), names, days(2, 2))
    with stopped_before_publishing("daily_trips_report"):
        catch_up(tables, make_fhv_trips(spark, 1), names, days(2, 3))
    assert find_pending_intervals(tables, days(1, 4), [FHV]) == {
        days(1, 1): [FHV],
        days(3, 4): [FHV],
    }
    catch_up(tables, make_fhv_trips(spark, 2), names, days(1, 4))
    assert catch_up(tables, make_fhv_trips(spark, 3), names, days(1, 4)) == {}
    assert trips_per_day(tables) == {1: 2, 2: 1, 3: 2, 4: 2}


def test_catch_up_tracks_completed_days_per_service(spark, tables, names):
    catch_up(tables, make_fhv_trips(spark, 1), names, days(1, 2))
    yellow_trips = {
        YELLOW: trips(spark, YELLOW, [make_trip(YELLOW, "2021-01-02", payment_type=1)])
    }
    catch_up(tables, make_fhv_trips(spark, 5) | yellow_trips, names, days(1, 2))
    assert trips_per_day(tables) == {1: 1, 2: 2}


def test_catch_up_reprocesses_days_removed_by_full_refresh(spark, tables, names):
    catch_up(tables, make_fhv_trips(spark, 1), names, days(1, 2))
    run_interval(tables, make_fhv_trips(spark, 1), names, days(3, 3), full_refresh=True)
    catch_up(tables, make_fhv_trips(spark, 1), names, days(1, 2))
    assert trips_per_day(tables) == {1: 1, 2: 1, 3: 1}
