"""Test the predefined queries on small datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.awkward import write_dataset
from tests.helpers import ts, to_multiset, make_trip
from triplake.queries import audits, questions, reports
from triplake.services import FHV, GREEN, YELLOW

QUAY = "Tallow Quay North"
FETCHED = ts("2021-03-01")

INPUT_ROWS = {
    "taxi_zones": [
        (1, "Harbour", QUAY, ""),
        (2, "Hills", "Ridge", ""),
        (3, "Harbour", QUAY, ""),
    ],
    GREEN.table: [
        make_trip(
            GREEN, "2025-11-18T01", trip_distance=1.0, tip_amount=5.0, dolocationid=9
        ),
        make_trip(
            GREEN, "2025-11-18T02", trip_distance=99.0, tip_amount=5.0, pulocationid=3
        ),
        make_trip(
            GREEN, "2025-11-18T03", trip_distance=100.0, tip_amount=6.0, pulocationid=2
        ),
        make_trip(
            GREEN, "2025-12-01", trip_distance=-1.0, tip_amount=7.0, vendorid=None
        ),
        make_trip(GREEN, None, trip_distance=99.0),
        *[make_trip(GREEN, "2019-10-31T23:59:59", total_amount=4.0)] * 2,
        make_trip(GREEN, "2019-10-01", vendorid=None),
        make_trip(GREEN, "2020-09-01", total_amount=2.0),
        make_trip(GREEN, "2020-10-01", total_amount=6.0, pulocationid=3),
        make_trip(GREEN, "2020-12-31", pulocationid=2),
    ],
    YELLOW.table: [
        *[make_trip(YELLOW, None, fare_amount=0.0, source_file="a_b_2021-01.csv.gz")]
        * 2,
        make_trip(
            YELLOW,
            None,
            fare_amount=-1.0,
            pulocationid=3,
            source_file="a_b_2021-02.csv.gz",
        ),
        make_trip(YELLOW, None, pulocationid=2),
        make_trip(YELLOW, None, pulocationid=9, payment_type=1),
    ],
    FHV.table: [
        make_trip(FHV, "2020-01-01"),
        make_trip(FHV, "2020-01-01", dispatching_base_num=" q1 ", sr_flag="1"),
        make_trip(FHV, "2020-01-02", pulocationid=None),
        make_trip(FHV, "2019-01-01", dispatching_base_num=""),
    ],
}

EXPECTED_RESULTS = {
    questions.short_trip_count: [(2,)],
    questions.longest_trip_per_day: [
        (date(2025, 11, 18), ts("2025-11-18T02"), 99.0, True),
        (date(2025, 12, 1), ts("2025-12-01"), -1.0, False),
        (None, None, 99.0, False),
    ],
    questions.top_zone_by_distance_on_day: [(date(2025, 11, 18), "Ridge", 100)],
    questions.top_tip_dropoff_zone: [(ts("2025-11-18T01"), None, 5.0)],
    questions.rows_by_file_period: [
        ("yellow", "2021-01", "2021", 2, 3),
        ("yellow", "2021-02", "2021", 1, 3),
        ("yellow", "", "", 2, 2),
        ("green", "", "", 11, 11),
    ],
    questions.zero_fare_count: [(5, 2)],
    questions.pickup_zone_frequency: [("Ridge", 1, 1), (QUAY, 3, 2)],
    questions.annual_green_revenue_by_zone: [(QUAY, 8, 1), ("Ridge", None, 2)],
    questions.green_trips_in_month: [(ts("2019-10-01"), 1)],
    reports.zone_revenue_growth: [
        (QUAY, "Green", ts("2019-10-01"), 4, None, None, 4),
        (QUAY, "Green", ts("2020-09-01"), 2, None, None, 2),
        (QUAY, "Green", ts("2020-10-01"), 6, 2.0, 0.5, 8),
        (QUAY, "Green", ts("2025-11-01"), 0, None, None, 0),
        ("Ridge", "Green", ts("2020-12-01"), 0, None, None, 0),
        ("Ridge", "Green", ts("2025-11-01"), 0, None, None, 0),
    ],
    reports.zone_service_share: [
        (2019, 1, "Harbour", QUAY, 0, 1, 1, 0.5, "green"),
        (2020, 1, "Harbour", QUAY, 0, 1, 2, 2 / 3, "fhv"),
        (2025, 1, "Harbour", QUAY, 0, 1, 0, 0.0, "green"),
        *((year, 2, "Hills", "Ridge", 0, 1, 0, 0.0, "green") for year in (2020, 2025)),
        *((year, 3, "Harbour", QUAY, 0, 1, 0, 0.0, "green") for year in (2020, 2025)),
    ],
    reports.fhv_base_activity: [("Q1", date(2020, 1, 1), 2, 1, 1, 1)],
    audits.orphan_reference_report: [
        (GREEN.table, "dolocationid", 9, 1, FETCHED, FETCHED),
        (YELLOW.table, "pulocationid", 9, 1, FETCHED, FETCHED),
        (YELLOW.table, "payment_type", 1, 1, FETCHED, FETCHED),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_handles_ties_nulls_duplicates_and_boundaries(spark, tmp_path, query):
    assert to_multiset(
        query(spark, write_dataset(tmp_path, INPUT_ROWS))
    ) == to_multiset(EXPECTED_RESULTS[query])


def test_refund_audit_sums_only_refunds_of_charges_in_fact_table(spark, tmp_path):
    def make_records(
        day: int, *totals: float, hour: int = 2, **overrides: object
    ) -> list[tuple]:
        fields = {"dropoff_datetime": ts(f"2021-01-0{day}T0{hour}"), **overrides}
        return [
            make_trip(YELLOW, f"2021-01-0{day}", total_amount=total, **fields)
            for total in totals
        ]

    rows = [
        *make_records(1, 10.0, -10.0, -10.0),
        *make_records(2, 20.0, -20.0, vendorid=None),
        *make_records(3, 40.0, -40.0),
        *make_records(3, 5.0, hour=1),
        *make_records(4, -80.0),
    ]
    refunds = audits.monthly_refund_audit(
        spark, write_dataset(tmp_path, {YELLOW.table: rows})
    )
    assert refunds.collect() == [("yellow", date(2021, 1, 1), 4, 1, Decimal(10))]
