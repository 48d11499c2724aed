"""Test reports and audits on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from hashlib import md5

import pytest

from tests.awkward import write_dataset
from tests.helpers import ts, to_multiset, make_trip
from triplake.queries import audits, csv_files, loads, reports, rides, star_schema
from triplake.services import GREEN, YELLOW

JANUARY = date(2021, 1, 1)
LINEAGE = ("yellow", "first.csv.gz", ts("2021-03-01"))


def make_yellow_trip(
    pickup: str | None, dropoff: str | None = None, **overrides: object
) -> tuple:
    return make_trip(
        YELLOW, pickup, dropoff_datetime=dropoff and ts(dropoff), **overrides
    )


def make_payment_fields(
    fare: float, tip: float | None, total: float
) -> dict[str, float | None]:
    return {
        "fare_amount": fare,
        "tip_amount": tip,
        "total_amount": total,
        "trip_distance": 1.0,
    }


def md5_hex(text: str) -> str:
    return md5(text.encode()).hexdigest()


def from_epoch_seconds(seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


# Monday trips: one of exactly a minute (duplicated and refunded below), and one a second too short.
ONE_MINUTE_TRIP = ("2021-01-04T08:00", "2021-01-04T08:01")
TOO_SHORT_TRIP = ("2021-01-04T08:30", "2021-01-04T08:30:59")
NEGATIVE_DURATION_TRIP = ("2021-01-10T23:00", "2021-01-10T22:58")

INPUT_ROWS = {
    "taxi_zones": [(1, "Harbour", "Quay", ""), (2, "Hills", "Ridge", "")],
    "payment_descriptions": [(0, "Not stated"), (1, "Card")],
    YELLOW.table: [
        *[
            make_yellow_trip(
                *ONE_MINUTE_TRIP,
                **make_payment_fields(10.0, 2.0, 12.0),
                payment_type=1,
                store_and_fwd_flag="Y",
            )
        ]
        * 2,
        make_yellow_trip(*ONE_MINUTE_TRIP, **make_payment_fields(-10.0, 0.0, -12.0)),
        make_yellow_trip(
            *TOO_SHORT_TRIP,
            **make_payment_fields(0.0, None, 3.0),
            vendorid=2,
            dolocationid=1,
        ),
        make_yellow_trip(
            *NEGATIVE_DURATION_TRIP,
            vendorid=7,
            pulocationid=9,
            payment_type=9,
            passenger_count=0.0,
        ),
        make_yellow_trip(
            None,
            **make_payment_fields(5.0, 1.0, 5.0),
            payment_type=1,
            store_and_fwd_flag="y",
        ),
        make_yellow_trip("2021-01-05", vendorid=None, total_amount=99.0),
    ],
}

EXPECTED_FAILURES = {
    "vendor_not_null": 1,
    "flag_accepted": 1,
    "passengers_positive": 1,
    "distance_positive": 0,
    "fare_non_negative": 1,
    "tip_non_negative": 0,
    "total_non_negative": 1,
    "time_order": 1,
}

EXPECTED_RESULTS = {
    reports.borough_flow_matrix: [
        (2021, "Yellow", "Harbour", "Hills", 1, 12, 1.0, 0.5),
        (2021, "Yellow", "Harbour", "Harbour", 1, 3, 0.0, 0.5),
        (2021, "Yellow", None, "Hills", 1, None, -2.0, 1.0),
        (None, "Yellow", "Harbour", "Hills", 1, 5, None, 1.0),
    ],
    reports.top_routes_by_month: [
        (JANUARY, "Yellow", 1, 1, 1, "Quay", "Quay", 1, 3),
        (JANUARY, "Yellow", 2, 1, 2, "Quay", "Ridge", 1, 12),
        (JANUARY, "Yellow", 3, 9, 2, None, "Ridge", 1, None),
    ],
    reports.monthly_payment_mix: [
        (JANUARY, "Yellow", "Card", 1, 1 / 3, 2, 10, 0.2),
        (JANUARY, "Yellow", "Not stated", 1, 1 / 3, None, 0, None),
        (JANUARY, "Yellow", "Unknown", 1, 1 / 3, None, None, None),
        (None, "Yellow", "Card", 1, 1.0, 1, 5, 0.2),
    ],
    reports.hourly_demand_profile: [
        ("Harbour", 1, 8, 2, 1, 60.0),
        (None, 7, 23, 1, 0, None),
    ],
    reports.vendor_scorecard: [
        (1, "Yellow", 2021, "Creative Mobile Technologies", 1, 1 / 3, 12, 1, 0, 0),
        (2, "Yellow", 2021, "VeriFone Inc.", 1, 1 / 3, 3, 0, 1, 0),
        (7, "Yellow", 2021, None, 1, 1 / 3, None, 0, 0, 1),
        (1, "Yellow", None, "Creative Mobile Technologies", 1, 1.0, 5, 0, 0, 0),
    ],
    audits.trip_quarantine_split: [
        (*LINEAGE, *map(ts, ONE_MINUTE_TRIP), 1, 2, "negative_amount"),
        (
            *LINEAGE,
            *map(ts, NEGATIVE_DURATION_TRIP),
            9,
            2,
            "unknown_location,time_order",
        ),
        (*LINEAGE, None, None, 1, 2, "no_pickup_time"),
        (*LINEAGE, ts("2021-01-05"), None, 1, 2, "no_operator"),
    ],
    audits.raw_value_checks: [
        ("yellow", "first.csv.gz", check, 7, count, count == 0)
        for check, count in EXPECTED_FAILURES.items()
    ],
    audits.duplicate_key_profile: [
        *(("yellow", key, 7, 6, 1, 1, 2) for key in ("row", "merge")),
        *(("yellow", key, 7, 5, 2, 1, 3) for key in ("interval", "fact")),
        *(
            ("green", key, 0, 0, 0, 0, 0)
            for key in ("row", "merge", "interval", "fact")
        ),
    ],
    audits.trip_count_reconciliation: [
        ("yellow", JANUARY, 6, 1, 2, 3, 3, 0),
        ("yellow", None, 1, 0, 0, 1, 0, -1),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_handles_duplicates_refunds_nulls_and_boundaries(spark, tmp_path, query):
    assert to_multiset(
        query(spark, write_dataset(tmp_path, INPUT_ROWS))
    ) == to_multiset(EXPECTED_RESULTS[query])


def test_safe_cast_audit_reports_outcome_per_raw_value(spark, tmp_path):
    rows = [
        *[make_trip(GREEN, None, ratecodeid=" 1 ", payment_type="1.0", trip_type="")]
        * 2,
        make_trip(GREEN, None, ratecodeid="2.5", payment_type="2147483648"),
    ]
    assert to_multiset(
        audits.safe_cast_audit(spark, write_dataset(tmp_path, {GREEN.table: rows}))
    ) == to_multiset(
        [
            ("ratecodeid", " 1 ", 1, "exact", 2),
            ("ratecodeid", "2.5", 2, "rounded", 1),
            ("payment_type", "1.0", 1, "exact", 2),
            ("payment_type", "2147483648", None, "failed", 1),
            ("trip_type", "", None, "failed", 2),
        ]
    )


def test_hash_collisions_flag_ambiguous_concatenation_but_not_duplicates(
    spark, tmp_path
):
    routes = [(1, 23), (1, 23), (12, 3), (4, 5), (4, 5)]
    rows = [
        make_yellow_trip("2021-01-01", pulocationid=pickup, dolocationid=dropoff)
        for pickup, dropoff in routes
    ]
    collisions = audits.row_hash_collisions(
        spark, write_dataset(tmp_path, {YELLOW.table: rows})
    )
    assert collisions.collect() == [
        ("yellow", md5_hex("12021-01-01 00:00:00123"), 2, 3)
    ]


@pytest.fixture
def late_deliveries(tmp_path) -> str:
    """Write two batches: one trip, then its correction, a new trip and trips 7 and 89 days late."""
    second_batch = {
        "2021-02-28": 12.0,
        "2021-03-20": 1.0,
        "2021-02-21": 3.0,
        "2020-12-01": None,
    }
    extracted_at = ts("2021-04-01")
    rows = [
        make_yellow_trip(day, total_amount=total, extracted_at=extracted_at)
        for day, total in second_batch.items()
    ]
    return write_dataset(
        tmp_path,
        {YELLOW.table: [make_yellow_trip("2021-02-28", total_amount=10.0), *rows]},
    )


def test_trip_exactly_at_lookback_boundary_is_missed(spark, late_deliveries):
    missed_by_lookback = {0: 2, 7: 2, 30: 1, 60: 1, 90: 0, 365: 0}
    expected = [(days, 4, count) for days, count in missed_by_lookback.items()]
    assert to_multiset(
        audits.lookback_coverage_audit(spark, late_deliveries)
    ) == to_multiset(expected)


def test_incremental_drift_audit_reports_late_and_corrected_trips(
    spark, late_deliveries
):
    def make_drift_row(day: str, status: str, *totals: int | None) -> tuple:
        return md5_hex(f"1-{day} 00:00:00-1-Yellow"), status, "Yellow", ts(day), *totals

    assert to_multiset(
        star_schema.incremental_drift_audit(spark, late_deliveries)
    ) == to_multiset(
        [
            make_drift_row("2021-02-28", "stale", 10, 12),
            make_drift_row("2021-02-21", "missing", None, 3),
            make_drift_row("2020-12-01", "missing", None, None),
        ]
    )


@pytest.fixture
def unordered_rides(tmp_path) -> str:
    """Write out-of-order rides: one on a window boundary, then 1 ms late, on time and 1 h late."""
    fields = ("lpep_pickup_datetime", "PULocationID", "total_amount", "tip_amount")
    events = [
        (300_000, 1, 1, 1),
        (299_999, 1, 2, 1),
        (3_600_000, None, 8, None),
        (0, 2, 4, 0.5),
    ]
    payloads = [*(json.dumps(dict(zip(fields, event))) for event in events), None, "{"]
    messages = [
        (offset, ts("2025-12-01"), payload) for offset, payload in enumerate(payloads)
    ]
    return write_dataset(tmp_path, {"ride_messages": messages})


def test_ride_is_dropped_once_watermark_reaches_window_end(spark, unordered_rides):
    assert to_multiset(
        rides.ride_lateness_audit(spark, unordered_rides)
    ) == to_multiset(
        [
            (0, 4, 2, 2, 6.0),
            *((delay, 4, 1, 1, 4.0) for delay in (5, 60, 600)),
            *((delay, 4, 0, 0, 0.0) for delay in (3600, 86400)),
        ]
    )


def test_peak_window_ties_are_broken_by_start_then_zone(spark, unordered_rides):
    assert to_multiset(rides.peak_ride_windows(spark, unordered_rides)) == to_multiset(
        [
            ("zone_window", 1, from_epoch_seconds(0), from_epoch_seconds(300), 1, 1),
            ("zone_window", 2, from_epoch_seconds(0), from_epoch_seconds(300), 2, 1),
            ("zone_window", 3, from_epoch_seconds(300), from_epoch_seconds(600), 1, 1),
            (
                "zone_window",
                4,
                from_epoch_seconds(3600),
                from_epoch_seconds(3900),
                None,
                1,
            ),
            (
                "zone_session",
                1,
                from_epoch_seconds(299.999),
                from_epoch_seconds(600),
                1,
                2,
            ),
            ("zone_session", 2, from_epoch_seconds(0), from_epoch_seconds(300), 2, 1),
            (
                "zone_session",
                3,
                from_epoch_seconds(3600),
                from_epoch_seconds(3900),
                None,
                1,
            ),
            ("tip_hour", 1, from_epoch_seconds(0), from_epoch_seconds(3600), None, 2.5),
        ]
    )


def test_paged_api_summary_counts_duplicates_and_ignores_stale_pages(spark, tmp_path):
    fields = (
        "Trip_Pickup_DateTime",
        "Trip_Dropoff_DateTime",
        "Payment_Type",
        "Tip_Amt",
    )
    start = "2019-06-01 10:00:00"
    end = "2019-06-02 11:00:00"
    records = [*[(start, None, "Credit", 1.5)] * 2, (None, end, "CREDIT", None)]
    body = json.dumps([dict(zip(fields, record)) for record in records])
    data_dir = write_dataset(
        tmp_path, {"trip_api_pages": [(1, 1, body), (1, 2, "[]"), (1, 3, body)]}
    )
    assert loads.paged_api_summary(spark, data_dir).collect() == [
        (3, ts(start), ts(end), 2 / 3, 3.0)
    ]


def test_short_csv_line_counts_toward_file_size_but_not_column_profile(spark, tmp_path):
    populated_file = "green_tripdata_2021-01.csv.gz"
    empty_file = "green_tripdata_2021-02.csv.gz"
    rows = {
        "trip_csv_files": [(populated_file, "ID,Fare,Note"), (empty_file, "id")],
        "trip_csv_lines": [
            (1, populated_file, "1,.5,é"),
            (2, populated_file, "2,7,"),
            (3, populated_file, "x"),
        ],
    }
    data_dir = write_dataset(tmp_path, rows)
    assert to_multiset(csv_files.csv_file_sizes(spark, data_dir)) == to_multiset(
        [(populated_file, 3, 28), (empty_file, 0, 3)]
    )
    assert to_multiset(csv_files.csv_column_profile(spark, data_dir)) == to_multiset(
        [
            (populated_file, 1, "id", "bigint", 2, 0, True),
            (populated_file, 2, "fare", "double", 2, 0, False),
            (populated_file, 3, "note", "string", 1, 1, False),
            (empty_file, 1, "id", "string", 0, 0, True),
        ]
    )
