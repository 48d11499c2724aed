"""Tests for streaming jobs across batches, failures and restarts. All messages are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.helpers import (
    ts,
    to_multiset,
    column,
    raw_trips,
    stopped_before_publishing,
    make_trip,
    trips,
)
from triplake.interval import Interval
from triplake.services import FHV, GREEN
from triplake.sinks.table import Table
from triplake.streaming import archives, sessions, topics, windows
from triplake.streaming.publish import PublishResult, publish_rides, replay_rides

START = ts("2025-10-01")
START_MS = 1_759_276_800_000


def make_ride_message(
    offset_seconds: float, zone: int | None = 1, **fields: float
) -> str:
    pickup_ms = START_MS + round(offset_seconds * 1000)
    return json.dumps(
        {"lpep_pickup_datetime": pickup_ms, "PULocationID": zone, **fields}
    )


def collect_with_time_offsets(df, *columns: str) -> set[tuple]:
    """Collect the given columns, converting timestamps to seconds since ``START``."""

    def to_offset(value: object) -> object:
        return (value - START).total_seconds() if isinstance(value, datetime) else value

    rows = [tuple(map(to_offset, row)) for row in df.select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


class FileTopic:
    """A directory-backed topic. Each run recreates its job to simulate a process restart."""

    def __init__(self, folder: Path, warehouse) -> None:
        folder.mkdir()
        self.folder, self.warehouse = folder, warehouse

    def send(self, *payloads: str) -> None:
        filename = f"{len(list(self.folder.iterdir()))}.json"
        temp_file = self.folder / f"_{filename}"
        temp_file.write_text("\n".join(payloads))
        temp_file.rename(self.folder / filename)

    def run(self, job_factory, *payloads: str):
        if payloads:
            self.send(*payloads)
        messages_df = topics.json_lines_stream(self.warehouse.spark, str(self.folder))
        return job_factory(messages_df, self.warehouse).drain()


@pytest.fixture
def topic(tmp_path, warehouse) -> FileTopic:
    return FileTopic(tmp_path / "topic", warehouse)


def test_window_stays_open_until_watermark_reaches_window_end(topic):
    run = partial(topic.run, windows.zone_revenue_job)
    run(make_ride_message(0), make_ride_message(304.999))
    run(make_ride_message(1), make_ride_message(305))
    assert collect_with_time_offsets(
        run(make_ride_message(2), make_ride_message(300)), "window_start", "num_trips"
    ) == {(0, 2), (300, 3)}


def test_batch_writes_one_file_per_small_day_regardless_of_state_partitioning(topic):
    revenue_df = topic.run(
        windows.zone_revenue_job, *(make_ride_message(0, zone) for zone in range(50))
    )
    assert revenue_df.count() == 50 and len(revenue_df.inputFiles()) == 1


def test_running_job_processes_messages_as_they_arrive(spark, topic, warehouse):
    job = windows.zone_revenue_job(
        topics.json_lines_stream(spark, str(topic.folder)), warehouse
    )
    query = job.start(every="0 seconds")
    try:
        for payloads in (
            [make_ride_message(0)],
            [make_ride_message(1), make_ride_message(305)],
            [make_ride_message(2), make_ride_message(306)],
        ):
            topic.send(*payloads)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_with_time_offsets(job.result(), "window_start", "num_trips") == {
        (0, 2),
        (300, 2),
    }


def test_batch_replay_after_failure_is_idempotent(topic, monkeypatch):
    run = partial(topic.run, windows.hourly_tips_job)
    run(make_ride_message(0, tip_amount=1))
    with stopped_before_publishing("hourly_tips"):
        run(make_ride_message(1, tip_amount=2))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr("triplake.streaming.job.tidy", lambda table: 1 / 0)
        run()
    assert column(run(), "total_tip_amount") == [3]


def test_ride_between_citywide_sessions_merges_them(topic):
    run = partial(topic.run, sessions.citywide_sessions_job)
    columns = ("window_start", "window_end", "pulocationid", "num_trips")
    closed_session = (-90_000, -89_700, 1, 1)
    unmerged_df = run(
        make_ride_message(-90_000),
        make_ride_message(-400),
        make_ride_message(-100, zone=2),
        make_ride_message(200.001),
    )
    assert collect_with_time_offsets(unmerged_df, *columns) == {
        closed_session,
        (-400, 200, 1, 1),
        (-400, 200, 2, 1),
        (200.001, 500.001, 1, 1),
    }
    merged_df = run(make_ride_message(199, zone=None), make_ride_message(-89_999))
    assert collect_with_time_offsets(merged_df, *columns) == {
        closed_session,
        (-400, 500.001, 1, 2),
        (-400, 500.001, 2, 1),
        (-400, 500.001, None, 1),
    }


def test_zone_session_extends_after_failure_without_stale_row(topic):
    run = partial(topic.run, sessions.zone_sessions_job)
    run(
        make_ride_message(-700, zone=2),
        make_ride_message(-500, zone=2),
        make_ride_message(-250, zone=2),
        make_ride_message(-300),
        make_ride_message(0),
    )
    with stopped_before_publishing("zone_sessions"):
        run(make_ride_message(300), make_ride_message(300, zone=2))
    assert collect_with_time_offsets(
        run(), "window_start", "window_end", "pulocationid", "num_trips"
    ) == {
        (-300, 600, 1, 3),
        (-700, 50, 2, 3),
        (300, 600, 2, 1),
    }


@pytest.mark.parametrize(
    "job", [sessions.citywide_sessions_job, sessions.zone_sessions_job]
)
def test_closed_session_is_immutable_and_max_timestamp_is_counted(topic, job):
    max_offset = (ts("9999-12-31T23:59:59") - START).total_seconds()
    topic.run(job, make_ride_message(0), make_ride_message(600))
    sessions_df = topic.run(
        job,
        make_ride_message(10),
        make_ride_message(300),
        make_ride_message(300.001),
        make_ride_message(max_offset),
    )
    early_sessions_df = sessions_df.filter("year(window_start) < 9999")
    columns = ("window_start", "window_end", "num_trips")
    assert collect_with_time_offsets(early_sessions_df, *columns) == {
        (0, 300, 1),
        (300.001, 900, 2),
    }
    assert sessions_df.filter("year(window_end) = 10000").count() == 1


def test_session_batch_replay_after_write_is_idempotent(topic, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr("triplake.streaming.job.tidy", lambda table: 1 / 0)
        topic.run(sessions.zone_sessions_job, make_ride_message(0))
    assert column(topic.run(sessions.zone_sessions_job), "num_trips") == [1]


def test_closed_windows_are_written_once_and_never_change(topic, warehouse):
    def run(*payloads: str) -> set[tuple]:
        counts_df = topic.run(windows.closed_zone_counts_job, *payloads)
        return collect_with_time_offsets(counts_df, "window_start", "num_trips")

    assert run(make_ride_message(0), make_ride_message(1), make_ride_message(305)) == {
        (0, 2)
    }
    assert run(make_ride_message(2), make_ride_message(306)) == {(0, 2)}
    windows.end_zone_counts_input(warehouse)
    assert run() == {(0, 2), (300, 2)}


def test_counters_start_at_zero_and_survive_restarts(topic):
    run = partial(topic.run, archives.ride_counter_job)
    assert run().collect() == [(0, 0, 0)]
    run(make_ride_message(0, trip_distance=5), "no ride")
    assert run(make_ride_message(-1e7, trip_distance=5.01)).collect() == [(2, 1, 1)]


def test_archive_stores_each_message_once_and_keeps_rejected_payloads(topic):
    topic.run(archives.message_archive_job, make_ride_message(0), "no ride")
    archive_df = topic.run(archives.message_archive_job, make_ride_message(0))
    assert to_multiset(archive_df.select("is_ride", "payload")) == {
        (True, None): 2,
        (False, "no ride"): 1,
    }
    assert topic.warehouse.table_names() == ["ride_archive"]
    assert to_multiset(topic.warehouse.read("ride_archive")) == to_multiset(archive_df)


def test_duplicates_are_dropped_after_restart_regardless_of_lateness(topic):
    topic.run(
        archives.distinct_rides_job,
        make_ride_message(0),
        make_ride_message(0),
        make_ride_message(1e7),
    )
    stored_df = topic.run(
        archives.distinct_rides_job,
        make_ride_message(0, unknown=1),
        make_ride_message(0, zone=None),
    )
    later_pickup = START + timedelta(seconds=1e7)
    expected = [(START, 1), (START, None), (later_pickup, 1)]
    assert to_multiset(
        stored_df.select("pickup_datetime", "pulocationid")
    ) == to_multiset(expected)


def test_deduplication_reads_only_day_partitions_in_batch(topic, warehouse):
    stored_df = topic.run(
        archives.distinct_rides_job, make_ride_message(0), make_ride_message(86_400)
    )
    [first_day_file] = (path for path in stored_df.inputFiles() if "2025-10-01" in path)
    # Corrupt the file so that any attempt to read it fails.
    Path(urlparse(first_day_file).path).write_text("not Parquet")
    topic.run(
        archives.distinct_rides_job,
        make_ride_message(86_400),
        make_ride_message(86_401),
    )
    table = Table.open(warehouse.spark, warehouse.path("distinct_rides"))
    assert table.read(Interval.since(ts("2025-10-02"))).count() == 2


def test_new_trips_and_older_versions_do_not_rewrite_existing_files(
    spark, tmp_path, warehouse
):
    source_dir = str(tmp_path / "arriving")
    existing_files = set()
    for pickup_day, extract_day in [
        ("12-24", "02-01"),
        ("12-25", "02-01"),
        ("12-24", "01-01"),
    ]:
        version = make_trip(
            FHV, f"2020-{pickup_day}", extracted_at=ts(f"2021-{extract_day}")
        )
        raw_trips(spark, FHV, [version]).write.mode("append").parquet(source_dir)
        stream_df = topics.read_raw_trip_stream(spark, source_dir, FHV)
        stored_df = archives.latest_trips_job(stream_df, warehouse, FHV, None).drain()
        assert existing_files <= set(stored_df.inputFiles())
        existing_files = set(stored_df.inputFiles())
    assert (
        len(existing_files) == 2
        and column(stored_df, "extracted_at") == [ts("2021-02-01")] * 2
    )


def test_correction_rewrites_only_affected_day_partition(spark, tmp_path, warehouse):
    source_dir = str(tmp_path / "arriving")
    files_per_run = []
    for extract_date, days in [("2021-01-01", (24, 25, 26)), ("2021-02-01", (25,))]:
        versions = [
            make_trip(FHV, f"2020-12-{day}", extracted_at=ts(extract_date))
            for day in days
        ]
        raw_trips(spark, FHV, versions).write.mode("append").parquet(source_dir)
        stream_df = topics.read_raw_trip_stream(spark, source_dir, FHV)
        stored_df = archives.latest_trips_job(stream_df, warehouse, FHV, None).drain()
        files_per_run.append(set(stored_df.inputFiles()))
    assert len(files_per_run[0] & files_per_run[1]) == 2 and stored_df.count() == 3


def test_replay_sends_batches_in_order_with_skewed_pickup_times(spark, warehouse):
    days, sent_batches = [3, *[1] * 20, 2], []
    rows = [make_trip(GREEN, f"2025-10-0{day}", dropoff_datetime=START) for day in days]

    def send(messages_df) -> None:
        sent_batches.append(
            {
                json.loads(row.payload)["lpep_pickup_datetime"]
                for row in messages_df.collect()
            }
        )

    publish_result = replay_rides(
        trips(spark, GREEN, rows), send, warehouse.table("aside"), 3
    )
    assert publish_result == PublishResult(22, 0)
    assert sent_batches == [{START_MS + day * 86_400_000} for day in range(3)]


def test_older_version_never_overwrites_newer_version(spark, tmp_path, warehouse):
    source_dir = str(tmp_path / "arriving")
    stored_versions = []
    for extract_date in ("2021-02-01", "2021-01-01", "2021-03-01"):
        version = make_trip(
            FHV, "2020-12-24", extracted_at=ts(extract_date), sr_flag=extract_date
        )
        raw_trips(spark, FHV, [version]).write.mode("append").parquet(source_dir)
        stream_df = topics.read_raw_trip_stream(spark, source_dir, FHV)
        job = archives.latest_trips_job(stream_df, warehouse, FHV, None)
        stored_versions += column(job.drain(), "sr_flag")
    assert stored_versions == ["2021-02-01", "2021-02-01", "2021-03-01"]


def test_publish_writes_valid_json_and_quarantines_incomplete_trips(
    spark, topic, warehouse
):
    edge_values = {
        "passenger_count": float("nan"),
        "total_amount": float("inf"),
        "tip_amount": -0.5,
    }
    rows = [
        make_trip(GREEN, "2025-10-01", dropoff_datetime=START, **edge_values),
        make_trip(GREEN, "2025-10-01"),
    ]
    send = partial(topics.send_to_folder, folder=str(topic.folder))
    quarantine_table = warehouse.table("aside")
    assert publish_rides(
        trips(spark, GREEN, rows), send, quarantine_table
    ) == PublishResult(1, 1)
    assert column(quarantine_table.read(), "dropoff_datetime") == [None]
    assert json.loads(spark.read.text(str(topic.folder)).first().value) == {
        "PULocationID": 1,
        "DOLocationID": 2,
        "lpep_pickup_datetime": START_MS,
        "lpep_dropoff_datetime": START_MS,
        "trip_distance": None,
        "total_amount": None,
        "passenger_count": 0.0,
        "tip_amount": -0.5,
    }


def test_kafka_records_are_converted_to_messages(spark):
    records_df = spark.sql(
        "SELECT id AS partition, 7L AS offset, timestamp_millis(0) AS timestamp, "
        "encode('é', 'UTF-8') AS value FROM range(2)"
    )
    expected = [(message_id, ts("1970-01-01"), "é") for message_id in (7, 2**48 + 7)]
    assert to_multiset(topics.from_kafka_records(records_df)) == to_multiset(expected)
