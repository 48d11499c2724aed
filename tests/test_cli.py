"""End-to-end tests for the CLI workflows documented in the README."""

from __future__ import annotations

import shlex

import pytest

from tests.helpers import ts, to_multiset, column
from triplake.cli import COMMANDS, main
from triplake.plans.lookup_loads import LOOKUPS
from triplake.plans.revenue_mart import build_mart_from_raw, sync_mart_with_fact
from triplake.plans.star_schema import StarSchema, build_fact
from triplake.services import METERED
from triplake.sources.dataset import Dataset
from triplake.sources.landing import CsvFiles, restore_files
from triplake.sources.lookup_files import write_lookup_csv


@pytest.fixture(scope="module")
def inbox(spark, small_dir, tmp_path_factory) -> str:
    """Create a directory with monthly CSV files in ``landing`` and lookup files in ``lookups``."""
    dataset = Dataset(spark, small_dir)
    inbox_dir = tmp_path_factory.mktemp("inbox")
    archive = CsvFiles(dataset.table("trip_csv_files"), dataset.table("trip_csv_lines"))
    restore_files(archive, f"{inbox_dir}/landing")
    for lookup in LOOKUPS:
        write_lookup_csv(
            dataset.table(lookup.name), lookup.csv_path(f"{inbox_dir}/lookups")
        )
    return str(inbox_dir)


@pytest.fixture
def triplake(warehouse):
    return lambda command: main([*shlex.split(command), "--warehouse", warehouse.root])


@pytest.mark.parametrize("command", [command.name for command in COMMANDS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_builds_queryable_star_schema_from_csv_files(triplake, inbox, capsys):
    assert triplake(f"load-lookups --folder {inbox}/lookups") == 0
    assert triplake(f"load-csv --landing {inbox}/landing") == 0
    failed_checks_exit_code = 1
    assert triplake("build-star") == failed_checks_exit_code
    assert triplake("check-freshness --services green --as-of 2021-04-01") == 0
    assert triplake("check-freshness --services green --as-of 2099-01-01") == 1
    counts_match_sql = """SELECT sum(total_monthly_trips) = (SELECT count(*) FROM fct_trips)
        FROM monthly_zone_revenue"""
    assert triplake(f"sql '{counts_match_sql}'") == 0
    assert "|true" in capsys.readouterr().out
    assert (
        triplake(f"monthly-cycle --landing {inbox}/landing") == failed_checks_exit_code
    )
    assert (
        triplake(
            "revenue --start 2021-01-10 --end 2021-02-28 --zone 'Tallow Quay North'"
        )
        == 0
    )
    assert "|zone     |1           |Tallow Quay North|" in capsys.readouterr().out


def test_refresh_mart_includes_batches_not_yet_in_fact_table(
    spark, triplake, warehouse, small_dir
):
    dataset = Dataset(spark, small_dir)
    star = StarSchema.open(warehouse)
    build_fact(dataset.extracted_before(ts("2021-02-01")), star)
    sync_mart_with_fact(star.mart, star.fact)
    mart_from_fact = to_multiset(star.mart.read())
    assert triplake(f"refresh-mart --data {small_dir} --since 2021-02-01") == 0
    mart_from_raw = to_multiset(
        build_mart_from_raw(dataset.trips_by_service(METERED), dataset.zones)
    )
    assert (
        mart_from_fact
        and to_multiset(star.mart.read()) == mart_from_raw != mart_from_fact
    )
    sync_mart_with_fact(star.mart, star.fact)
    assert to_multiset(star.mart.read()) == mart_from_fact


def test_report_from_files_covers_requested_month(
    triplake, warehouse, inbox, small_dir
):
    month_args = "--start 2021-01-01 --end 2021-01-31 --services fhv"
    exit_code = triplake(
        f"report-from-files --landing {inbox}/landing --data {small_dir} {month_args}"
    )
    assert triplake(f"check-report --data {small_dir}") == exit_code
    assert {
        day.month for day in column(warehouse.read("daily_trips_report"), "report_date")
    } == {1}


@pytest.mark.parametrize("order", ["", "--instalments 3"])
def test_stream_counts_published_rides(triplake, warehouse, small_dir, tmp_path, order):
    assert (
        triplake(f"publish-rides --data {small_dir} --topic {tmp_path}/topic {order}")
        == 0
    )
    assert triplake(f"stream counters --topic {tmp_path}/topic --drain") == 0
    counters = warehouse.read("ride_counters").first()
    unpublished_df = warehouse.read("unpublished_trips")
    trip_count = Dataset(warehouse.spark, small_dir).table("green_tripdata").count()
    assert counters.ride_count + unpublished_df.count() == trip_count


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("load-parquet {data}/fhv_tripdata.parquet --table copy", "copy"),
        ("load-pages --data {data} --table listed", "listed"),
        (
            "merge-months --landing {inbox}/landing {day} --services green",
            "loaded_green",
        ),
        ("ingest --landing {inbox}/landing {day} --services fhv", "ingested_fhv"),
        ("backfill --data {data} --services green --grain year", "backfill_log_green"),
        (
            "apply-corrections --data {data} --services green --grain year",
            "corrected_green",
        ),
        ("stream-trips --data {data} --drain --grain year", "latest_green_trips"),
        ("split-trips --data {data} --services fhv", "quarantine_fhv"),
        (
            "report --data {data} {day} --services fhv --full-refresh",
            "daily_trips_report",
        ),
        ("report-unfinished --data {data} {day} --services fhv", "reported_days"),
    ],
)
def test_command_creates_output_table(
    triplake, warehouse, inbox, small_dir, line, table
):
    triplake(
        line.format(
            data=small_dir, inbox=inbox, day="--start 2021-01-05 --end 2021-01-05"
        )
    )
    assert table in warehouse.table_names()


def test_sql_can_query_raw_staged_and_partitioned_trips(triplake, awkward_dir, capsys):
    assert triplake(f"partition-trips --data {awkward_dir} --services green") == 0
    counts_match_sql = """SELECT count(*) = (SELECT count(*) FROM green_by_dropoff_date)
        AND count(vendorid) = (SELECT count(*) FROM stage_green_trips) FROM green_tripdata"""
    assert triplake(f"sql '{counts_match_sql}' --data {awkward_dir}") == 0
    assert "|true" in capsys.readouterr().out


def test_run_command_writes_to_output_directory(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "zero_fare_count",
                "--data",
                small_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").columns == [
        "row_count",
        "zero_fare_count",
    ]
