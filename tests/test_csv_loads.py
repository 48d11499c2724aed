"""Tests for monthly CSV loads. All input files, including malformed lines, are synthetic."""

from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path

import pytest

from tests.helpers import (
    ts,
    to_multiset,
    column,
    get_executed_plan,
    create_df,
    stopped_before_publishing,
)
from triplake.plans import csv_loads, inferred_loads, merge_loads
from triplake.plans.daily_report import ReportTables
from triplake.plans.merge_loads import FileLoadResult
from triplake.services import GREEN, YELLOW
from triplake.sources.dataset import LoadedDataset
from triplake.sources.landing import CsvFiles, Landing, restore_files

HEADER = (
    "VendorID,tpep_pickup_datetime,PULocationID,DOLocationID,payment_type,fare_amount"
)
JANUARY, FEBRUARY, MARCH = (date(2021, month, 1) for month in (1, 2, 3))


def make_csv_line(fare: object) -> str:
    return f"1,2021-01-05 10:00:00,1,23,1,{fare}"


def write_landing_file(
    landing: Landing, month: date, *lines: str, header: str = HEADER
) -> str:
    file_name = YELLOW.file_name(month)
    Path(landing.path(file_name)).write_bytes(
        gzip.compress("\n".join([header, *lines, ""]).encode())
    )
    return file_name


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    landing_dir = tmp_path / "new files"
    landing_dir.mkdir()
    return Landing(spark, str(landing_dir))


def test_restore_files_round_trips_single_and_multipart_files(spark, tmp_path):
    lines_by_file = {
        "large.csv.gz": [*map(str, range(40)), "a,b", "a,b", ""],
        "a +%.csv.gz": ["é", "é"],
    }
    lines = [(name, text) for name in lines_by_file for text in lines_by_file[name]]
    file_names = [*lines_by_file, "empty.csv.gz"]
    archive = CsvFiles(
        create_df(
            spark,
            "file_name string, header_line string",
            [(name, "a,b") for name in file_names],
        ),
        create_df(
            spark,
            "line_id bigint, file_name string, line_text string",
            [(line_id, *line) for line_id, line in enumerate(lines)],
        ),
    )
    restored = restore_files(archive, str(tmp_path), lines_per_part=15).open(file_names)
    assert to_multiset(restored.lines) == to_multiset(lines) and to_multiset(
        restored.headers
    ) == to_multiset(archive.headers)
    assert len(list((tmp_path / "large.csv.gz").rglob("*.gz"))) == 3
    assert (
        gzip.decompress((tmp_path / "a +%.csv.gz").read_bytes()).decode()
        == "a,b\né\né\n"
    )


def test_conversion_skips_completed_files_and_retries_uncommitted_files(
    landing, warehouse
):
    january_file = write_landing_file(
        landing, JANUARY, make_csv_line(1), make_csv_line("n/a")
    )
    assert csv_loads.convert_files(landing, warehouse) == [january_file]
    february_file = write_landing_file(
        landing, FEBRUARY, "2,1.25", header="\ufeffFARE_AMOUNT,Airport_fee"
    )
    with stopped_before_publishing("converted_files"):
        csv_loads.convert_files(landing, warehouse)
    assert csv_loads.convert_files(landing, warehouse) == [february_file]

    assert csv_loads.load_raw_tables(landing, warehouse) == {YELLOW.table: 2}
    loaded_df = warehouse.read(YELLOW.table).select(
        "vendorid", "fare_amount", "airport_fee"
    )
    assert to_multiset(loaded_df) == to_multiset([(1, 1.0, None), (None, 2.0, 1.25)])
    assert warehouse.read("rejected_lines").collect() == [
        (january_file, "value", "fare_amount", make_csv_line("n/a"))
    ]


@pytest.mark.parametrize(
    ("services", "start", "end", "error"),
    [
        ([YELLOW], JANUARY, None, ValueError),
        ([YELLOW], FEBRUARY, JANUARY, ValueError),
        ([], JANUARY, JANUARY, ValueError),
        ([YELLOW], JANUARY, FEBRUARY, FileNotFoundError),
        ([YELLOW, GREEN], JANUARY, JANUARY, FileNotFoundError),
    ],
)
def test_ingestion_validates_inputs_before_writing(
    landing, warehouse, services, start, end, error
):
    write_landing_file(landing, JANUARY, make_csv_line(1))
    with pytest.raises(error):
        csv_loads.ingest_months(landing, warehouse, services, start, end)
    assert not Path(warehouse.root).exists()


def test_rerun_appends_ingested_rows_but_report_is_idempotent(
    spark, landing, warehouse
):
    write_landing_file(landing, JANUARY, make_csv_line(7))
    Path(landing.path(YELLOW.file_name(FEBRUARY))).write_text(
        "not gzip, and never to be opened"
    )
    payment_names_df = create_df(
        spark, "payment_type_id bigint, payment_type_name string", [(1, "card")]
    )
    run_times = [ts("2021-02-01"), ts("2021-02-02")]
    for run_time in run_times:
        check_report = csv_loads.run_report_from_files(
            landing,
            warehouse,
            payment_names_df,
            JANUARY,
            date(2021, 1, 31),
            [YELLOW],
            run_time=run_time,
        )
        assert check_report.passed
    assert (
        column(csv_loads.ingested_trips_table(warehouse, YELLOW).read(), "extracted_at")
        == run_times
    )
    report_df = ReportTables(warehouse).report.read()
    assert report_df.select("trip_count", "total_fare_amount").collect() == [(1, 7.0)]


def test_file_with_malformed_line_is_rejected_and_later_files_still_load(
    landing, warehouse
):
    file_names = [
        write_landing_file(landing, JANUARY, make_csv_line(1), make_csv_line(1)),
        write_landing_file(
            landing, FEBRUARY, make_csv_line(2), make_csv_line(3), HEADER
        ),
        write_landing_file(landing, MARCH, make_csv_line("1.0"), make_csv_line(2)),
    ]
    results = merge_loads.load_months(
        landing, warehouse, YELLOW, [MARCH, JANUARY, FEBRUARY]
    )
    assert results == list(map(FileLoadResult, file_names, [2, 0, 1], [0, 1, 0]))
    assert column(
        merge_loads.loaded_trips_table(warehouse, YELLOW).read(), "fare_amount"
    ) == [1, 1, 2]
    assert merge_loads.load_rejects_table(warehouse, YELLOW).read().collect() == [
        (file_names[1], "value", "vendorid", HEADER)
    ]
    assert (
        merge_loads.load_month(landing, warehouse, YELLOW, JANUARY).rows_inserted == 0
    )

    write_landing_file(landing, FEBRUARY, make_csv_line(2), make_csv_line(3))
    assert (
        merge_loads.load_month(landing, warehouse, YELLOW, FEBRUARY).rows_inserted == 1
    )
    assert merge_loads.load_rejects_table(warehouse, YELLOW).read().isEmpty()


def test_interrupted_load_is_atomic_per_file_and_resumes(landing, warehouse):
    write_landing_file(landing, JANUARY, make_csv_line(1))
    write_landing_file(landing, FEBRUARY, make_csv_line(2), make_csv_line(3))
    table = merge_loads.loaded_trips_table(warehouse, YELLOW)
    commits_before_failure = 2  # Table creation and the first file.
    with stopped_before_publishing("loaded_yellow", after=commits_before_failure):
        merge_loads.load_months(landing, warehouse, YELLOW, [JANUARY, FEBRUARY])
    assert column(table.read(), "fare_amount") == [1]
    merge_loads.load_months(landing, warehouse, YELLOW, [JANUARY, FEBRUARY])
    assert column(table.read(), "fare_amount") == [1, 2, 3]


def test_parse_scans_file_once(landing):
    file_name = write_landing_file(landing, JANUARY, make_csv_line(1), HEADER)
    assert (
        get_executed_plan(landing.open([file_name]).parse()).count("FileScan text") == 1
    )


def test_new_month_loads_incrementally_and_recent_read_prunes_old_files(
    spark, landing, warehouse
):
    write_landing_file(landing, JANUARY, make_csv_line(1))
    csv_loads.load_raw_tables(landing, warehouse)
    january_files = set(warehouse.read(YELLOW.table).inputFiles())
    write_landing_file(
        landing, FEBRUARY, make_csv_line(2).replace("2021-01", "2021-02")
    )
    for _ in range(2):
        assert csv_loads.load_raw_tables(landing, warehouse) == {YELLOW.table: 2}
    recent_df = (
        LoadedDataset(spark, warehouse.root).recent(ts("2021-02-01")).trips(YELLOW)
    )
    assert (
        set(warehouse.read(YELLOW.table).inputFiles()) - set(recent_df.inputFiles())
        == january_files
    )


def test_inferred_load_adds_new_columns_and_widens_conflicting_types(
    landing, warehouse
):
    header = "Id,Fare,Code,id,file_name"
    write_landing_file(
        landing, JANUARY, "1,2,.50,9,x", "2,3,70000000,9,", header, "3,4", header=header
    )
    assert inferred_loads.load_inferred(landing, warehouse) == {"yellow": 2}
    write_landing_file(
        landing, FEBRUARY, ",2.5,n/a,2021-02-01 10:00:00", header="ID,fare,code,Paid.At"
    )
    assert inferred_loads.load_inferred(landing, warehouse) == {"yellow": 3}
    loaded_df = warehouse.read("inferred_yellow")
    assert loaded_df.columns == [
        "file_name_",
        "id",
        "fare",
        "code",
        "file_name",
        "paid.at",
    ]
    assert to_multiset(loaded_df.drop("file_name_")) == to_multiset(
        [
            (1, 2.0, "0.5", "x", None),
            (2, 3.0, "70000000", None, None),
            (None, 2.5, "n/a", None, ts("2021-02-01T10")),
        ]
    )
    assert column(warehouse.read("inferred_set_aside"), "line_text") == ["3,4", header]
