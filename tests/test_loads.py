"""Tests for loading Parquet files, lookup files and paginated listings."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    ts,
    to_multiset,
    column,
    get_executed_plan,
    create_df,
    raw_trips,
    stopped_before_publishing,
    make_trip,
    trips,
)
from triplake.plans import layouts, lookup_loads, merge_loads, paged_loads
from triplake.plans.paged_loads import PageLoadResult
from triplake.services import YELLOW
from triplake.session import settings
from triplake.sinks.table import Table

LOOKUP_FILES = {
    "taxi_zones": 'locationid,borough,zone,service_zone\n1,NA," Quay, ""Old"" ",N/A\n2,,"",x\n',
    "payment_descriptions": "payment_type,description\n1,Card\n",
    "payment_names": "payment_type_id,payment_type_name\n1,card\n",
}


def open_parquet_files(df) -> list[pq.ParquetFile]:
    return [pq.ParquetFile(urlparse(uri).path) for uri in df.inputFiles()]


def pages(spark, bodies: dict[tuple[int, int], list]):
    rows = [(*page_key, json.dumps(body)) for page_key, body in bodies.items()]
    return create_df(spark, "export_id bigint, page_no int, body string", rows)


def load_lookups(folder: Path, warehouse, null_values=(), **overrides: str) -> None:
    for name, text in (LOOKUP_FILES | overrides).items():
        (folder / f"{name}.csv").write_text(text)
    lookup_loads.load_lookups(str(folder), warehouse, null_values)


def test_parquet_load_merges_schemas_with_different_columns_and_types(
    spark, tmp_path, warehouse
):
    row_by_schema = {
        "Id int, fare int, code int": (1, 7, 1),
        "code string, FARE double, id bigint, fee double": ("N/A", 0.5, 2**40, 1.25),
    }
    paths = [str(tmp_path / name) for name in ("first", "second")]
    for path, (schema, row) in zip(paths, row_by_schema.items()):
        create_df(spark, schema, [row]).write.parquet(path)
    table = warehouse.table("trips")
    table.replace(create_df(spark, "outdated int", [(0,)]))
    assert layouts.replace_from_parquet(table, *paths) == layouts.RowCounts(
        read=2, written=2
    )
    assert table.read().columns == ["Id", "fare", "code", "fee"]
    assert to_multiset(table.read()) == to_multiset(
        [(1, 7.0, "1", None), (2**40, 0.5, "N/A", 1.25)]
    )


def test_rewrite_distributes_rows_evenly_across_files(spark, warehouse):
    table = warehouse.table("copy")
    layouts.rewrite_evenly(spark.range(1000, numPartitions=1), table)
    assert [file.metadata.num_rows for file in open_parquet_files(table.read())] == [
        250
    ] * 4


def test_rewrite_prunes_partitions_for_each_file_without_shuffle(
    spark, warehouse, monkeypatch
):
    original_write, plans = Table.write_grouped, []

    def capture_plan_and_write(table, df):
        plans.append(get_executed_plan(df))
        return original_write(table, df)

    monkeypatch.setattr(Table, "write_grouped", capture_plan_and_write)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        layouts.rewrite_evenly(spark.range(1000), warehouse.table("copy"))
    assert not any("Exchange" in plan for plan in plans)
    assert ["PartitionFilters: [isnotnull(_file" in plan for plan in plans] == [
        True
    ] * 4


@pytest.mark.parametrize("file_count", [1, 3, 12])
def test_rewrite_respects_file_count_and_preserves_duplicates_and_nulls(
    spark, warehouse, file_count
):
    df = spark.range(1200, numPartitions=5).selectExpr("nullif(id % 3, 0) AS Code")
    table = warehouse.table("copy")
    layouts.rewrite_evenly(df, table, file_count)
    row_counts = [file.metadata.num_rows for file in open_parquet_files(table.read())]
    assert row_counts == [1200 // file_count] * file_count
    assert table.read().columns == ["Code"] and to_multiset(
        table.read()
    ) == to_multiset(df)


def test_dropoff_date_table_is_clustered_and_prunes_partitions(spark, warehouse):
    rows = [
        make_trip(
            YELLOW,
            None,
            dropoff_datetime=ts(f"2024-03-0{day}T23:59:59"),
            vendorid=vendor,
        )
        for vendor in (2, 1, 2, 1)
        for day in (1, 2, 3, 4)
    ]
    table = layouts.TripsByDropoffDate(warehouse, YELLOW)
    table.replace(raw_trips(spark, YELLOW, rows))
    scanned_files = open_parquet_files(table.read(date(2024, 3, 2), date(2024, 3, 3)))
    assert [file.read()["vendorid"].to_pylist() for file in scanned_files] == [
        [1, 1, 2, 2]
    ] * 2
    with pytest.raises(ValueError, match="first and a last dropoff date"):
        table.read()


def test_backfill_is_idempotent_when_interrupted_before_log_commit(spark, warehouse):
    fares_by_extract_date = {"2021-01-01": [1.0, 1.0], "2021-02-01": [1.0, 2.0]}
    rows = [
        make_trip(YELLOW, "2020-12-24", fare_amount=fare, extracted_at=ts(extract_date))
        for extract_date in fares_by_extract_date
        for fare in fares_by_extract_date[extract_date]
    ]
    history = {YELLOW: trips(spark, YELLOW, rows)}
    with stopped_before_publishing("backfill_log_yellow"):
        merge_loads.backfill(warehouse, history)
    for _ in range(2):
        merge_loads.backfill(warehouse, history)
    log_df = merge_loads.read_backfill_log(warehouse, [YELLOW])
    counts_df = log_df.select("rows_read", "rows_inserted", "table_rows")
    assert to_multiset(counts_df) == to_multiset([(2, 2, 2), (2, 1, 3)])
    assert column(warehouse.read("backfilled_yellow"), "fare_amount") == [1, 1, 2]


def test_lookup_strings_are_preserved_unless_listed_in_null_values(tmp_path, warehouse):
    load_lookups(tmp_path, warehouse)
    expected_zones = [(1, "NA", ' Quay, "Old" ', "N/A"), (2, None, None, "x")]
    assert to_multiset(warehouse.read("zone_dimension")) == to_multiset(expected_zones)
    load_lookups(tmp_path, warehouse, null_values=["NA", "N/A"])
    assert column(warehouse.read("zone_dimension"), "service_zone") == [None, "x"]


@pytest.mark.parametrize("bad_line", ["1,cash", ",cash", "2,"])
def test_invalid_lookup_fails_before_writing_any_table(tmp_path, warehouse, bad_line):
    with pytest.raises(lookup_loads.InvalidLookupError):
        load_lookups(
            tmp_path, warehouse, payment_names=LOOKUP_FILES["payment_names"] + bad_line
        )
    assert warehouse.table_names() == []


def test_paged_load_resumes_when_missing_page_arrives(spark, warehouse):
    table = warehouse.table("listed")
    bodies = {
        (1, 1): [{"Tip_Amt": 1}, {"Tip_Amt": 1}],
        (1, 3): [{"Tip_Amt": 3}],
        (1, 4): [],
    }
    bodies[1, 5] = [{"Tip_Amt": 5}]
    assert paged_loads.load_listings(table, pages(spark, bodies)) == PageLoadResult(
        pages=1, records=2
    )
    all_pages_df = pages(spark, bodies | {(1, 2): [{"Tip_Amt": 2}]})
    with stopped_before_publishing("listed"):
        paged_loads.load_listings(table, all_pages_df)
    assert paged_loads.load_listings(table, all_pages_df) == PageLoadResult(
        pages=2, records=2
    )
    assert column(table.read(), "tip_amt") == [1, 1, 2, 3]


def test_schema_evolution_adds_columns_for_new_fields_and_conflicting_types(
    spark, warehouse
):
    table = warehouse.table("listed")
    first_page = {
        (1, 1): [
            {"TipAmt": 1, "At": "2019-06-01 10:00:00"},
            {"TipAmt": 0.5, "unset": None},
        ]
    }
    second_page = {
        (1, 2): [
            {"TipAmt": "n/a", "page_no": True},
            {"TipAmt": 2, "Car.Id": {"a": [1]}},
        ]
    }
    for bodies in (first_page, first_page | second_page):
        paged_loads.load_listings_inferred(table, pages(spark, bodies))
    loaded_df = (
        table.read()
        .orderBy("page_no", "record_no")
        .drop("export_id", "page_no", "record_no")
    )
    assert [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in loaded_df.collect()
    ] == [
        {"tip_amt": 1.0, "at": ts("2019-06-01T10:00")},
        {"tip_amt": 0.5},
        {"tip_amt__string": "n/a", "page_no_": True},
        {"tip_amt": 2.0, "car_id": '{"a":[1]}'},
    ]
    assert dict(loaded_df.dtypes)["tip_amt"] == "double"


def test_long_listing_is_truncated_at_first_empty_page(spark):
    pages_df = spark.range(1, 3001).select(
        F.lit(1).cast("bigint").alias("export_id"),
        F.col("id").cast("int").alias("page_no"),
        F.expr("if(id IN (2000, 2500), '[]', '[{}]') AS body"),
    )
    assert column(paged_loads.parse_listing_trips(pages_df), "page_no") == list(
        range(1, 2000)
    )


def test_inferred_load_supports_wide_schemas(spark, warehouse):
    table = warehouse.table("listed")
    records = [{f"field{n}": n, f"unset{n}": None} for n in range(2500)]
    paged_loads.load_listings_inferred(table, pages(spark, {(1, 1): records}))
    arrow_table = pq.read_table(
        [urlparse(path).path for path in table.read().inputFiles()]
    )
    assert arrow_table.num_columns == 3 + 2500
    assert all(
        arrow_table[f"field{n}"].drop_null().to_pylist() == [n] for n in range(2500)
    )


def test_duplicate_key_in_nested_json_does_not_drop_records(spark, warehouse):
    body = '[{"Tip_Amt": {"a": 1, "a": 2}, "Fare_Amt": 5}, {"Tip_Amt": 1}]'
    page_df = create_df(
        spark, "export_id bigint, page_no int, body string", [(1, 1, body)]
    )
    paged_loads.load_listings(warehouse.table("listed"), page_df)
    amounts_df = warehouse.read("listed").select("tip_amt", "fare_amt")
    assert to_multiset(amounts_df) == to_multiset([(None, 5), (1, None)])


def test_paged_load_resumes_without_reading_existing_records(spark, warehouse):
    table = warehouse.table("listed")
    initial_pages = {(1, 1): [{}], (2, 1): [{}]}
    paged_loads.load_listings(table, pages(spark, initial_pages))
    for path in table.read().inputFiles():
        # Corrupt the file so that any attempt to read it fails.
        Path(urlparse(path).path).write_text("not Parquet")
    assert (
        paged_loads.load_listings(
            table, pages(spark, {(1, 1): [{}], (1, 2): [{}]})
        ).pages
        == 1
    )
    assert paged_loads.load_listings(table, pages(spark, initial_pages)).pages == 0
