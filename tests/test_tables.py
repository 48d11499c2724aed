"""Tests for table write modes and recovery from interrupted writes."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.helpers import ts, to_multiset, column, create_df, stopped_before_publishing
from triplake.interval import Interval
from triplake.operators.schemas import SchemaError
from triplake.sinks.merges import (
    get_high_water_mark,
    insert_new,
    merge_by_key,
    replace_interval,
)
from triplake.sinks.table import Table, Warehouse

JANUARY = ts("2021-01-10")
LATE_JANUARY = ts("2021-01-20T12:00")
FEBRUARY = ts("2021-02-10")
MARCH = ts("2021-03-01")
EXISTING_ROWS = [
    (JANUARY, 1, "a"),
    (LATE_JANUARY, 2, "b"),
    (FEBRUARY, 3, "c"),
    (MARCH, 4, "d"),
]
EXISTING_ROWS += [(None, None, "e")]
UNTIL_MARCH = Interval(LATE_JANUARY, MARCH)
KEY = ["time", "id"]


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(
        spark, "time timestamp_ntz, id int, note string", values
    )


@pytest.fixture
def table(warehouse, rows) -> Table:
    table = warehouse.table("notes", by_time="time")
    table.replace(rows(*EXISTING_ROWS))
    return table


def read_notes(table: Table) -> str:
    return "".join(column(table.read(), "note"))


def test_replace_can_read_from_same_table_and_change_schema(table):
    table.replace(table.read().filter("id > 2").drop("id"))
    assert to_multiset(table.read()) == to_multiset([(FEBRUARY, "c"), (MARCH, "d")])


def test_append_keeps_duplicates(table, rows):
    table.append(rows(*EXISTING_ROWS))
    assert read_notes(table) == "aabbccddee"


def test_merge_upserts_without_rewriting_other_partitions(table, rows):
    unaffected_files = set(
        table.read(Interval(FEBRUARY, ts("2022-01-01"))).inputFiles()
    )
    batch = rows((JANUARY, 1, "x"), (JANUARY, 9, "y"), (None, None, "z"))
    actions = (
        merge_by_key(table, batch, KEY)
        .rows_with_action("action")
        .select("note", "action")
    )
    expected_changes = {"x": "updated", "y": "inserted", "z": "updated"}
    assert dict(actions.collect()) == dict.fromkeys("bcd", "kept") | expected_changes
    assert len(unaffected_files) == 2 and unaffected_files < set(
        table.read().inputFiles()
    )


def test_merge_without_matches_rewrites_no_files(table, rows):
    files_before = set(table.read().inputFiles())
    merge_by_key(table, rows((JANUARY, 9, "y")), KEY)
    assert (
        files_before < set(table.read().inputFiles()) and read_notes(table) == "abcdey"
    )


def test_merge_keeps_batch_duplicates_and_is_idempotent(table, rows):
    for _ in range(2):
        merge_by_key(table, rows((JANUARY, 1, "x"), (JANUARY, 1, "x")), KEY)
        assert read_notes(table) == "bcdexx"


def test_merge_adds_new_columns_and_keeps_existing_columns(spark, table):
    batch = create_df(spark, "time timestamp_ntz, id int, extra int", [(JANUARY, 9, 7)])
    merge_by_key(table, batch, KEY)
    assert to_multiset(table.read()) == to_multiset(
        [(JANUARY, 9, None, 7), *((*row, None) for row in EXISTING_ROWS)]
    )


def test_append_rejects_column_type_change(spark, table):
    with pytest.raises(SchemaError):
        table.append(
            create_df(spark, "time timestamp_ntz, id string", [(JANUARY, "9")])
        )
    assert read_notes(table) == "abcde"


def test_insert_new_keeps_existing_rows_and_batch_duplicates(table, rows):
    batch = rows(
        (JANUARY, 1, "x"), (JANUARY, 9, "y"), (JANUARY, 9, "y"), (None, None, "z")
    )
    assert [insert_new(table, batch, KEY).read().count() for _ in range(2)] == [2, 0]
    assert read_notes(table) == "abcdeyy"


def test_replace_interval_includes_start_and_excludes_end(table, rows):
    batch = rows((JANUARY, 7, "w"), (LATE_JANUARY, 8, "x"), (MARCH, 9, "y"))
    replace_interval(table, batch, UNTIL_MARCH)
    assert read_notes(table) == "adex"


def test_replace_interval_with_empty_batch_clears_interval(table, rows):
    replace_interval(table, rows(), Interval.of_month(date(2021, 1, 1)))
    assert read_notes(table) == "cde"


def test_full_refresh_drops_rows_outside_interval(table, rows):
    replace_interval(
        table,
        rows(*EXISTING_ROWS),
        Interval.of_month(date(2021, 2, 1)),
        full_refresh=True,
    )
    assert read_notes(table) == "c"


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        (Table.replace, "xy"),
        (Table.append, "abcdexy"),
        (lambda table, batch: merge_by_key(table, batch, KEY), "acdexy"),
        (lambda table, batch: insert_new(table, batch, KEY), "abcdey"),
        (lambda table, batch: replace_interval(table, batch, UNTIL_MARCH), "adexy"),
    ],
)
def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(
    table, rows, change, expected
):
    batch = rows((LATE_JANUARY, 2, "x"), (FEBRUARY, 9, "y"))
    with stopped_before_publishing("notes"):
        change(table, batch)
    assert read_notes(table) == "abcde"
    change(table, batch)
    assert read_notes(table) == expected


def test_reader_has_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.replace(rows())
    assert (
        to_multiset(snapshot_df) == to_multiset(EXISTING_ROWS)
        and table.read().isEmpty()
    )


def test_high_water_mark_is_max_timestamp_or_none(table, rows):
    assert get_high_water_mark(table) == MARCH
    table.replace(rows((None, 1, "a")))
    assert get_high_water_mark(table) is None


def test_compaction_consolidates_fragmented_partition(table, rows):
    for note in "xy":
        table.append(rows((MARCH, 9, note)))
    table.compact(max_folders=2)
    assert len(table.snapshot().folders) == 4 and read_notes(table) == "abcdexy"


def test_writer_removes_only_its_own_superseded_files(spark, table, rows):
    snapshot_df = table.read()
    second_writer = Table.open(spark, table.path)
    for note in "xy":
        second_writer.replace(rows((MARCH, 9, note)))
    second_writer.discard_own_superseded(grace=timedelta(hours=1))
    assert len(second_writer.unused_folders()) == 2
    second_writer.discard_own_superseded(grace=timedelta(0))
    assert [Path(folder).is_dir() for folder in second_writer.unused_folders()] == [
        True
    ]
    assert (
        to_multiset(snapshot_df) == to_multiset(EXISTING_ROWS)
        and read_notes(table) == "y"
    )


def test_table_rejects_mismatched_partitioning(spark, warehouse, table):
    with pytest.raises(ValueError, match="is partitioned as"):
        Warehouse(spark, warehouse.root, grain="day").table(
            "notes", by_time="time"
        ).read()
    assert to_multiset(warehouse.read("notes")) == to_multiset(EXISTING_ROWS)


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("notes")
