"""Insert-only loads: a row is inserted unless an earlier delivery contained the same row hash.

Existing rows are never updated. Duplicates within a delivery are kept, since distinct trips can have
identical values. Loading a delivery is idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake.files import Materializer, temporary_tables
from triplake.functions.columns import prevent_inlining
from triplake.functions.keys import surrogate_key, format_plain_decimal
from triplake.operators.joins import broadcast_if_small
from triplake.operators.ranking import first_rows_per_key
from triplake.operators.schemas import ColumnTypes, to_ddl, union_by_name
from triplake.plans.csv_loads import BY_FILE
from triplake.services import Service
from triplake.session import map_concurrently
from triplake.sinks.merges import insert_new_batches
from triplake.sinks.table import Snapshot, Table, Warehouse
from triplake.sources.csv_lines import (
    TRIP_FILE_COLUMNS,
    bad_lines,
    get_expected_columns,
    filter_valid_rows,
)
from triplake.sources.landing import Landing

log = logging.getLogger(__name__)

# The columns that make up unique_row_id, in hashing order.
ROW_HASH_COLUMNS = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "fare_amount",
    "trip_distance",
)
_ROW_ID = "unique_row_id"
_MERGE_KEY = [_ROW_ID]
_NUMERIC_HASH_COLUMNS = ("fare_amount", "trip_distance")
_STRING_ID_COLUMNS = ("vendorid", "ratecodeid", "pulocationid", "dolocationid")
_DELIVERY_KEY = ["extracted_at", "source_file"]

# A row with only a pickup time can hash the same as one with only a dropoff time. Partitioning by
# the first non-null timestamp keeps all rows with the same hash in the same partition.
_PARTITION_TIME_SQL = "coalesce(pickup_datetime, dropoff_datetime)"


def row_hash() -> Column:
    """Compute ``unique_row_id``. There is no delimiter, so zones (1, 23) and (12, 3) collide."""
    parts = (
        format_plain_decimal(name) if name in _NUMERIC_HASH_COLUMNS else name
        for name in ROW_HASH_COLUMNS
    )
    return surrogate_key(parts, "").alias(_ROW_ID)


@dataclass(frozen=True)
class FileLoadResult:
    """The result of loading one file. If ``bad_lines`` is nonzero, the whole file was rejected."""

    file_name: str
    rows_inserted: int
    bad_lines: int


def loaded_trips_table(warehouse: Warehouse, service: Service) -> Table:
    return warehouse.table(
        f"loaded_{service.name}", by_time=_PARTITION_TIME_SQL, keeps_repeats=True
    )


def load_rejects_table(warehouse: Warehouse, service: Service) -> Table:
    return Table(
        warehouse.spark, warehouse.path(f"load_rejects_{service.name}"), BY_FILE
    )


def load_month(
    landing: Landing, warehouse: Warehouse, service: Service, month: date
) -> FileLoadResult:
    """Load one monthly file of a metered service."""
    return load_months(landing, warehouse, service, [month])[0]


def load_months(
    landing: Landing, warehouse: Warehouse, service: Service, months: Sequence[date]
) -> list[FileLoadResult]:
    """Load a metered service's monthly files in chronological order.

    Each file is parsed into its own staging folder and then merged atomically. A file with any
    malformed line is rejected entirely: its malformed lines are written to
    ``load_rejects_<service>``, and the remaining files are still loaded.
    """
    if not service.metered:
        raise ValueError(f"{service.name} trips have no fare or distance to hash")
    spark = warehouse.spark
    table = loaded_trips_table(warehouse, service)
    columns = _loaded_table_columns(service)
    table.create_if_absent(StructType.fromDDL(to_ddl(columns)))

    def stage_file(name: str) -> Snapshot:
        # The generator expression also splits parsing and hashing into separate codegen methods.
        filename = prevent_inlining(F.lit(name.removesuffix(".gz")))
        lines = (
            landing.open([name])
            .parse(_STRING_ID_COLUMNS)
            .withColumn("filename", filename)
        )
        return table.write_grouped(lines.select("*", row_hash()))

    def drop_header(snapshot: Snapshot) -> Snapshot:
        # The header has no timestamp, so it is in the small null partition.
        null_partition = table.write_grouped(
            filter_valid_rows(snapshot.only({None}).read())
        )
        return (snapshot.without({None}) + null_partition).select(columns)

    file_names = sorted({service.file_name(month) for month in months})
    staged = dict(zip(file_names, map_concurrently(spark, stage_file, file_names)))
    bad_line_counts = _quarantine_bad_lines(
        staged, load_rejects_table(warehouse, service)
    )
    valid_files = [name for name in file_names if name not in bad_line_counts]
    batches = map_concurrently(
        spark, drop_header, [staged[name] for name in valid_files]
    )
    inserted = insert_new_batches(table, batches, _MERGE_KEY)
    insert_counts = dict(
        zip(
            valid_files,
            map_concurrently(spark, lambda batch: batch.read().count(), inserted),
        )
    )
    for name, count in insert_counts.items():
        log.info("%s added %d rows", name, count)
    return [
        FileLoadResult(name, insert_counts.get(name, 0), bad_line_counts.get(name, 0))
        for name in file_names
    ]


def backfilled_trips_table(warehouse: Warehouse, service: Service) -> Table:
    return warehouse.table(
        f"backfilled_{service.name}", by_time=_PARTITION_TIME_SQL, keeps_repeats=True
    )


def backfill(warehouse: Warehouse, history: Mapping[Service, DataFrame]) -> None:
    """Load every delivery in ``history`` that is not yet in the backfill log.

    This is equivalent to merging them sequentially by extraction time and file name. A row is
    inserted if and only if its delivery is the first to contain its hash, so a single pass over
    the history handles any number of deliveries.
    """
    with temporary_tables(warehouse.spark) as materializer:
        map_concurrently(
            warehouse.spark,
            lambda service: _backfill_service(
                warehouse, service, history[service], materializer
            ),
            history,
        )


def read_backfill_log(warehouse: Warehouse, services: Sequence[Service]) -> DataFrame:
    """Return the rows read, rows inserted and cumulative table row count for each delivery."""
    cumulative_window = Window.partitionBy("taxi_type").orderBy(*_DELIVERY_KEY)
    log_entries = union_by_name(
        _backfill_log_table(warehouse, service).read() for service in services
    )
    return log_entries.withColumn(
        "table_rows", F.sum("rows_inserted").over(cumulative_window)
    )


def _loaded_table_columns(service: Service) -> ColumnTypes:
    """Return the loaded table's schema, with IDs as strings and without the airport fee."""
    source_columns = {
        name: "string" if name in _STRING_ID_COLUMNS else TRIP_FILE_COLUMNS[name]
        for name in get_expected_columns(service)
        if name != "airport_fee"
    }
    return {_ROW_ID: "string", "filename": "string", **source_columns}


def _quarantine_bad_lines(
    staged: Mapping[str, Snapshot], rejects_table: Table
) -> dict[str, int]:
    """Overwrite the staged files' quarantined lines and return their count per rejected file."""
    if not staged:
        return {}
    malformed_lines = bad_lines(Snapshot.union(staged.values()).read()).drop(
        _ROW_ID, "filename"
    )
    new_rejects = rejects_table.write(malformed_lines)
    rejects_table.publish(rejects_table.snapshot().without(staged) + new_rejects)
    counts = dict(new_rejects.read().groupBy("file_name").count().collect())
    for name, count in sorted(counts.items()):
        log.warning("%s is rejected: it has %d bad lines", name, count)
    return counts


def _backfill_log_table(warehouse: Warehouse, service: Service) -> Table:
    return warehouse.table(f"backfill_log_{service.name}")


def _backfill_service(
    warehouse: Warehouse,
    service: Service,
    history: DataFrame,
    materializer: Materializer,
) -> None:
    table = backfilled_trips_table(warehouse, service)
    log_table = _backfill_log_table(warehouse, service)
    deliveries = history.groupBy(*_DELIVERY_KEY).agg(F.count("*").alias("rows_read"))
    if log_table.exists():
        deliveries = deliveries.join(log_table.read(), _DELIVERY_KEY, "left_anti")
    pending = materializer(deliveries)
    # A range predicate on the file name lets the scans skip history that was already processed.
    min_file, max_file = pending.agg(F.min("source_file"), F.max("source_file")).first()
    in_pending_range = F.col("source_file").between(F.lit(min_file), F.lit(max_file))

    pending_rows = history.filter(in_pending_range).join(
        broadcast_if_small(pending), _DELIVERY_KEY, "left_semi"
    )
    hashed_rows = pending_rows.select(row_hash(), *history.columns)
    earliest_rows = first_rows_per_key(
        hashed_rows, _ROW_ID, _DELIVERY_KEY, part_of_key=F.expr(_PARTITION_TIME_SQL)
    )
    insert_new_batches(
        table, [table.write(earliest_rows, drawn_from=pending_rows)], _MERGE_KEY
    )

    # Count inserts from the table, so the log is correct even if a run failed just before logging.
    insert_counts = (
        table.read().filter(in_pending_range).groupBy(*_DELIVERY_KEY).count()
    )
    log_table.append(
        pending.join(insert_counts, _DELIVERY_KEY, "left").select(
            F.lit(service.name).alias("taxi_type"),
            "source_file",
            "extracted_at",
            "rows_read",
            F.coalesce("count", F.lit(0)).alias("rows_inserted"),
        )
    )
