"""Copy trips into a table: as is, in evenly sized files, or partitioned by dropoff date."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.files import temporary_folder
from triplake.functions import casts
from triplake.interval import Interval
from triplake.services import Service
from triplake.session import map_concurrently, settings
from triplake.sinks.partitioning import PeriodPartitioning
from triplake.sinks.table import Snapshot, Table, Warehouse
from triplake.sources.parquet_files import read_union_by_name

log = logging.getLogger(__name__)

# Maximum number of files to keep open in one task and to write concurrently, one job per file.
_LOW_FILE_COUNT = 8
_FILE = "_file"


@dataclass(frozen=True)
class RowCounts:
    read: int
    written: int


def replace_from_parquet(table: Table, *source_paths: str) -> RowCounts:
    """Overwrite the table's data and schema from Parquet files or directories.

    Multiple sources are unioned by column name.
    """
    source_df = read_union_by_name(table.spark, source_paths)
    snapshot = table.replace(source_df)
    counts = RowCounts(read=source_df.count(), written=snapshot.read().count())
    log.info("read %d rows and wrote %d to %s", counts.read, counts.written, table.path)
    return counts


def rewrite_evenly(df: DataFrame, table: Table, file_count: int = 4) -> None:
    """Overwrite the table, distributing the rows round-robin across ``file_count`` files.

    One task writes each file, so with few files each task processes a large fraction of the data.
    In that case the rows are staged as temporary Parquet, which is about a third the size of a
    shuffle, and streamed from there into the output files.
    """
    if file_count < 1:
        raise ValueError("a copy needs at least one file")
    if file_count > _LOW_FILE_COUNT:
        table.replace(df.repartition(file_count))
        return
    spark = table.spark
    row_index = F.monotonically_increasing_id() + F.spark_partition_id()
    assigned_df = df.withColumn(_FILE, row_index % file_count)
    with temporary_folder(spark) as temp_dir:
        # Allow one extra writer so tasks do not fall back to sorting rows by output file.
        with settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(file_count + 1)}
        ):
            assigned_df.write.partitionBy(_FILE).parquet(temp_dir)
        staged_df = spark.read.schema(assigned_df.schema).parquet(temp_dir)
        file_dfs = [
            staged_df.filter(F.col(_FILE) == i).drop(_FILE) for i in range(file_count)
        ]
        snapshots = map_concurrently(
            spark, lambda file_df: table.write(file_df.coalesce(1)), file_dfs
        )
    table.publish(Snapshot.union(snapshots))


class TripsByDropoffDate:
    """A metered service's raw trips, partitioned by dropoff date and clustered by vendor.

    Reads require a date range to prevent accidental full table scans.
    """

    def __init__(self, warehouse: Warehouse, service: Service) -> None:
        path = warehouse.path(f"{service.name}_by_dropoff_date")
        self._days = PeriodPartitioning(
            service.raw_time("dropoff"), grain="day", name="dropoff_date"
        )
        self._table = Table(
            warehouse.spark, path, self._days, ["vendorid"], keeps_repeats=True
        )

    def replace(self, trips_df: DataFrame) -> None:
        self._table.replace(trips_df)

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read trips dropped off from ``first`` to ``last``, scanning only those partitions."""
        if first is None or last is None:
            raise ValueError(
                "this table can only be read with a first and a last dropoff date"
            )
        return self._with_date(self._table.read(Interval.of_days(first, last)))

    def inventory(self) -> DataFrame:
        """Return row counts and revenue by dropoff date and vendor for source reconciliation."""
        return (
            self._with_date(self._table.read())
            .groupBy(self._days.name, "vendorid")
            .agg(
                F.count("*").alias("row_count"),
                F.sum(F.expr(casts.amount("total_amount"))).alias("total_amount"),
            )
        )

    def _with_date(self, trips_df: DataFrame) -> DataFrame:
        return trips_df.withColumn(self._days.name, self._days.label())
