"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place deletes the old files before the new ones are written, so an
interrupted job loses data. Here every write goes to a new folder, and a versioned JSON manifest
then lists the folders that make up the table. Until that manifest exists, readers see the previous
version. Unaffected partitions are carried over by reference and never copied.

A table supports one writer at a time. Data written by earlier runs is never deleted;
``unused_folders`` lists what an operator may purge.
"""

from __future__ import annotations

import dataclasses
import json
import operator
import time
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake import files
from triplake.interval import Interval
from triplake.operators.schemas import merge_schemas
from triplake.operators.sizes import SALT, SkewedGroups
from triplake.session import materialize
from triplake.sinks.partitioning import (
    PeriodPartitioning,
    ValuePartitioning,
    PartitionLabel,
    collect_partition_labels,
)

# Spark's folder label for a null partition value.
_NULL_LABEL = "__HIVE_DEFAULT_PARTITION__"

# Periods are hashed into this many shuffle partitions to keep collisions rare.
_PERIOD_SLOTS = 1024

MAX_FOLDERS_PER_PARTITION = 64


@dataclass(frozen=True)
class Snapshot:
    """A set of data folders under ``root`` and the schema used to read them.

    ``progress`` holds the writing job's checkpoint metadata. It is published atomically with the
    data, so the two are always consistent.
    """

    spark: SparkSession
    root: str
    schema: StructType
    folders: tuple[str, ...] = ()
    progress: Mapping[str, Any] = dataclasses.field(default_factory=dict)

    @staticmethod
    def union(snapshots: Iterable[Snapshot]) -> Snapshot:
        return reduce(operator.add, snapshots)

    @property
    def partitions(self) -> set[PartitionLabel]:
        return {_parse_partition_label(folder) for folder in self.folders}

    def only(self, partitions: Collection[PartitionLabel]) -> Snapshot:
        folders = tuple(
            folder
            for folder in self.folders
            if _parse_partition_label(folder) in partitions
        )
        return dataclasses.replace(self, folders=folders)

    def without(self, partitions: Collection[PartitionLabel]) -> Snapshot:
        return self.only(self.partitions.difference(partitions))

    def select(self, columns: Iterable[str]) -> Snapshot:
        return dataclasses.replace(
            self, schema=StructType([self.schema[name] for name in columns])
        )

    def noting(self, progress: Mapping[str, Any]) -> Snapshot:
        return dataclasses.replace(self, progress=progress)

    def __add__(self, other: Snapshot) -> Snapshot:
        """Union two snapshots and merge their schemas. Missing columns are read as null."""
        schema = merge_schemas(self.schema, other.schema)
        return dataclasses.replace(
            self, schema=schema, folders=self.folders + other.folders
        )

    def read(self) -> DataFrame:
        paths = (f"{self.root}/{folder}" for folder in self.folders)
        return self.spark.read.schema(self.schema).parquet(*paths)


class Table:
    """A versioned table stored at ``path``. Within each file, rows are sorted by ``cluster_by``.

    ``keeps_repeats`` marks a table that retains duplicates, which enables skew detection on write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: PeriodPartitioning | ValuePartitioning | None = None,
        cluster_by: Sequence[str] = (),
        keeps_repeats: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partitioning = partitioning
        self.cluster_by = tuple(cluster_by)
        self.keeps_repeats = keeps_repeats
        self._data = f"{self.path}/data"
        self._known_version = 0
        self._unused_since: dict[files.UniqueDirectory, float | None] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table using the partitioning recorded in its latest manifest."""
        table = cls(spark, path)
        if spec := table._newest()["partitioning"]:
            table.partitioning = (
                PeriodPartitioning if "grain" in spec else ValuePartitioning
            )(**spec)
        return table

    def exists(self) -> bool:
        return self._version() > 0

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, which has no columns or folders if the table is missing."""
        return (
            self._stored()
            if self.exists()
            else Snapshot(self.spark, self._data, StructType())
        )

    def resumable(self, progress_key: str) -> Snapshot:
        """Return the current snapshot if a job can resume from it, otherwise an empty one.

        Its partitioning must match this table's, and its progress must contain ``progress_key``.
        """
        if self.exists() and self._newest()["partitioning"] == self._layout():
            if progress_key in (current := self._stored()).progress:
                return current
        return Snapshot(self.spark, self._data, StructType())

    def read(self, interval: Interval | None = None) -> DataFrame:
        """Read all rows, or only those in ``interval``, pruning partitions before listing files."""
        current = self._stored()
        if interval is None:
            return current.read()
        pruned = current.only(self.partitioning.touched(current.partitions, interval))
        return pruned.read().filter(interval.holds(self.partitioning.time))

    def label(self) -> Column:
        """Return each row's partition label as a string column."""
        return (self.partitioning.label() if self.partitioning else F.lit(None)).cast(
            "string"
        )

    def partitions_of(self, rows: DataFrame) -> set[PartitionLabel]:
        """Return the distinct partition labels of ``rows``."""
        return collect_partition_labels(rows.select(self.label()))

    def period(self) -> Column | None:
        """Return the period expression, if any, to group rows by for a shuffle-free write."""
        return (
            self.partitioning.label()
            if isinstance(self.partitioning, PeriodPartitioning)
            else None
        )

    def write(
        self,
        rows: DataFrame,
        drawn_from: DataFrame | None = None,
        *,
        grouped: bool = False,
    ) -> Snapshot:
        """Write rows in the table's layout. They are not visible to readers until published.

        Unless already ``grouped`` by :meth:`period`, rows are first repartitioned by period, with
        large periods split across tasks. If ``rows`` is expensive to compute, pass its source
        DataFrame as ``drawn_from`` to run skew detection on that instead.
        """
        if grouped or (period := self.period()) is None:
            return self.write_grouped(rows)
        df = rows.withColumn("_period", period)
        if self.keeps_repeats and (
            skewed_groups := SkewedGroups.find(drawn_from or rows, [period])
        ):
            df = skewed_groups.salted(df, [period]).repartition(
                2 * skewed_groups.tasks, "_period", SALT
            )
        else:
            # Unlike repartition, rebalance splits large periods and coalesces small ones.
            df = df.hint("rebalance", _PERIOD_SLOTS, "_period")
        return self.write_grouped(df.drop("_period", SALT))

    def write_grouped(self, rows: DataFrame) -> Snapshot:
        """Like :meth:`write`, but without a shuffle. Each task should hold only a few periods."""
        folder = self._new_folder()
        partitioning = self.partitioning
        partition_cols = [partitioning.name] if partitioning else []
        df = (
            rows.select("*", partitioning.label().alias(partitioning.name))
            if partitioning
            else rows
        )
        if self.cluster_by:
            df = df.sortWithinPartitions(*partition_cols, *self.cluster_by)
        df.write.partitionBy(*partition_cols).parquet(folder.path)
        folders = (
            self._partition_folders(folder.name) if partitioning else (folder.name,)
        )
        return Snapshot(self.spark, self._data, rows.schema, folders)

    def set_aside(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result. Its files are purged like superseded table data."""
        return materialize(rows, self._new_folder().path)

    def publish(self, snapshot: Snapshot) -> None:
        """Atomically commit the snapshot as the table's next version."""
        manifest = {
            "partitioning": self._layout(),
            "schema": snapshot.schema.jsonValue(),
            "folders": snapshot.folders,
            "progress": snapshot.progress,
        }
        files.create_file_atomically(
            self.spark, self._version_file(self._version() + 1), json.dumps(manifest)
        )

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists():
            self.publish(Snapshot(self.spark, self._data, schema))

    def replace(self, rows: DataFrame, *, grouped: bool = False) -> Snapshot:
        """Overwrite the table's data and schema. ``rows`` may be derived from the table itself."""
        staged = self.write(rows, grouped=grouped)
        self.publish(staged)
        return staged

    def append(self, rows: DataFrame, *, grouped: bool = False) -> Snapshot:
        """Append rows, adding any new columns to the schema, and return the appended snapshot."""
        staged = self.write(rows, grouped=grouped)
        self.add(staged)
        return staged

    def add(self, staged: Snapshot) -> None:
        self.publish(self.snapshot() + staged)

    def compact(self, max_folders: int = MAX_FOLDERS_PER_PARTITION) -> None:
        """Rewrite partitions fragmented by small appends into more than ``max_folders`` folders."""
        current = self.snapshot()
        folder_counts = Counter(map(_parse_partition_label, current.folders))
        if fragmented := {
            label for label, count in folder_counts.items() if count > max_folders
        }:
            self.publish(
                current.without(fragmented)
                + self.write(current.only(fragmented).read())
            )

    def discard_own_superseded(self, grace: timedelta) -> None:
        """Delete folders written by this instance that have been unreferenced for ``grace``.

        Call this between commits. The grace period lets queries on older versions finish.
        """
        referenced = _get_write_folders(self.snapshot())
        now = time.monotonic()
        for folder in [
            folder for folder in self._unused_since if folder.name not in referenced
        ]:
            unused_since = self._unused_since[folder] = (
                self._unused_since[folder] or now
            )
            if now - unused_since >= grace.total_seconds():
                folder.remove()
                del self._unused_since[folder]

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, which may be purged while no job uses the table."""
        current, all_folders = self.snapshot(), set()
        referenced = _get_write_folders(current) if self.partitioning else ()
        for write_folder in files.list_names(self.spark, self._data, missing_ok=True):
            all_folders.update(
                self._partition_folders(write_folder)
                if write_folder in referenced
                else [write_folder]
            )
        return [
            f"{self._data}/{folder}"
            for folder in sorted(all_folders.difference(current.folders))
        ]

    def _new_folder(self) -> files.UniqueDirectory:
        folder = files.UniqueDirectory(self.spark, self._data)
        self._unused_since[folder] = None
        return folder

    def _partition_folders(self, write_folder: str) -> tuple[str, ...]:
        names = files.list_names(self.spark, f"{self._data}/{write_folder}")
        return tuple(f"{write_folder}/{name}" for name in names)

    def _stored(self) -> Snapshot:
        manifest = self._newest()
        if manifest["partitioning"] != self._layout():
            raise ValueError(
                f"{self.path} is partitioned as {manifest['partitioning']}, not as {self._layout()}"
            )
        schema = StructType.fromJson(manifest["schema"])
        folders = tuple(manifest["folders"])
        progress = manifest.get("progress", {})
        return Snapshot(self.spark, self._data, schema, folders, progress)

    def _newest(self) -> dict:
        if not (version := self._version()):
            raise FileNotFoundError(f"there is no table at {self.path}")
        return json.loads(
            files.read_first_line(self.spark, self._version_file(version))
        )

    def _layout(self) -> dict[str, str] | None:
        return dataclasses.asdict(self.partitioning) if self.partitioning else None

    def _version(self) -> int:
        """Return the latest version number. Versions are consecutive, starting at 1."""
        pattern = f"{self.path}/versions/[0-9]*.json"
        version = self._known_version or files.count_glob_matches(self.spark, pattern)
        while files.exists(self.spark, self._version_file(version + 1)):
            version += 1
        self._known_version = version
        return version

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table written by Spark's built-in file sink, with its schema stored next to ``data``."""

    spark: SparkSession
    path: str

    @property
    def data(self) -> str:
        return f"{self.path}/data"

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/schema.json")

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists():
            files.make_directory(self.spark, self.data)
            files.create_file_atomically(
                self.spark, f"{self.path}/schema.json", schema.json()
            )

    def read(self) -> DataFrame:
        schema_json = json.loads(
            files.read_first_line(self.spark, f"{self.path}/schema.json")
        )
        schema = StructType.fromJson(schema_json)
        return self.spark.read.schema(schema).parquet(self.data).select(*schema.names)


@dataclass(frozen=True)
class Warehouse:
    """A folder of named tables.

    ``grain`` is the partition granularity of trip-level tables, and therefore the smallest unit
    that a merge or an interval run rewrites. Use ``"day"`` once a day's trips fill whole files.
    """

    spark: SparkSession
    root: str
    grain: str = "month"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(
        self,
        name: str,
        by_time: str | None = None,
        grain: str | None = None,
        keeps_repeats: bool = False,
    ) -> Table:
        """Return the named table, time-partitioned on the ``by_time`` expression if given."""
        partitioning = (
            PeriodPartitioning(by_time, grain or self.grain) if by_time else None
        )
        return Table(
            self.spark, self.path(name), partitioning, keeps_repeats=keeps_repeats
        )

    def appended(self, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a versioned table with any partitioning, or a stream's append-only output."""
        if (append_only_table := self.appended(name)).exists():
            return append_only_table.read()
        return Table.open(self.spark, self.path(name)).read()

    def table_names(self) -> list[str]:
        names = files.list_names(self.spark, self.root, missing_ok=True)
        return [
            name
            for name in names
            if self.table(name).exists() or self.appended(name).exists()
        ]

    def publish_views(self) -> None:
        """Register each table's current contents as a temporary view with the same name."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(f"`{name}`")

    def section(self, name: str) -> Warehouse:
        """Return a warehouse rooted at the named subfolder, with its own table namespace."""
        return dataclasses.replace(self, root=self.path(name))


def _parse_partition_label(folder: str) -> PartitionLabel:
    label = unquote(folder.partition("=")[2])
    return None if label in ("", _NULL_LABEL) else label


def _get_write_folders(snapshot: Snapshot) -> set[str]:
    return {folder.partition("/")[0] for folder in snapshot.folders}
