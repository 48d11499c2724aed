"""Raw source tables for the jobs: trips, lookups, messages and pages."""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.interval import Interval
from triplake.operators.schemas import union_by_name
from triplake.services import Service
from triplake.sinks.partitioning import PeriodPartitioning
from triplake.sinks.table import Table, Warehouse

# Matches the meter program prefix on yellow (tpep_) and green (lpep_) pickup and dropoff columns.
TIME_PREFIX = "^[tl]pep_"


def standard_name(column: str) -> str:
    """Lowercase a raw column name and strip its service prefix."""
    return re.sub(TIME_PREFIX, "", column.lower())


def with_standard_names(raw_df: DataFrame) -> DataFrame:
    return raw_df.toDF(*map(standard_name, raw_df.columns))


@dataclass(frozen=True)
class Dataset:
    """The raw tables in ``folder``, each a Parquet file or directory named ``<table>.parquet``.

    If ``extracted`` is set, trip tables are filtered to rows extracted in that interval, so a job
    can be run as of an earlier date.
    """

    spark: SparkSession
    folder: str
    extracted: Interval | None = None
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def extracted_before(self, cutoff: datetime) -> Dataset:
        return dataclasses.replace(self, extracted=Interval(datetime.min, cutoff))

    def extracted_since(self, cutoff: datetime) -> Dataset:
        return dataclasses.replace(self, extracted=Interval.since(cutoff))

    def recent(self, since: datetime) -> Dataset:
        """Return a view of the dataset that may prune trips picked up before ``since``."""
        return self

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def raw_trips(self, service: Service) -> DataFrame:
        """Return a service's trips with their source columns and values unchanged."""
        trips = self.table(service.table)
        return (
            trips.filter(self.extracted.holds("extracted_at"))
            if self.extracted
            else trips
        )

    def trips(self, service: Service) -> DataFrame:
        """Return a service's trips with standardized column names, such as ``pickup_datetime``."""
        return with_standard_names(self.raw_trips(service))

    def trips_by_service(self, services: Sequence[Service]) -> dict[Service, DataFrame]:
        return {service: self.trips(service) for service in services}

    def stacked_trips(self, services: Sequence[Service]) -> DataFrame:
        """Union the services' trips, keeping the columns whose name and type match across all.

        Adds ``taxi_type`` and ``operator`` (the vendor or dispatching base, as a string).
        """
        trips = self.trips_by_service(services)
        common_columns = set.intersection(*(set(df.dtypes) for df in trips.values()))
        return union_by_name(
            df.select(
                F.lit(service.name).alias("taxi_type"),
                F.col(service.operator).cast("string").alias("operator"),
                *(column[0] for column in df.dtypes if column in common_columns),
            )
            for service, df in trips.items()
        )

    @property
    def zones(self) -> DataFrame:
        return self.table("taxi_zones")

    @property
    def payment_descriptions(self) -> DataFrame:
        return self.table("payment_descriptions")

    @property
    def payment_names(self) -> DataFrame:
        return self.table("payment_names")

    def _open(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


@dataclass(frozen=True)
class LoadedDataset(Dataset):
    """The raw tables loaded into the warehouse at ``folder``.

    If ``pickups`` is set, tables partitioned by pickup period are pruned to that interval, so only
    the matching partition directories are listed.
    """

    pickups: Interval | None = None

    def recent(self, since: datetime) -> Dataset:
        return dataclasses.replace(self, pickups=Interval.since(since), _opened={})

    def _open(self, name: str) -> DataFrame:
        table = Table.open(self.spark, Warehouse(self.spark, self.folder).path(name))
        partitioning = table.partitioning
        is_pickup_partitioned = (
            isinstance(partitioning, PeriodPartitioning)
            and partitioning.time == "pickup_datetime"
        )
        return table.read(self.pickups if is_pickup_partitioned else None)
