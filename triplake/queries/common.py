"""Shared setup for the built-in queries: raw input, temporary warehouses and default dates."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from triplake.interval import Interval
from triplake.session import new_scratch_path
from triplake.sinks.table import Warehouse
from triplake.sources.dataset import Dataset

# Incremental jobs run twice: first as of this cutoff, then with everything extracted since.
FIRST_RUN_CUTOFF = datetime(2021, 3, 15)

REPORT_INTERVAL = Interval.of_days(date(2021, 1, 1), date(2025, 11, 30))


def get_raw_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return Dataset(spark, data_dir)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
