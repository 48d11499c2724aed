"""The monthly warehouse cycle, from a folder of CSV files to the tested revenue mart."""

from __future__ import annotations

from datetime import timedelta

from triplake.operators.checks import CheckReport
from triplake.plans.csv_loads import load_raw_tables
from triplake.plans.star_schema import StarSchema, build_star_schema
from triplake.plans.trip_fact import NO_LOOKBACK
from triplake.services import METERED
from triplake.sinks.table import Warehouse
from triplake.sources.dataset import LoadedDataset
from triplake.sources.landing import Landing


def run_cycle(
    landing: Landing, warehouse: Warehouse, lookback: timedelta = NO_LOOKBACK
) -> CheckReport:
    """Load new files, merge their trips into the fact table, refresh the mart and run data tests.

    The zone and payment lookup tables must already exist. Each step derives its pending work from
    persisted state, so the cycle is safe to rerun after an interruption or with no new files.
    """
    load_raw_tables(landing, warehouse, always=METERED)
    dataset = LoadedDataset(warehouse.spark, warehouse.root)
    return build_star_schema(dataset, StarSchema.open(warehouse), lookback=lookback)
