"""Classes for declaring subcommands, and shared CLI options."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from triplake.plans.star_schema import TARGETS
from triplake.services import ALL_SERVICES, Service
from triplake.sinks.partitioning import GRAINS
from triplake.sinks.table import Warehouse
from triplake.sources.dataset import Dataset, LoadedDataset
from triplake.sources.landing import Landing


class Option:
    """A CLI option, stored as the arguments to an ``add_argument`` call."""

    def __init__(self, flag: str, description: str, **settings: object) -> None:
        self.flag = flag
        self.settings = {"help": description, **settings}


WAREHOUSE = (
    Option("--warehouse", "folder of the stored tables", required=True),
    Option(
        "--grain",
        "period that partitions the trip tables",
        choices=GRAINS,
        default="month",
    ),
)
DAYS = (
    Option(
        "--start", "first day, as YYYY-MM-DD", type=date.fromisoformat, required=True
    ),
    Option("--end", "last day, included", type=date.fromisoformat, required=True),
)
DATA = Option("--data", "folder of raw Parquet tables", required=True)
DATA_OR_LOADED = Option(
    "--data", "folder of raw Parquet tables (default: the loaded ones)"
)
LANDING = Option("--landing", "folder of monthly CSV files", required=True)
TARGET = Option(
    "--target", "which copy of the star schema", choices=TARGETS, default="prod"
)
FULL_REFRESH = Option("--full-refresh", "start the tables afresh", action="store_true")


def make_services_option(services: tuple[Service, ...] = ALL_SERVICES) -> Option:
    names = [service.name for service in services]
    return Option(
        "--services", "default: all of these", nargs="+", choices=names, default=names
    )


@dataclass(frozen=True)
class Call:
    """Parsed ``options`` for one invocation, and the resources resolved from the shared options."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.options.grain)

    @property
    def data(self) -> Dataset:
        if self.options.data:
            return Dataset(self.spark, self.options.data)
        return LoadedDataset(self.spark, self.options.warehouse)

    @property
    def landing(self) -> Landing:
        return Landing(self.spark, self.options.landing)

    @property
    def services(self) -> list[Service]:
        return [
            service for service in ALL_SERVICES if service.name in self.options.services
        ]


class Command:
    """A subcommand that takes its name and help text from its handler's name and docstring.

    The handler may return ``False`` to signal failure.
    """

    def __init__(
        self, handler: Callable[[Call], bool | None], *options: Option
    ) -> None:
        self.name = handler.__name__.replace("_", "-")
        self.run = handler
        self._options = options

    def add_to(self, subparsers: argparse._SubParsersAction) -> None:
        help_text = self.run.__doc__
        parser = subparsers.add_parser(self.name, help=help_text, description=help_text)
        for option in self._options:
            parser.add_argument(option.flag, **option.settings)
        parser.set_defaults(command=self)
