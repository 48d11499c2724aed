"""Load the zone and payment lookup tables from CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from triplake.operators import checks
from triplake.operators.checks import Check, CheckReport, run_checks
from triplake.operators.schemas import ColumnTypes, union_by_name
from triplake.plans.dimensions import zone_dimension
from triplake.session import map_concurrently
from triplake.sinks.table import Warehouse
from triplake.sources.lookup_files import read_lookup_csv

ZONE_DIMENSION = "zone_dimension"


@dataclass(frozen=True)
class LookupSpec:
    """A lookup's schema. The first column is the primary key; ``required`` columns are non-null."""

    name: str
    columns: ColumnTypes
    required: tuple[str, ...] = ()

    def csv_path(self, folder: str) -> str:
        return f"{folder}/{self.name}.csv"

    def checks(self) -> list[Check]:
        key_column = next(iter(self.columns))
        return [*checks.primary_key(key_column), *map(checks.not_null, self.required)]


ZONES = LookupSpec(
    "taxi_zones",
    {
        "locationid": "bigint",
        "borough": "string",
        "zone": "string",
        "service_zone": "string",
    },
)
PAYMENT_DESCRIPTIONS = LookupSpec(
    "payment_descriptions", {"payment_type": "bigint", "description": "string"}
)
PAYMENT_NAMES = LookupSpec(
    "payment_names",
    {"payment_type_id": "bigint", "payment_type_name": "string"},
    required=("payment_type_name",),
)
LOOKUPS = (ZONES, PAYMENT_DESCRIPTIONS, PAYMENT_NAMES)


class InvalidLookupError(ValueError):
    """Raised when a lookup file fails its data quality checks."""


def load_lookups(
    folder: str, warehouse: Warehouse, null_values: Sequence[str] = ()
) -> None:
    """Overwrite the three lookup tables and the zone dimension from ``<folder>/<lookup>.csv``.

    A duplicate join key would fan out every matching trip, so nothing is written unless all files
    pass their checks.
    """
    spark = warehouse.spark
    lookup_dfs: dict[str, DataFrame] = {
        lookup.name: read_lookup_csv(
            spark, lookup.csv_path(folder), lookup.columns, null_values
        )
        for lookup in LOOKUPS
    }
    report = CheckReport.of(
        union_by_name(
            run_checks(lookup.name, lookup_dfs[lookup.name], lookup.checks())
            for lookup in LOOKUPS
        )
    )
    if not report.passed:
        raise InvalidLookupError(
            f"the lookups in {folder} fail their checks: {report.failed}"
        )
    lookup_dfs[ZONE_DIMENSION] = zone_dimension(lookup_dfs[ZONES.name])
    map_concurrently(
        spark, lambda name: warehouse.table(name).replace(lookup_dfs[name]), lookup_dfs
    )
