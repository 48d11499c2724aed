"""Persist data quality check results to a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from triplake.operators.checks import CheckReport
from triplake.session import map_concurrently
from triplake.sinks.table import Snapshot, Table


def record_checks(table: Table, result_dfs: Sequence[DataFrame]) -> CheckReport:
    """Evaluate several tables' checks concurrently and overwrite ``table`` with the results."""
    return publish_checks(table, evaluate_checks(table, result_dfs))


def evaluate_checks(table: Table, result_dfs: Sequence[DataFrame]) -> Snapshot:
    """Write several tables' check results concurrently. They are not visible until published."""
    return Snapshot.union(map_concurrently(table.spark, table.write, result_dfs))


def publish_checks(table: Table, *snapshots: Snapshot) -> CheckReport:
    table.publish(Snapshot.union(snapshots))
    return CheckReport.of(table.read())
