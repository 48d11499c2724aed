"""Declarative data quality checks that count failures without modifying or dropping rows.

All row-level checks on a table share a single scan. Checks on the same key share a single shuffle
of only the key columns.
"""

from __future__ import annotations

import dataclasses
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from triplake.functions.times import moment, seconds_between
from triplake.operators.joins import join_lookup
from triplake.operators.schemas import union_by_name

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Check:
    """A named check on a column, with an aggregate expression that counts its ``failures``.

    If ``key`` is set, the aggregate runs over one row per distinct key, with that key's row count
    in ``_copies``. ``prepare`` adds any columns the aggregate needs and must preserve the rows.
    """

    name: str
    column: str
    failures: Column
    key: tuple[str, ...] = ()
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def named(self, name: str) -> Check:
        return dataclasses.replace(self, name=name)


def custom_check(name: str, column: str, failure_condition: str) -> Check:
    """Build a check that fails rows where the SQL ``failure_condition`` is true. Null passes."""
    return Check(name, column, F.expr(f"count_if({failure_condition})"))


def not_null(column: str) -> Check:
    return custom_check("not_null", column, f"{column} IS NULL")


def accepted_values(column: str, values: Sequence[object]) -> Check:
    return Check("accepted_values", column, F.count_if(~F.col(column).isin(*values)))


def non_negative(column: str) -> Check:
    return custom_check("non_negative", column, f"{column} < 0")


def positive(column: str) -> Check:
    return custom_check("positive", column, f"{column} <= 0")


def not_before(column: str, start_col: str) -> Check:
    return custom_check("time_order", column, f"{column} < {start_col}")


def relationships(column: str, parent: DataFrame, key: str) -> Check:
    """Check referential integrity: count rows whose non-null foreign key is not in ``parent``."""
    match_col = f"_{column}_found"

    def join_parent(df: DataFrame) -> DataFrame:
        return join_lookup(
            df, column, parent.select(key).distinct(), key, {match_col: key}
        )

    orphan_count = F.expr(f"count_if({column} IS NOT NULL AND {match_col} IS NULL)")
    return Check("relationships", column, orphan_count, prepare=join_parent)


def unique(column: str) -> Check:
    """Build a check that counts the non-null values occurring more than once."""
    duplicate_count = F.expr(f"count_if({column} IS NOT NULL AND _copies > 1)")
    return Check("unique", column, duplicate_count, key=(column,))


def unique_combination(*columns: str) -> Check:
    """Build a check that counts duplicated value combinations, treating nulls as equal."""
    duplicate_count = F.expr("count_if(_copies > 1)")
    return Check("unique_combination", ",".join(columns), duplicate_count, key=columns)


def no_duplicates_or_nulls(column: str) -> Check:
    """Build a check whose failure count is total rows minus distinct non-null values."""
    excess_count = F.expr(f"coalesce(sum(_copies), 0) - count({column})")
    return Check("no_surplus_rows", column, excess_count, key=(column,))


def primary_key(*columns: str) -> list[Check]:
    """Build checks that the columns are non-null and together uniquely identify a row."""
    unique_check = (
        unique(*columns) if len(columns) == 1 else unique_combination(*columns)
    )
    return [unique_check, *map(not_null, columns)]


def run_checks(table_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: ``table_name, check_name, column_name, failures, passed``."""
    checks_by_key = defaultdict(list)
    for check in checks:
        checks_by_key[check.key].append(check)

    def build_input(key: tuple[str, ...]) -> DataFrame:
        return df.groupBy(*key).agg(F.expr("count(*) AS _copies")) if key else df

    results = union_by_name(
        _count_failures(build_input(key), group) for key, group in checks_by_key.items()
    )
    result_cols = ("check_name", "column_name", "failures", "passed")
    return results.select(F.lit(table_name).alias("table_name"), *result_cols)


def run_checks_per_group(
    df: DataFrame, group_cols: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per group and check: ``check_name, rows_checked, failures, passed``."""
    if any(check.key for check in checks):
        raise ValueError("uniqueness is checked over a whole table, not per group")
    result_cols = ("check_name", "rows_checked", "failures", "passed")
    return _count_failures(df, checks, group_cols).select(*group_cols, *result_cols)


@dataclass(frozen=True)
class CheckReport:
    """Check results, together with the collected rows of the failed checks."""

    results: DataFrame
    failed: tuple[Row, ...]

    @classmethod
    def of(cls, results: DataFrame) -> CheckReport:
        """Evaluate the results of :func:`run_checks` and log each failed check."""
        failed = tuple(results.filter("NOT passed").collect())
        for check in failed:
            log.warning(
                "%s.%s fails %s: %d",
                check.table_name,
                check.column_name,
                check.check_name,
                check.failures,
            )
        return cls(results, failed)

    @classmethod
    def combined(cls, reports: Sequence[CheckReport]) -> CheckReport:
        failed = tuple(check for report in reports for check in report.failed)
        return cls(union_by_name(report.results for report in reports), failed)

    @property
    def passed(self) -> bool:
        return not self.failed


def check_freshness(
    df: DataFrame,
    loaded_at_col: str,
    as_of: Sequence[datetime],
    warn_after: timedelta,
    error_after: timedelta,
) -> DataFrame:
    """Return ``max_loaded_at``, ``age_hours`` and a pass/warn/error status per ``as_of`` time."""
    age_seconds = seconds_between("max_loaded_at", "as_of")
    status = (
        F.when(age_seconds <= warn_after.total_seconds(), "pass")
        .when(age_seconds <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return (
        df.agg(F.max(loaded_at_col).alias("max_loaded_at"))
        .select(F.explode(F.array(*map(moment, as_of))).alias("as_of"), "max_loaded_at")
        .select("*", (age_seconds / 3600).alias("age_hours"), status.alias("status"))
    )


def _count_failures(
    df: DataFrame, checks: Sequence[Check], group_cols: Sequence[str] = ()
) -> DataFrame:
    for check in checks:
        df = check.prepare(df) if check.prepare else df
    failures = F.array(*(check.failures for check in checks)).alias("failures")
    labels = {
        "check_name": F.lit([check.name for check in checks]),
        "column_name": F.lit([check.column for check in checks]),
    }
    unpivot_expr = "inline_outer(arrays_zip(check_name, column_name, failures))"
    return (
        df.groupBy(*group_cols)
        .agg(F.expr("count(*) AS rows_checked"), failures)
        .withColumns(labels)
        .selectExpr(*group_cols, "rows_checked", unpivot_expr)
        .selectExpr("*", "failures = 0 AS passed")
    )
