"""Small general-purpose column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return all_of(F.col(column).isNotNull() for column in columns)


def map_code_to_label(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Return the label for a code, or null if the code is unmapped."""
    return F.coalesce(
        *(F.when(as_column(code) == key, label) for key, label in labels.items())
    )


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, towards negative infinity."""
    return as_column(value) - F.pmod(as_column(value), F.lit(step))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    return F.least(F.greatest(as_column(value), F.lit(low)), F.lit(high))


def ratio_if_positive(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double; null unless ``denominator`` is positive."""
    denominator = as_column(denominator)
    return F.when(
        denominator > 0,
        as_column(numerator).cast("double") / denominator.cast("double"),
    )


def share_of_total(count_col: str, *partition_cols: str) -> Column:
    """Return each pre-aggregated row's share of the ``count_col`` total in its window partition."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition_cols))


def prevent_inlining(value: Column) -> Column:
    """Prevent an expensive expression from being inlined into each filter that uses its result.

    Catalyst pushes filters through a projection by duplicating the projected expression, but stops
    at a generator. Downstream operators also get their own codegen method, which keeps long plans
    within the JVM's compilation size limit. Use at most once per ``select``, with an alias.
    """
    return F.explode(F.array(value))
