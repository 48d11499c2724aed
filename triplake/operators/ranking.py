"""Deduplication, top-N selection and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.files import Materializer
from triplake.functions.columns import ColumnOrName, as_column
from triplake.operators.joins import skew_safe_join
from triplake.operators.sizes import SALT, SkewedGroups, max_rows_per_sorted_split
from triplake.session import materialize

_GROUP = "_group"


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    greatest: Sequence[ColumnOrName] = (),
    columns: Sequence[str] | None = None,
    group_by: Column | None = None,
) -> DataFrame:
    """Keep the top row per key, ordering by the ``greatest`` columns or expressions, descending.

    Ties are broken by the greatest values of the remaining columns, taken in alphabetical order, so
    the result is independent of input order and task retries. Nulls rank lowest, and null keys are
    treated as equal. Partial aggregation means each task shuffles only one row per key, regardless
    of skew. This is fastest when the highest-cardinality key column comes first.

    ``columns`` selects the output columns. Tie-breakers after the last output column cannot affect
    the result, so they are neither read nor shuffled.

    ``group_by`` must be functionally dependent on the key, such as a table's period. The shuffle
    then also clusters the output by that value, so it can be written without a second shuffle. In
    this mode, only skewed keys are deduplicated before the shuffle.
    """
    columns = list(columns or df.columns)
    if group_by is not None:
        df = _repartition_by_group(df, key, greatest, group_by)
        key = [*key, _GROUP, SALT]
    rank_cols = [
        col if isinstance(col, str) else f"_rank_{i}" for i, col in enumerate(greatest)
    ]
    order_by = [*rank_cols, *sorted(set(df.columns) - {*key, *rank_cols})]
    while order_by and order_by[-1] not in columns:
        order_by.pop()
    if not order_by:
        return df.select(*key).distinct().select(*columns)
    ranked = df.withColumns(dict(zip(rank_cols, map(as_column, greatest))))
    deduplicated = ranked.groupBy(*key).agg(F.max(F.struct(*order_by)).alias("_best"))
    return deduplicated.select(*key, "_best.*").select(*columns)


def first_rows_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    part_of_key: ColumnOrName | None = None,
    checkpoint: Materializer = materialize,
) -> DataFrame:
    """Return all rows tied for the lowest ``order_by`` value within each non-null ``key``.

    Skewed keys are salted across tasks, so their minimum is precomputed in a separate aggregation
    and stored with ``checkpoint``. If the key is expensive to compute, pass a cheaper
    ``part_of_key`` to use for skew detection.
    """
    sort_key = F.struct(*order_by)
    partition_cols = [key]
    candidates = df
    skew_cols = [key if part_of_key is None else part_of_key]
    if skewed_keys := SkewedGroups.find(df, skew_cols):
        min_per_key = (
            df.filter(skewed_keys.include(skew_cols))
            .groupBy(key)
            .agg(F.min(sort_key).alias("_first"))
        )
        joined = skew_safe_join(df, checkpoint(min_per_key), [key], "left")
        filtered = joined.filter(
            F.col("_first").isNull() | (sort_key == F.col("_first"))
        )
        candidates = skewed_keys.salted(filtered, skew_cols)
        partition_cols = [key, SALT]
    with_min = candidates.withColumn(
        "_first", F.min(sort_key).over(Window.partitionBy(*partition_cols))
    )
    return with_min.filter(sort_key == F.col("_first")).select(*df.columns)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``), so even a
    heavily skewed group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows overall, numbered from 1, without a full sort."""
    return with_row_number(df.orderBy(*order_by).limit(n), order_by, rank_col)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Number rows from 1 in a single task. Use only for small inputs, such as one row per zone."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def _repartition_by_group(
    df: DataFrame,
    key: Sequence[str],
    greatest: Sequence[ColumnOrName],
    group_by: Column,
) -> DataFrame:
    """Repartition by group, spreading the keys of large groups across several partitions.

    Each task sorts its rows once to deduplicate and again to write. Partition size is therefore
    bounded, so more data produces more tasks rather than larger ones.
    """
    large_groups, skewed_keys = SkewedGroups.find_each(
        df, [group_by], key, most_rows=max_rows_per_sorted_split(df)
    )
    if skewed_keys:
        is_skewed = skewed_keys.include(key)
        df = df.filter(~is_skewed).union(
            deduplicate_by_key(df.filter(is_skewed), key, greatest)
        )
    salted = df.withColumn(_GROUP, group_by).withColumn(
        SALT, large_groups.piece_of(key, [_GROUP])
    )
    if large_groups:
        return salted.repartition(2 * large_groups.tasks, _GROUP, SALT)
    return salted.repartition(_GROUP)
