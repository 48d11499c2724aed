"""Compute a global running maximum without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.session import materialize, get_shuffle_partitions


def with_preceding_max(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value_col`` of all preceding rows (null for the first row).

    ``order_by`` must be unique. Rows are evenly range-partitioned on it, even if its first column is
    skewed. Each partition is processed independently, seeded with the maximum of the preceding ones.

    Range partitioning scans ``df`` twice. Put expensive row-level work, such as deriving
    ``value_col``, in ``prepare``, which runs only once, after partitioning.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(num_partitions, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned = materialize(prepare(partitioned))

    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_maxima = (
        partitioned.groupBy("_range")
        .agg(F.max(value_col).alias("_peak"))
        .select("_range", F.max("_peak").over(preceding_ranges).alias("_carried"))
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Safe to broadcast: ``prefix_maxima`` has one row per shuffle partition regardless of data size.
    return (
        partitioned.repartitionById(num_partitions, "_range")
        .join(F.broadcast(prefix_maxima), "_range")
        .withColumn(
            output_col, F.greatest(F.max(value_col).over(preceding_rows), "_carried")
        )
        .drop("_range", "_carried")
    )
