"""Distributed sessionization that avoids processing a whole session in a single task.

Spark's ``session_window`` sends all events for a key to one task, and global sessions have only one
key. Here, events are pre-aggregated into cells: tumbling windows as long as the session gap. Events
in one cell always belong to the same session, so only its first and last timestamps matter, and the
number of cells per key per day is bounded regardless of event volume.

A cells DataFrame contains keys, additive measures, and the first and last event times in epoch
milliseconds (``first_ms`` and ``last_ms``). Sessions are returned with the same schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.columns import floor_to_multiple

CELLS_PER_BLOCK = 288


def sessionize_per_key(
    cells: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], gap_ms: int
) -> DataFrame:
    """Build sessions for each key. Inactivity longer than ``gap_ms`` starts a new session.

    Cells are first merged within time blocks. Only sessions at a block boundary can continue into
    another block, so only those (at most two per block) are merged across blocks in a second pass.
    """
    block_ms = gap_ms * CELLS_PER_BLOCK
    with_block = cells.withColumn("block", floor_to_multiple("first_ms", block_ms))
    partial_sessions = _merge_spans(with_block, [*keys, "block"], sum_cols, gap_ms)
    is_complete = (F.col("first_ms") >= F.col("block") + gap_ms) & (
        F.col("last_ms") + gap_ms < F.col("block") + block_ms
    )
    regrouped = partial_sessions.withColumn(
        "block", F.when(is_complete, F.col("block"))
    )
    return _merge_spans(regrouped, [*keys, "block"], sum_cols, gap_ms).drop("block")


def sessionize_globally(
    cells: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], gap_ms: int
) -> DataFrame:
    """Build sessions across all keys, returning one row per session and active key."""
    with_cell = cells.withColumn("cell", floor_to_multiple("first_ms", gap_ms))
    timeline = with_cell.groupBy("cell").agg(*_time_bound_aggs())
    sessions = sessionize_per_key(timeline, [], [], gap_ms)

    # Sessions contain no empty cells, so exploding them yields exactly one row per timeline row.
    first_cell = floor_to_multiple("first_ms", gap_ms)
    last_cell = floor_to_multiple("last_ms", gap_ms)
    block_ms = gap_ms * CELLS_PER_BLOCK
    block_end = F.least(F.col("block") + (block_ms - gap_ms), last_cell)
    cell_to_session = sessions.withColumn(
        "block", _explode_range(first_cell, last_cell, block_ms)
    ).withColumn("cell", _explode_range(F.col("block"), block_end, gap_ms))
    return (
        with_cell.drop("first_ms", "last_ms")
        .join(cell_to_session, "cell")
        .groupBy(*keys, "first_ms", "last_ms")
        .agg(*_sum_aggs(sum_cols))
    )


def _merge_spans(
    spans: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str], gap_ms: int
) -> DataFrame:
    """Merge spans at most ``gap_ms`` apart within each group. A group's spans must not overlap."""
    window = Window.partitionBy(*group_cols).orderBy("first_ms")
    is_within_gap = F.col("first_ms") - F.lag("last_ms").over(window) <= gap_ms
    session_start = F.when(is_within_gap, None).otherwise(F.col("first_ms"))
    return (
        spans.withColumn("opening", session_start)
        .withColumn("opening", F.max("opening").over(window))
        .groupBy(*group_cols, "opening")
        .agg(*_time_bound_aggs(), *_sum_aggs(sum_cols))
        .drop("opening")
    )


def _time_bound_aggs() -> list[Column]:
    return [F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")]


def _sum_aggs(sum_cols: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in sum_cols]


def _explode_range(first: Column, last: Column, step: int) -> Column:
    return F.explode(F.sequence(first, last, F.lit(step).cast("bigint")))
