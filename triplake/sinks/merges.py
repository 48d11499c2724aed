"""Incremental write strategies: merge by key, insert-only and time interval overwrite.

Each strategy writes the batch first, so the batch is computed once and its folders identify the
affected partitions. Only those partitions of the table are read, and the result is published
atomically: an interrupted merge leaves the table unchanged and can be retried.

Key comparisons are null-safe. A key must determine its partition, for example by including the
table's partition timestamp.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake import files
from triplake.interval import Interval
from triplake.operators.joins import flag_matches, intersect_keys, semi_join, anti_join
from triplake.operators.schemas import union_by_name
from triplake.session import map_concurrently
from triplake.sinks.partitioning import collect_partition_labels
from triplake.sinks.table import Snapshot, Table


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge by key. The merged table is the union of ``kept`` and ``incoming``.

    ``matched`` holds the incoming keys that already existed, or None if there were none.
    """

    key: Sequence[str]
    kept: Snapshot
    incoming: Snapshot
    matched: DataFrame | None
    keeps_repeats: bool

    def rows_with_action(self, action_col: str) -> DataFrame:
        """Return all rows with ``action_col`` set to ``kept``, ``updated`` or ``inserted``."""
        incoming_df = self.incoming.read()
        if self.matched is None:
            incoming_df = incoming_df.withColumn(action_col, F.lit(False))
        else:
            incoming_df = flag_matches(
                incoming_df, self.matched, self.key, action_col, self.keeps_repeats
            )
        action = F.when(F.col(action_col), "updated").otherwise("inserted")
        retained_df = self.kept.read().withColumn(action_col, F.lit("kept"))
        return union_by_name([incoming_df.withColumn(action_col, action), retained_df])


def merge_by_key(
    table: Table, df: DataFrame, key: Sequence[str], *, grouped: bool = False
) -> MergeResult:
    """Delete existing rows whose key appears in ``df``, then insert all rows of ``df``.

    With one row per key, this is an upsert that replaces entire rows. New columns are added
    without rewriting existing rows, and existing columns are never dropped.

    Source and target keys are compared once, and later steps use only the matched keys. A
    late-arriving row with a new key therefore never causes an old partition to be rewritten.
    """
    retained = table.snapshot()
    incoming = table.write(df, grouped=grouped)
    matched_keys = None
    if (affected := retained.only(incoming.partitions)).folders:
        label = table.label().alias("_partition")
        key_dfs = (
            snapshot.read().select(*key, label) for snapshot in (affected, incoming)
        )
        matches_df = table.set_aside(intersect_keys(*key_dfs))
        if changed_partitions := collect_partition_labels(
            matches_df.select("_partition")
        ):
            matched_keys = matches_df.select(*key)
            existing_df = retained.only(changed_partitions).read()
            unmatched_df = anti_join(
                existing_df, matched_keys, key, may_crowd=table.keeps_repeats
            )
            retained = retained.without(changed_partitions) + table.write(
                unmatched_df, drawn_from=existing_df
            )
    table.publish(retained + incoming)
    return MergeResult(key, retained, incoming, matched_keys, table.keeps_repeats)


def upsert_by_precedence(
    table: Table,
    df: DataFrame,
    key: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert rows that may be older than the existing ones.

    ``df`` must have one row per key, and ``deduplicate`` must return the highest-precedence row
    per key. Only existing rows whose key is in the batch are compared. A partition is rewritten
    only if one of those is superseded, so new keys and stale versions never rewrite existing files.
    """
    current = table.snapshot()
    incoming = table.write(df)
    affected = current.only(incoming.partitions)
    with files.temporary_tables(table.spark) as materialize_temp:
        if affected.folders:
            matched_df = materialize_temp(
                semi_join(affected.read(), incoming.read(), key)
            )
            if not matched_df.isEmpty():
                deduped_df = deduplicate(matched_df.unionByName(incoming.read()))
                merge_by_key(
                    table, anti_join(deduped_df, matched_df, matched_df.columns), key
                )
                return
    table.publish(current + incoming)


def insert_new(table: Table, df: DataFrame, key: Sequence[str]) -> Snapshot:
    """Insert and return the rows whose key is not in the table, without deduplicating them."""
    return insert_new_batches(table, [table.write(df)], key)[0]


def insert_new_batches(
    table: Table, batches: Sequence[Snapshot], key: Sequence[str]
) -> list[Snapshot]:
    """Apply :func:`insert_new` to several batches that are written but not yet published.

    Each batch is anti-joined against the table and all preceding batches. The joins can therefore
    run concurrently, and only publishing is sequential.
    """
    current = table.snapshot()

    def filter_new_rows(index: int) -> Snapshot:
        batch = batches[index]
        preceding = Snapshot.union([current, *batches[:index]])
        overlap = preceding.partitions & batch.partitions
        if not overlap:
            return batch
        existing_df = _prune_by_key_range(
            table, preceding.only(overlap).read(), batch.only(overlap).read(), key
        )
        return batch.without(overlap) + _write_unmatched(
            table, batch.only(overlap), existing_df, key
        )

    inserted = map_concurrently(table.spark, filter_new_rows, range(len(batches)))
    for cumulative_inserts in accumulate(inserted):
        table.publish(current + cumulative_inserts)
    return inserted


def replace_interval(
    table: Table,
    df: DataFrame,
    interval: Interval,
    full_refresh: bool = False,
    progress: Mapping[str, object] | None = None,
    *,
    grouped: bool = False,
) -> Snapshot:
    """Overwrite the interval with the rows of ``df`` that fall in it, and return their snapshot.

    Existing rows outside the interval are retained unless ``full_refresh`` is set. Fully covered
    partitions are dropped without being read, and at most two boundary partitions are rewritten.
    """
    partitioning = table.partitioning
    in_interval = F.expr(interval.holds(partitioning.time))
    incoming = merged = table.write(df.filter(in_interval), grouped=grouped)
    if not full_refresh:
        current = table.snapshot()
        retained = current.without(partitioning.touched(current.partitions, interval))
        boundary = current.only(partitioning.cut(current.partitions, interval))
        if boundary.folders:
            retained += table.write(boundary.read().filter(~in_interval))
        merged = retained + incoming
    table.publish(merged.noting(progress or {}))
    return incoming


def get_high_water_mark(table: Table) -> datetime | None:
    """Return the table's maximum partition timestamp, scanning only the latest partition."""
    current = table.snapshot()
    partitioning = table.partitioning
    latest_partition = partitioning.latest(current.partitions)
    if latest_partition is None:
        return None
    return (
        current.only({latest_partition})
        .read()
        .agg(F.max(F.expr(partitioning.time)))
        .first()[0]
    )


def _prune_by_key_range(
    table: Table, existing_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter existing rows to the batch's per-partition ranges of a clustered bigint key column.

    Predicate pushdown then skips Parquet row groups that cannot contain a match.
    """
    column = next(iter(table.cluster_by), None)
    if (
        column not in key
        or (column, "bigint") not in batch_df.dtypes
        or not table.partitioning
    ):
        return existing_df
    ranges = (
        batch_df.groupBy(table.partitioning.label())
        .agg(F.min(column), F.max(column))
        .collect()
    )
    predicates = (
        f"`{column}` BETWEEN {low} AND {high}"
        for _, low, high in ranges
        if low is not None
    )
    return existing_df.filter(" OR ".join([f"`{column}` IS NULL", *predicates]))


def _write_unmatched(
    table: Table, batch: Snapshot, existing_df: DataFrame, key: Sequence[str]
) -> Snapshot:
    batch_df = batch.read()
    return table.write(anti_join(batch_df, existing_df, key), drawn_from=batch_df)
