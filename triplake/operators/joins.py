"""Lookup joins and null-safe key matching."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.columns import all_of
from triplake.operators.sizes import SALT, SkewedGroups, is_small, is_estimated_small


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small.

    Larger DataFrames use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(rows) if is_small(rows) else _prevent_broadcast(rows)


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    Broadcasts the lookup if it is small, and otherwise falls back to :func:`salted_join`.
    """
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), list(key), how)
    return salted_join(rows, lookup, key, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts skewed keys. Detecting them takes an extra scan of ``rows``.

    The join key columns must have the same names and types on both sides.
    """
    lookup = _prevent_broadcast(lookup)
    if skewed_keys := SkewedGroups.find(rows, key):
        replicated_lookup = skewed_keys.repeated(lookup, key, SALT)
        return (
            skewed_keys.salted(rows, key)
            .join(replicated_lookup, [*key, SALT], how)
            .drop(SALT)
        )
    return rows.join(lookup, list(key), how)


def join_lookup(
    rows: DataFrame,
    column: str,
    lookup: DataFrame,
    key: str,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Left join columns from a lookup table with a unique ``key``. Unmatched rows get nulls.

    ``column_mapping`` maps each output column name to its source column in the lookup.
    """
    value_cols = (F.col(source).alias(name) for name, source in column_mapping.items())
    projected = broadcast_if_small(
        lookup.select(F.col(key).alias("_lookup_key"), *value_cols)
    )
    return rows.join(projected, F.col(column) == F.col("_lookup_key"), "left").drop(
        "_lookup_key"
    )


def filter_by_lookup(
    rows: DataFrame, column: str, lookup: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose ``column`` matches a ``key`` in the lookup table."""
    keys = broadcast_if_small(lookup.select(F.col(key).alias("_lookup_key")))
    return rows.join(keys, F.col(column) == F.col("_lookup_key"), "left_semi")


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows with a null-safe key match in ``other``, preserving duplicates."""
    return _join_distinct_keys(rows, other, key, "left_semi").select(*rows.columns)


def anti_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], may_crowd: bool = True
) -> DataFrame:
    """Return the rows with no null-safe key match in ``other``, preserving duplicates."""
    return _join_distinct_keys(rows, other, key, "left_anti", may_crowd).select(
        *rows.columns
    )


def flag_matches(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    flag_col: str,
    may_crowd: bool = True,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key exists in ``other``."""
    is_matched = F.col("_found").isNotNull().alias(flag_col)
    return _join_distinct_keys(rows, other, key, "left", may_crowd).select(
        *rows.columns, is_matched
    )


def intersect_keys(keys: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows common to two DataFrames with the same columns.

    If ``other`` is small, ``keys`` is filtered by a broadcast join. Otherwise a single aggregation
    replaces the join. Duplicates are combined map-side, so no skew detection is needed.
    """
    if is_small(other):
        aliased_keys, join_condition = _alias_join_keys(other, keys.columns)
        return keys.join(
            F.broadcast(aliased_keys), join_condition, "left_semi"
        ).distinct()
    tagged = keys.withColumn("_side", F.lit(0)).unionByName(
        other.withColumn("_side", F.lit(1))
    )
    in_both = (F.min("_side") < F.max("_side")).alias("_in_both")
    return (
        tagged.groupBy(*keys.columns).agg(in_both).filter("_in_both").drop("_in_both")
    )


def _alias_join_keys(other: DataFrame, key: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return the aliased key columns of ``other`` and a null-safe condition for joining to them."""
    alias_exprs = (f"`{name}` AS `_other_{name}`" for name in key)
    join_condition = all_of(F.expr(f"`{name}` <=> `_other_{name}`") for name in key)
    return other.selectExpr(*alias_exprs), join_condition


def _join_distinct_keys(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str,
    may_crowd: bool = True,
) -> DataFrame:
    """Join ``rows`` to the distinct keys of ``other``, which are flagged with ``_found``.

    Keys in ``other`` are deduplicated before the shuffle. Duplicates in ``rows`` must be preserved,
    so skewed keys are salted. Pass ``may_crowd=False`` to skip this if there is known to be no skew.
    """
    can_broadcast = is_small(other)
    if how == "left_anti" and not can_broadcast and is_small(rows):
        # An anti join cannot broadcast its left side. Prefiltering with a semi join avoids shuffling
        # the large side and leaves it with no more distinct keys than the small side.
        other = semi_join(other, rows, key)
        can_broadcast = True
    aliased_keys, join_condition = _alias_join_keys(other, key)
    keys = aliased_keys.distinct().withColumn("_found", F.lit(True))
    if can_broadcast:
        return rows.join(F.broadcast(keys), join_condition, how)
    if may_crowd and (skewed_keys := SkewedGroups.find(rows, key)):
        # Cast to matching types, since equal values of different types can hash differently.
        other_key = [
            F.col(f"_other_{name}").try_cast(rows.schema[name].dataType) for name in key
        ]
        rows, keys = skewed_keys.salted(rows, key), skewed_keys.repeated(
            keys, other_key, "_other_salt"
        )
        join_condition &= F.col(SALT) == F.col("_other_salt")
    return rows.join(_prevent_broadcast(keys), join_condition, how)


def _prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a DataFrame whose size it underestimates."""
    return rows.hint("merge") if is_estimated_small(rows) else rows
