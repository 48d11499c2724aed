"""DataFrame size estimation, skew detection and salting."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from triplake.functions.columns import ColumnOrName

SMALL_STORED_BYTES = 8 << 20
SMALL_UNCOMPRESSED_BYTES = 32 << 20
SALT = "_salt"

# Files this small are mostly footer metadata, so measuring them is not worth a Spark job.
_TINY_STORED_BYTES = 8 << 10
_ROW_OVERHEAD_BYTES = 24
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

_SAMPLED_SHARE = 0.002
_SPLITS_PER_CORE = 4
_MIN_SPLITS = 32
_FEWEST_ROWS_PER_PIECE = 25_000
_MAX_ROWS_PER_SPLIT = 4_000_000
# A task may get several splits and buffers each once per sort, so it needs many times this memory.
_SORTED_SPLIT_BYTES = 32 << 20


def is_estimated_small(rows: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is at most ``SMALL_STORED_BYTES``."""
    return _estimate_stored_bytes(rows) <= SMALL_STORED_BYTES


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` can be broadcast: at most 32 MB in memory, or about a million rows.

    Tens of millions of rows can compress to a few megabytes, so a small estimate is confirmed by
    measuring the uncompressed size.
    """
    stored_bytes = _estimate_stored_bytes(rows)
    if stored_bytes <= _TINY_STORED_BYTES:
        return True
    return (
        stored_bytes <= SMALL_STORED_BYTES
        and _measure_uncompressed_bytes(rows) <= SMALL_UNCOMPRESSED_BYTES
    )


def max_rows_per_sorted_split(rows: DataFrame) -> int:
    """Return the row limit for a split that will be sorted. Wider rows lower the limit."""
    return _SORTED_SPLIT_BYTES // _fixed_row_bytes(rows)


@dataclass(frozen=True)
class SkewedGroups:
    """Groups too large for one task. ``pieces`` maps a split count to the group hashes needing it.

    Adaptive query execution detects skew by compressed size, so it misses millions of duplicates of
    one row. This class detects skew from sampled row counts. Salting only affects row distribution.
    ``tasks`` is the number of splits needed for the whole DataFrame. Each skewed group exceeds one
    split, so there are fewer skewed groups than tasks.
    """

    pieces: Mapping[int, Sequence[int]]
    tasks: int

    @classmethod
    def find(
        cls, rows: DataFrame, group_columns: Sequence[ColumnOrName]
    ) -> SkewedGroups:
        return cls.find_each(rows, group_columns)[0]

    @classmethod
    def find_each(
        cls,
        rows: DataFrame,
        *groupings: Sequence[ColumnOrName],
        most_rows: int = _MAX_ROWS_PER_SPLIT,
    ) -> list[SkewedGroups]:
        """Detect the skewed groups for each grouping in a single scan of the grouping columns.

        The split size depends on the row count and available cores, and is capped at ``most_rows``.
        """
        hashes = F.array(*(F.xxhash64(*group_columns) for group_columns in groupings))
        sample_df = rows.sample(_SAMPLED_SHARE, seed=0).select(F.posexplode(hashes))
        sizes_df = sample_df.groupBy(*sample_df.columns).agg(
            (F.count("*") / _SAMPLED_SHARE).alias("size")
        )
        cores = rows.sparkSession.sparkContext.defaultParallelism
        even_split_size = F.col("total") / max(_SPLITS_PER_CORE * cores, _MIN_SPLITS)
        uncapped_split_size = F.greatest(even_split_size, F.lit(_FEWEST_ROWS_PER_PIECE))
        skewed_df = (
            sizes_df.withColumn(
                "total", sizes_df.agg(F.sum("size") / len(groupings)).scalar()
            )
            .withColumn("piece", F.least(uncapped_split_size, F.lit(most_rows)))
            .filter("size > piece")
        )
        splits_by_grouping, task_count = [defaultdict(list) for _ in groupings], 1
        for (
            grouping_index,
            group_hash,
            group_size,
            total_rows,
            split_size,
        ) in skewed_df.collect():
            # Round up to a power of two to limit the CASE branches evaluated per row.
            splits_by_grouping[grouping_index][
                2 ** math.ceil(math.log2(group_size / split_size))
            ].append(group_hash)
            task_count = math.ceil(total_rows / split_size)
        return [cls(dict(splits), task_count) for splits in splits_by_grouping]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def include(self, group_columns: Sequence[ColumnOrName]) -> Column:
        return self._piece_count(group_columns) > 1

    def salted(
        self, rows: DataFrame, group_columns: Sequence[ColumnOrName]
    ) -> DataFrame:
        """Add a :data:`SALT` column that assigns a skewed group's rows to its splits round-robin.

        This spreads even exact duplicates from a single file. Each task first sorts its skewed rows
        by content hash, so the assignment is deterministic across task retries.
        """
        row_hash = F.when(
            self.include(group_columns), F.xxhash64(*_hashable_columns(rows))
        )
        row_index = F.monotonically_increasing_id() + F.spark_partition_id()
        return rows.sortWithinPartitions(row_hash).withColumn(
            SALT, row_index % self._piece_count(group_columns)
        )

    def piece_of(
        self, key: Sequence[str], group_columns: Sequence[ColumnOrName]
    ) -> Column:
        """Return a salt that colocates rows with the same key, for groups containing many keys."""
        return F.pmod(F.xxhash64(*key), self._piece_count(group_columns))

    def repeated(
        self, rows: DataFrame, group_columns: Sequence[ColumnOrName], salt_column: str
    ) -> DataFrame:
        """Replicate each row on the other side of a salted join once per split of its group."""
        salts = F.sequence(F.lit(0), self._piece_count(group_columns) - 1).cast(
            "array<bigint>"
        )
        return rows.withColumn(salt_column, F.explode(salts))

    def _piece_count(self, group_columns: Sequence[ColumnOrName]) -> Column:
        group_hash = F.xxhash64(*group_columns)
        cases = (
            F.when(group_hash.isin(*hashes), count)
            for count, hashes in self.pieces.items()
        )
        return F.coalesce(*cases, F.lit(1))


def _estimate_stored_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _fixed_row_bytes(rows: DataFrame) -> int:
    return _ROW_OVERHEAD_BYTES + 8 * len(rows.columns)


def _measure_uncompressed_bytes(rows: DataFrame) -> int:
    lengths = (
        F.coalesce(F.octet_length(F.col(f"`{field.name}`").cast("string")), F.lit(0))
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    )
    row_bytes = sum(lengths, F.lit(_fixed_row_bytes(rows)).cast("bigint"))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _hashable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, casting those containing maps to string since Spark cannot hash maps."""
    columns = ((F.col(f"`{name}`"), dtype) for name, dtype in rows.dtypes)
    return [
        column.cast("string") if "map<" in dtype else column
        for column, dtype in columns
    ]
