"""Vectorized tokenization and hashing of texts packed into a single byte buffer."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    run_start_mask,
    mix64,
    concat_ranges,
    find_true_runs,
)

# Approximate number of text bytes a task processes at a time, which bounds its memory usage.
SLICE_BYTES = 1 << 20

# Character classes for tokenization. Both match every non-ASCII character.
NON_SPACE = r"[^\x20\x09-\x0D]"
LOWER_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class ByteRanges:
    """Byte ranges, such as words. Text ``i`` has the ranges at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each range belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-range integer values for each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])


@dataclass(frozen=True)
class TextBatch:
    """Concatenated, newline-terminated UTF-8 texts, with their start offsets in ``bounds``."""

    content: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        lengths = pc.binary_length(values).to_numpy()
        return cls(
            b"\n".join([*values.to_pylist(), b""]), counts_to_offsets(lengths + 1)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.content, np.uint8)

    def lower(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(self.content.lower(), self.bounds)

    def words(self, char_class: str = NON_SPACE) -> ByteRanges:
        """Tokenize into maximal runs of ``char_class``, which must not match a newline."""
        word_bytes = b"".join(re.findall(char_class.encode(), bytes(range(256))))
        word_mask = self.content.translate(
            bytes(byte in word_bytes for byte in range(256))
        )
        return self.pieces(*find_true_runs(np.frombuffer(word_mask, bool)))

    def lines(self) -> ByteRanges:
        """Return the range of each line, excluding its newline. An empty text has one empty line."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self.pieces(np.append(0, ends + 1)[:-1], ends)

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> ByteRanges:
        return ByteRanges(starts, ends, np.searchsorted(starts, self.bounds))

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian uint64."""
        return np.ndarray(
            len(self.content), "<u8", self.content + bytes(8), strides=(1,)
        )

    def hashes(self, ranges: ByteRanges) -> np.ndarray:
        """Compute a 64-bit hash of the full contents of each range."""
        blocks = self.octets()
        lengths = ranges.ends - ranges.starts
        hashes = mix64(blocks[ranges.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_ids = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_ids] - 1) >> 3
        range_ids = np.repeat(long_ids, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
        tail_hashes = mix64(
            (blocks[ranges.starts[range_ids] + offsets] & masks) + mix64(offsets)
        )
        hashes[long_ids] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: str = "text", size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Yield row-aligned slices of about ``size`` text bytes, each with its :class:`TextBatch`."""
    for batch in batches:
        for start, end in _compute_slice_bounds([batch[text_col]], size):
            yield batch[start:end], TextBatch.of(batch[text_col][start:end])


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF.

    ``func`` takes one or more :class:`TextBatch` arguments and returns one value per text.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(TextBatch.of(column[start:end]) for column in columns))
            for start, end in _compute_slice_bounds(columns, SLICE_BYTES)
        )
        return pa.concat_arrays(list(results))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def _compute_slice_bounds(
    columns: Iterable[pa.Array], size: int
) -> Iterator[tuple[int, int]]:
    # Add a fixed overhead per row, since even empty rows have a processing cost.
    sizes = 256 + sum(
        pc.binary_length(column).fill_null(0).to_numpy() for column in columns
    )
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // size)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])
