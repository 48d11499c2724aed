"""Exact substring deduplication: remove passages that appear byte for byte in an earlier document.

A corpus is too large for a single Burrows-Wheeler transform (BWT), so Spark shards it by content:

1. Each minimum-length window has an anchor, a substring determined only by the window's bytes, so
   equal windows have equal anchors. Consecutive windows that share an anchor form a segment.
2. Anchors are counted across the corpus. A segment with a unique anchor has no duplicates.
3. The remaining segments are sharded by anchor and deduplicated before and after the shuffle,
   keeping the earliest copy. Segments with a skewed anchor are split into individual windows.
4. Each shard's BWT gives, for every window, the earliest document containing the same bytes.

Hashes are only used for partitioning, so a collision cannot change the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from triplake.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    run_start_mask,
    merge_windows,
    concat_ranges,
)
from triplake.llm.blocks import (
    BLOCK_BYTES,
    BlockStore,
    BlockData,
    BlockResponses,
    total_per_key,
)
from triplake.llm.burrows_wheeler import min_label_per_substring
from triplake.llm.documents import doc_id_column
from triplake.llm.texts import TextBatch, list_array, struct_array

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
_INT64_MAX = np.iinfo(np.int64).max
_SHARD_BYTES = 1 << 18
_SCAN_BYTES = 1 << 15


@dataclass(frozen=True)
class _WindowLayout:
    """Seed, anchor and segment sizes derived from the window length.

    Anchors are mod-minimizers (Groot Koerkamp and Pibiri, 2024): an anchor's offset is the position
    of the window's minimum-hash seed, modulo the number of possible offsets (``places``).
    """

    window: int
    crowded_above: int

    @property
    def seed(self) -> int:
        return min(self.window, 7)

    @property
    def places(self) -> int:
        """Number of anchor offsets and maximum windows per segment, capped to fit an int64 mask."""
        return min(max((self.window - self.seed + 1) // 2, 1), 63)

    @property
    def anchor(self) -> int:
        return self.window - self.places + 1

    @property
    def question(self) -> np.dtype:
        """Request dtype: a segment's window count, zero-padded bytes and earliest document ID."""
        return np.dtype(
            [("segment", f"V{self.window + self.places}"), ("doc_id", np.int64)]
        )


@dataclass(frozen=True)
class _Segments:
    """Runs of ``windows`` consecutive windows, with shuffle keys that co-locate equal windows."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    crowded_above: int = 16_384,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a smaller ID.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges, and
    the ``kept`` bytes. ``kept`` is binary because a range may split a multi-byte character. Matches
    are computed on the original input and never cross document boundaries.

    Duplicates within a document, or across rows with the same ID, are preserved. Null IDs sort
    last. Nothing is removed from null texts or texts shorter than ``min_bytes``. ``crowded_above``
    is the skew threshold: anchors with more segments than this are split into individual windows.
    Like ``block_bytes``, it does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    layout = _WindowLayout(min_bytes, crowded_above)
    blocks = BlockStore(
        docs.select(doc_id_column(docs), "text"),
        partial(_encode_block, layout),
        block_bytes,
    )
    blocks.exchange(
        partial(_request_anchor_counts, layout),
        total_per_key,
        np.int32,
        blocks_per_range=4,
    )
    blocks.exchange(
        partial(_request_repeat_masks, layout),
        partial(_compute_repeat_masks, layout),
        layout.question,
    )
    return blocks.map(partial(_remove_repeated_spans, layout), _RESULT_SCHEMA)


def _encode_block(
    layout: _WindowLayout, rows: pa.RecordBatch, texts: TextBatch
) -> BlockData:
    start_deltas, window_counts, anchor_offsets = _find_segments(layout, texts)
    return {
        "doc_ids": rows["doc_id"].to_pylist(),
        "texts": (texts.content, texts.bounds),
        "segments": (
            start_deltas.astype(np.int32),
            window_counts.astype(np.uint8),
            anchor_offsets.astype(np.uint8),
        ),
    }


def _find_segments(
    layout: _WindowLayout, texts: TextBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's delta-encoded start, window count and anchor offset."""
    anchor_offsets = _find_anchor_offsets(layout, texts)
    first_windows = texts.bounds[:-1]
    last_windows = texts.bounds[1:] - 1 - layout.window
    has_window = first_windows <= last_windows
    # Windows in a segment share an anchor, so its offset decreases by one with each window.
    is_start = np.ones(len(anchor_offsets), bool)
    is_start[1:] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
    is_start[first_windows] = is_start[last_windows[has_window] + 1] = True
    starts = np.flatnonzero(is_start)
    window_counts = np.diff(starts, append=len(anchor_offsets))
    in_bounds = starts <= last_windows[texts.pieces(starts, starts).owners]
    return (
        np.diff(starts[in_bounds], prepend=0),
        window_counts[in_bounds],
        anchor_offsets[starts[in_bounds]],
    )


def _find_anchor_offsets(layout: _WindowLayout, texts: TextBatch) -> np.ndarray:
    """Return the anchor's offset within the window starting at each byte position."""
    octets = texts.octets()
    num_seeds = layout.window - layout.seed + 1
    anchor_offsets = np.zeros(len(octets), np.uint8)
    positions = np.arange(_SCAN_BYTES + num_seeds - 1, dtype=np.uint64)
    remainders = (np.arange(num_seeds) % layout.places).astype(np.uint8)
    for start in range(0, len(octets) - num_seeds + 1, _SCAN_BYTES):
        minima = octets[start : start + len(positions)] << 8 * (8 - layout.seed)
        # Pack the hash in the high bits and the position in the low bits to break ties leftmost.
        minima = ((minima ^ minima >> 29) * GOLDEN_GAMMA >> 32 << 32) | positions[
            : len(minima)
        ]
        covered = 1
        while covered < num_seeds:
            step = min(covered, num_seeds - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        seed_offsets = (minima - positions[: len(minima)]).view(np.int64) & 0xFFFFFFFF
        anchor_offsets[start : start + len(minima)] = remainders[seed_offsets]
    return anchor_offsets


def _decode_segments(layout: _WindowLayout, block: BlockData) -> _Segments:
    texts, (start_deltas, window_counts, anchor_offsets) = (
        TextBatch(*block["texts"]),
        block["segments"],
    )
    starts = np.cumsum(start_deltas, dtype=np.int64)
    anchor_hashes = _hash_windows(texts, starts + anchor_offsets, layout.anchor)
    return _Segments(starts, window_counts.astype(np.int64), anchor_hashes)


def _find_shared_segments(
    layout: _WindowLayout, block: BlockData, anchor_counts: np.ndarray
) -> _Segments:
    """Return segments with a non-unique anchor, split into single windows if it is skewed."""
    segments = _decode_segments(layout, block)
    counts = anchor_counts[np.unique(segments.keys, return_inverse=True)[1]]
    is_skewed = counts > max(layout.crowded_above, 1)
    keep_unsplit = (counts > 1) & ~is_skewed
    split_starts = concat_ranges(
        segments.starts[is_skewed], segments.windows[is_skewed]
    )
    return _Segments(
        np.append(segments.starts[keep_unsplit], split_starts),
        np.append(segments.windows[keep_unsplit], np.ones_like(split_starts)),
        np.append(
            segments.keys[keep_unsplit],
            _hash_windows(TextBatch(*block["texts"]), split_starts, layout.window),
        ),
    )


def _hash_windows(texts: TextBatch, starts: np.ndarray, length: int) -> np.ndarray:
    octets = texts.octets()
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes += octets[starts + offset] << 8 * max(offset + 8 - length, 0)
        hashes ^= hashes >> 29
        hashes *= GOLDEN_GAMMA
    return hashes


def _build_segment_requests(
    layout: _WindowLayout, block: BlockData, segments: _Segments
) -> np.ndarray:
    texts = TextBatch(*block["texts"])
    width = layout.question["segment"].itemsize
    padded = np.frombuffer(bytes(1) + texts.content + bytes(width), np.uint8)
    segment_bytes = sliding_window_view(padded, width)[segments.starts]
    segment_bytes *= np.arange(width) < (segments.windows + layout.window)[:, None]
    segment_bytes[:, 0] = segments.windows
    doc_ids = np.array(
        [_INT64_MAX if doc_id is None else doc_id for doc_id in block["doc_ids"]]
    )
    requests = np.empty(len(segment_bytes), layout.question)
    requests["segment"] = segment_bytes.view(layout.question["segment"]).ravel()
    requests["doc_id"] = doc_ids[
        np.searchsorted(texts.bounds, segments.starts, "right") - 1
    ]
    return requests


def _deduplicate_segments(
    keys: np.ndarray, requests: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate segment requests, keeping the smallest document ID for each segment.

    Returns the keys and unique requests, sorted by key, and each input row's index into them.
    """
    binary_type = pa.binary(requests["segment"].itemsize)
    buffer = requests["segment"].tobytes()
    encoded = pa.Array.from_buffers(
        binary_type, len(keys), [None, pa.py_buffer(buffer)]
    ).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[inverse] = np.arange(len(keys))
    key_order = np.argsort(keys[unique_idx], kind="stable")
    unique_idx = unique_idx[key_order]
    inverse = np.argsort(key_order)[inverse]
    unique_requests = requests[unique_idx]
    np.minimum.at(unique_requests["doc_id"], inverse, requests["doc_id"])
    return keys[unique_idx], unique_requests, inverse


def _expand_repeat_masks(
    repeat_masks: np.ndarray,
    unique_requests: np.ndarray,
    inverse: np.ndarray,
    requests: np.ndarray,
) -> np.ndarray:
    """Map repeat masks back to the input rows of :func:`_deduplicate_segments`.

    A copy of a segment in a later document has all its windows marked as repeats.
    """
    return np.where(
        requests["doc_id"] > unique_requests["doc_id"][inverse],
        -1,
        repeat_masks[inverse],
    )


def _request_anchor_counts(
    layout: _WindowLayout, block: BlockData, _: BlockResponses
) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_decode_segments(layout, block).keys, return_counts=True)


def _request_repeat_masks(
    layout: _WindowLayout, block: BlockData, responses: BlockResponses
) -> tuple[np.ndarray, np.ndarray]:
    segments = _find_shared_segments(layout, block, responses[0])
    return _deduplicate_segments(
        segments.keys, _build_segment_requests(layout, block, segments)
    )[:2]


def _compute_repeat_masks(
    layout: _WindowLayout, keys: np.ndarray, requests: np.ndarray
) -> np.ndarray:
    """Return a bitmask per segment marking the windows that occur in an earlier document."""
    keys, unique_requests, inverse = _deduplicate_segments(keys, requests)
    # A segment with a unique key cannot share a window with a different segment.
    has_unique_key = run_start_mask(keys) & run_start_mask(keys[::-1])[::-1]
    candidate_idx = np.flatnonzero(~has_unique_key)
    group_starts = np.flatnonzero(run_start_mask(keys[candidate_idx]))
    shard_starts = group_starts[
        run_start_mask(group_starts * layout.question.itemsize // _SHARD_BYTES)
    ]
    repeat_masks = np.zeros(len(keys), np.int64)
    for shard_idx in np.split(candidate_idx, shard_starts)[1:]:
        repeat_masks[shard_idx] = _compute_shard_repeat_masks(
            layout, unique_requests[shard_idx]
        )
    return _expand_repeat_masks(repeat_masks, unique_requests, inverse, requests)


def _compute_shard_repeat_masks(layout: _WindowLayout, shard: np.ndarray) -> np.ndarray:
    segment_bytes = (
        np.ascontiguousarray(shard["segment"]).view(np.uint8).reshape(len(shard), -1)
    )
    window_counts = segment_bytes[:, 0].astype(np.int64)
    lengths = window_counts + layout.window
    # Offset byte values by 2, reserving 1 as the segment prefix and 0 as the final sentinel.
    symbols = segment_bytes.astype(np.uint16) + 2
    symbols[:, 0] = 1
    symbols = np.append(
        symbols[np.arange(segment_bytes.shape[1]) < lengths[:, None]], np.uint16(0)
    )
    doc_ids = np.append(np.repeat(shard["doc_id"], lengths), _INT64_MAX)
    is_repeat = min_label_per_substring(symbols, doc_ids, layout.window) < doc_ids
    bits = is_repeat[
        concat_ranges(counts_to_offsets(lengths)[:-1] + 1, window_counts)
    ] << concat_ranges(0, window_counts)
    return np.add.reduceat(bits, counts_to_offsets(window_counts)[:-1])


def _remove_repeated_spans(
    layout: _WindowLayout, block: BlockData, responses: BlockResponses
) -> pa.RecordBatch:
    texts = TextBatch(*block["texts"])
    segments = _find_shared_segments(layout, block, responses[0])
    requests = _build_segment_requests(layout, block, segments)
    repeat_masks = _expand_repeat_masks(
        responses[1], *_deduplicate_segments(segments.keys, requests)[1:], requests
    )
    is_repeat = (
        np.repeat(repeat_masks, segments.windows) >> concat_ranges(0, segments.windows)
        & 1
        == 1
    )
    repeat_starts = np.sort(concat_ranges(segments.starts, segments.windows)[is_repeat])
    removed = texts.pieces(*merge_windows(repeat_starts, layout.window))

    keep_mask = np.ones(len(texts.content), bool)
    keep_mask[concat_ranges(removed.starts, removed.ends - removed.starts)] = False
    keep_mask[texts.bounds[1:] - 1] = False
    n_bytes = np.diff(texts.bounds) - 1
    doc_starts = texts.bounds[removed.owners]
    kept_bytes = texts.data[keep_mask].tobytes()
    offsets = counts_to_offsets(
        n_bytes - removed.totals(removed.ends - removed.starts)
    ).tolist()
    spans = struct_array(
        start=removed.starts - doc_starts, end=removed.ends - doc_starts
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_bytes": n_bytes,
            "removed": list_array(removed.bounds, spans),
            "kept": pa.array(
                [kept_bytes[start:end] for start, end in zip(offsets, offsets[1:])],
                pa.binary(),
            ),
        }
    )
