"""NumPy helpers shared by the operators' tasks: hashing, runs and ragged ranges."""

from __future__ import annotations

import numpy as np
import pandas as pd

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values. Distinct inputs never collide."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for all ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique uint64 hashes and the inverse indices, as in ``np.unique``.

    ``sort`` is much faster than ``argsort``, so the indices are packed into the low bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_run_start = run_start_mask(sorted_hashes)
    inverse = np.empty_like(order)
    ranks = np.cumsum(is_run_start, dtype=np.int32)
    ranks -= 1
    inverse[order] = ranks
    return sorted_hashes.compress(is_run_start), inverse


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def merge_windows(
    starts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows at sorted ``starts``; return their starts and ends."""
    gaps = np.flatnonzero(np.diff(starts) > window_size)
    return (
        np.append(starts[:1], starts[gaps + 1]),
        np.append(starts[gaps], starts[-1:]) + window_size,
    )


def duplicate_mask(
    hashes: np.ndarray, group_ids: np.ndarray, first_too: bool = False
) -> np.ndarray:
    """Mark duplicate hashes within each group, including first occurrences if ``first_too``."""
    return pd.Index(hashes + mix64(group_ids)).duplicated(
        keep=False if first_too else "first"
    )
