"""Find duplicate fixed-length substrings in a shard using its Burrows-Wheeler transform (BWT).

The LCP array is built by breadth-first backward extension (Beller, Gog, Ohlebusch and
Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform",
2013). It finds LCP values in increasing order, so it can stop at the minimum match length.
"""

from __future__ import annotations

import numpy as np

from triplake.llm.arrays import run_start_mask, concat_ranges

# Symbols are below 2 ** _SYMBOL_BITS, and each sequence ends with a unique zero sentinel.
_SYMBOL_BITS = 9
_FIRST_SORT_DEPTH = 4


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    n, depth = len(symbols), _FIRST_SORT_DEPTH
    padded = np.append(symbols, np.zeros(depth, np.int64))
    keys = sum(
        padded[i : i + n] << _SYMBOL_BITS * (depth - 1 - i) for i in range(depth)
    )
    suffix_array = np.arange(n)
    rank = np.empty(n, np.int64)
    rows, starts = np.arange(n), np.arange(n)
    while len(rows):
        keys, starts = _sort_by_key(keys, starts, n.bit_length())
        is_run_start = run_start_mask(keys)
        suffix_array[rows] = starts
        rank[starts] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, starts = rows[tied], starts[tied]
        keys = rank[starts] * n + rank[starts + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, capped at ``max_lcp``.

    The queue holds the suffix array intervals of substrings of one length. Extending each substring
    by every symbol that precedes it gives the next queue. If a new interval ends at a row with no
    LCP value yet, the suffixes on either side of that boundary share exactly that length.
    """
    n = len(bwt)
    order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(n, np.int32)
    lf_mapping[order] = np.arange(n)
    is_new_symbol = run_start_mask(bwt[order])[1:]
    prev_occurrence = np.full(n, -1, np.int32)
    next_occurrence = np.full(n, n, np.int32)
    prev_occurrence[order[1:]] = np.where(is_new_symbol, -1, order[:-1])
    next_occurrence[order[:-1]] = np.where(is_new_symbol, n, order[1:])

    lcp = np.full(n + 1, max_lcp, np.int32)
    lcp[[0, n]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([n], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A symbol's first and last rows in an interval map to the bounds of its backward extension.
        # The extensions are disjoint, so sorting aligns each start with its end.
        starts = np.sort(
            lf_mapping[rows.compress(prev_occurrence[rows] < np.repeat(starts, widths))]
        )
        ends = (
            np.sort(
                lf_mapping[
                    rows.compress(next_occurrence[rows] >= np.repeat(ends, widths))
                ]
            )
            + 1
        )
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:n]


def min_label_per_substring(
    symbols: np.ndarray, labels: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the minimum label over all occurrences of its ``length``-gram."""
    suffix_array = build_suffix_array(symbols)
    group_starts = np.flatnonzero(
        build_lcp_array(symbols[suffix_array - 1], length) < length
    )
    min_labels = np.empty_like(labels)
    group_sizes = np.diff(group_starts, append=len(symbols))
    min_labels[suffix_array] = np.repeat(
        np.minimum.reduceat(labels[suffix_array], group_starts), group_sizes
    )
    return min_labels


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs by key, packing each into one integer if it fits, which is several times faster."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = np.sort(keys << value_bits | values)
    return packed >> value_bits, packed & ((1 << value_bits) - 1)
