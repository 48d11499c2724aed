"""Bags of word shingles, their BagMinHash signatures and their exact weighted Jaccard similarity.

BagMinHash (Ertl, 2018) assigns each unit of a shingle's weight a Poisson process of rate one, whose
points map to random signature components. Each component keeps its minimum arrival time. Two bags
then match in a component with probability exactly equal to their weighted Jaccard similarity.

Weights are counts, so unit levels discretise them without error. The levels form a binary
hierarchy whose nodes are 1, 2, 3-4, 5-8 and so on. Each node runs one process for all its levels.
Random bits assign each point a level, and the point is accepted if the weight covers that level.
A process stops once it exceeds the signature's maximum, which for most is at their first point.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from triplake.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mix64,
    concat_ranges,
    rolling_hashes,
)
from triplake.llm.texts import TextBatch

_MAX_POINTS_PER_ITERATION = 64


@dataclass(frozen=True)
class ShingleBags:
    """The distinct ``shingles`` of ``count`` texts and their frequencies, grouped by text."""

    count: int
    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, shingle_size: int) -> ShingleBags:
        """Build bags of lowercase word shingles. Short or empty texts are padded to one shingle."""
        texts = texts.lower()
        words = texts.words()
        lengths = np.maximum(words.counts, shingle_size)
        starts = counts_to_offsets(lengths)[:-1]
        counts = lengths - shingle_size + 1
        padded = np.zeros(lengths.sum(), np.uint64)
        padded[concat_ranges(starts, words.counts)] = texts.hashes(words)
        shingles = rolling_hashes(padded, shingle_size)[concat_ranges(starts, counts)]
        salts = mix64(np.arange(len(texts)))
        codes, salted_shingles = pd.factorize(shingles + np.repeat(salts, counts))
        distinct_counts = np.diff(
            codes[counts_to_offsets(counts)[:-1]], append=len(salted_shingles)
        )
        bag_ids = np.repeat(np.arange(len(texts)), distinct_counts)
        return cls(
            len(texts), bag_ids, salted_shingles - salts[bag_ids], np.bincount(codes)
        )

    @property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.owners, np.arange(self.count + 1))

    @property
    def sizes(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.bounds[:-1])

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hashes per bag that together identify its contents."""
        hashes = mix64(self.shingles + mix64(self.weights))
        return np.add.reduceat(
            np.column_stack([hashes, mix64(hashes)]), self.bounds[:-1]
        )

    def signatures(self, num_components: int) -> np.ndarray:
        """Return one signature row per bag, holding the minimum arrival time for each component."""
        # The number of nodes that a weight w spans is the bit length of 2w - 1.
        node_counts = np.frexp(2 * self.weights - 1)[1].astype(np.int64)
        shingle_idx = np.repeat(np.arange(len(node_counts)), node_counts)
        node = concat_ranges(0, node_counts)
        levels_below = (1 << node) >> 1
        rate = np.maximum(levels_below, 1)
        residual_weight = self.weights[shingle_idx] - levels_below
        bag_ids = self.owners[shingle_idx]
        rng_state = self.shingles[shingle_idx] + mix64(node)
        last_arrival, num_points = np.zeros(len(node)), 1

        min_times = np.full((self.count, num_components), np.inf)
        while len(bag_ids):
            draws = mix64(
                rng_state
                + GOLDEN_GAMMA * np.arange(num_points, dtype=np.uint64)[:, None]
            )
            interarrival_times = (
                -np.log(((draws >> 11).view(np.int64) + 1) * 2.0**-53) / rate
            )
            times = last_arrival + np.cumsum(interarrival_times, axis=0)
            random_bits = mix64(draws)
            component = ((random_bits >> 32) * np.uint64(num_components) >> 32).view(
                np.int64
            )
            is_accepted = (random_bits.view(np.int64) & (rate - 1)) < residual_weight
            flat_idx = (bag_ids * num_components + component).ravel()
            np.minimum.at(
                min_times.reshape(-1),
                flat_idx,
                np.where(is_accepted, times, np.inf).ravel(),
            )

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_ids])
            bag_ids = bag_ids[active]
            rate = rate[active]
            residual_weight = residual_weight[active]
            rng_state = draws[-1, active] ^ random_bits[-1, active]
            last_arrival = times[-1, active]
            num_points = min(2 * num_points, _MAX_POINTS_PER_ITERATION)
        return min_times

    def similarity(self, other: ShingleBags) -> np.ndarray:
        """Return each bag's weighted Jaccard similarity to the bag at the same index in ``other``."""
        _, self_idx, other_idx = np.intersect1d(
            self.shingles + mix64(self.owners),
            other.shingles + mix64(other.owners),
            assume_unique=True,
            return_indices=True,
        )
        min_weights = np.minimum(self.weights[self_idx], other.weights[other_idx])
        intersection = np.bincount(self.owners[self_idx], min_weights, self.count)
        return intersection / (self.sizes + other.sizes - intersection)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each signature.

    Arrival times are compared in single precision to mask differences in how processors round
    logarithms.
    """
    bits = signatures.astype(np.float32).view(np.uint32)
    component_hashes = mix64(
        bits + (np.arange(signatures.shape[1], dtype=np.uint64) << 32)
    )
    return (
        component_hashes.reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
