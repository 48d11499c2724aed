"""Pfair scheduling (Baruah et al., 1996), where any slot range can be computed independently.

Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due before
slot ``ceil((j + 1) / w)``. Scheduling released blocks earliest-deadline-first meets all deadlines,
so after any number of slots every source is less than one block away from its target share. All
arithmetic uses arbitrary-precision integers, so no rounding error accumulates in a long stream.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SLOTS_PER_RANGE = 1 << 16

SlotAssignment = 1 << 14  # Maximum number of rows per Arrow record batch.


class Turn(NamedTuple):
    """A slot and the block assigned to it. ``number`` is the source's index in the weights."""

    slot: int
    number: int
    block: int
    release: int
    deadline: int


@dataclass(frozen=True)
class PfairSchedule:
    """A schedule in which source ``i`` gets ``parts[i]`` of every ``period`` slots."""

    parts: tuple[int, ...]
    period: int

    @classmethod
    def of(cls, weights: Sequence[float]) -> PfairSchedule:
        """Build a schedule from positive weights, treating them as exact decimal values."""
        exact_weights = [Fraction(str(weight)) for weight in weights]
        scale = math.lcm(*(weight.denominator for weight in exact_weights))
        parts = tuple(int(weight * scale) for weight in exact_weights)
        return cls(parts, sum(parts))

    def release(self, number: int, block: int) -> int:
        return block * self.period // self.parts[number]

    def deadline(self, number: int, block: int) -> int:
        return -(-(block + 1) * self.period // self.parts[number])

    def blocks_due(self, number: int, num_slots: int) -> int:
        """Return how many of a source's blocks must be scheduled in the first ``num_slots`` slots."""
        return num_slots * self.parts[number] // self.period

    def blocks_released(self, number: int, num_slots: int) -> int:
        """Return how many of a source's blocks may be scheduled in the first ``num_slots`` slots."""
        return -(-num_slots * self.parts[number] // self.period)

    def turns(self, start: int, stop: int) -> Iterator[Turn]:
        """Yield assignments for slots ``[start, stop)``, breaking deadline ties by lowest source index."""
        first_slot, next_blocks = self._run_up(start)
        pending = sorted(
            (self.release(*entry), *entry) for entry in enumerate(next_blocks)
        )
        released = []
        for slot in range(first_slot, stop):
            while pending and pending[0][0] <= slot:
                release, number, block = heapq.heappop(pending)
                heapq.heappush(
                    released, (self.deadline(number, block), number, block, release)
                )
            deadline, number, block, release = heapq.heappop(released)
            heapq.heappush(
                pending, (self.release(number, block + 1), number, block + 1)
            )
            if slot >= start:
                yield Turn(slot, number, block, release, deadline)

    def table(
        self, spark: SparkSession, num_slots: int, max_partitions: int
    ) -> DataFrame:
        """Return one :class:`Turn` row for each of the first ``num_slots`` slots, computed by range.

        A range spans at least the gap between two blocks of the lowest-weight source, so replaying
        earlier slots to restore its initial state at most doubles the work.
        """
        gaps = [self.deadline(number, 0) for number in range(len(self.parts))]
        range_size = min(max([SLOTS_PER_RANGE, *gaps]), max(num_slots, 1))

        def schedule_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                assignments = self.turns(start, min(start + range_size, num_slots))
                while rows := list(islice(assignments, SlotAssignment)):
                    yield pa.record_batch(
                        list(map(pa.array, zip(*rows))), list(Turn._fields)
                    )

        range_starts = spark.range(
            0, num_slots, range_size, min(num_slots // range_size + 1, max_partitions)
        )
        return range_starts.mapInArrow(
            schedule_ranges, ", ".join(f"{name} bigint" for name in Turn._fields)
        )

    def _run_up(self, start: int) -> tuple[int, list[int]]:
        """Return a slot and per-source next blocks from which replay restores the state at ``start``.

        A block that is not due by ``start`` only gets a slot when no due block is waiting. The
        positions of those slots depend on how many due blocks are waiting, never on which. So until
        the first such block is released, any sources may be assumed ahead if the total is correct.
        """
        sources = range(len(self.parts))
        first_slot = min(
            self.release(number, self.blocks_due(number, start)) for number in sources
        )
        next_blocks = [self.blocks_due(number, first_slot) for number in sources]
        eligible_sources = [
            i for i in sources if next_blocks[i] < self.blocks_released(i, first_slot)
        ]
        for number in eligible_sources[: first_slot - sum(next_blocks)]:
            next_blocks[number] += 1
        return first_slot, next_blocks
