"""Block storage for looking up corpus-wide aggregates without shuffling the text.

Joining each word to a corpus-wide count would shuffle many times the corpus size. Instead, the
documents are stored once, in blocks of a few megabytes. In an exchange, each block emits requests
for its distinct keys, Spark groups them by key range, and the responses are shuffled back.

A block requests each key only once, which limits skew: even a hot key found in a third of all
documents costs at most one request per block. A block's requests for one key range are packed into
one row. The store is a Parquet table bucketed by block group, so blocks are co-located with their
responses and can be read together without a shuffle.
"""

from __future__ import annotations

import math
import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from triplake.files import make_directory
from triplake.llm.arrays import counts_to_offsets, run_start_mask, distinct
from triplake.llm.packing import pack, pack_keys, unpack, unpack_keys
from triplake.llm.texts import TextBatch, slice_batches
from triplake.session import new_scratch_path, settings, get_shuffle_partitions

BLOCK_BYTES = 4 << 20

BlockData = dict[str, Any]
BlockResponses = list[np.ndarray]

# A block group (the ``shelf`` column) holds consecutive blocks that are stored and read together.
_BLOCKS_PER_GROUP = 4
_MAX_TABLE_BUCKETS = 100_000

# Step 0 holds a block's content, and step n holds the responses of the n-th exchange by key range.
_STORAGE_SCHEMA = (
    "shelf bigint, block bigint, step bigint, key_range bigint, data binary"
)

# Shuffle files are no longer needed once the responses are stored. By default they accumulate on
# disk across exchanges until they are garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class BlockStore:
    """Stores a corpus's blocks and their exchange responses in the shared scratch space."""

    def __init__(
        self,
        docs: DataFrame,
        encode: Callable[[pa.RecordBatch, TextBatch], BlockData],
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        """Split ``docs`` into blocks with ``block_bytes`` of ``text``, then encode and store each."""
        self._spark = docs.sparkSession
        self._folder = new_scratch_path(self._spark, "blocks")
        self._table_buckets = min(
            get_shuffle_partitions(self._spark), _MAX_TABLE_BUCKETS
        )
        self._exchanges = 0

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_id = TaskContext.get().partitionId() << 32
            for block_id, (batch, texts) in enumerate(
                slice_batches(batches, size=block_bytes), first_id
            ):
                yield _stored(
                    block_id, 0, [0], data=[pickle.dumps(encode(batch, texts))]
                )

        make_directory(self._spark, self._folder)
        self._rows = self._append(docs.mapInArrow(encode_blocks, _STORAGE_SCHEMA))
        self._count = self._rows.count()

    def map(
        self, func: Callable[[BlockData, BlockResponses], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's content and its responses from completed exchanges."""
        return self._map(lambda _, content, responses: func(content, responses), schema)

    def exchange(
        self,
        request_fn: Callable[
            [BlockData, BlockResponses], tuple[np.ndarray, np.ndarray]
        ],
        response_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        payload_dtype: np.dtype,
        blocks_per_range: int = 1,
        waves: int = 1,
    ) -> None:
        """Run an exchange, appending to each block an array with one int64 response per request.

        ``request_fn`` returns a block's requests: sorted, uniformly distributed uint64 keys, and a
        payload of ``payload_dtype`` for each. ``response_fn`` receives the keys and payloads of all
        requests in one key range, about as many as ``blocks_per_range`` blocks emit. They arrive in
        block order, even when a task is retried.

        Key ranges are processed in ``waves`` sequential passes. Only one wave's requests are on
        disk at a time, but ``request_fn`` is called again for each wave.
        """
        step = self._exchanges + 1
        num_key_ranges = max(math.ceil(self._count / blocks_per_range), 1)
        waves = min(waves, num_key_ranges)

        def build_requests(
            wave: int, block_id: int, content: BlockData, responses: BlockResponses
        ) -> pa.RecordBatch:
            keys, payloads = request_fn(content, responses)
            key_range = ((keys >> 32) * np.uint64(num_key_ranges) >> 32).view(np.int64)
            offsets = np.append(np.flatnonzero(run_start_mask(key_range)), len(keys))
            in_wave = key_range[offsets[:-1]] % waves == wave
            starts = offsets[:-1][in_wave]
            ends = offsets[1:][in_wave]
            data = _serialize_slices(
                payloads.astype(payload_dtype, copy=False), starts, ends, pack
            )
            keys = _serialize_slices(keys, starts, ends, pack_keys)
            return _stored(block_id, step, key_range[starts], data=data, keys=keys)

        def build_responses(requests: pa.Table) -> pa.Table:
            requests = requests.sort_by("block")
            keys = [unpack_keys(chunk) for chunk in requests["keys"].to_pylist()]
            offsets = counts_to_offsets([len(chunk) for chunk in keys])
            responses = response_fn(
                np.concatenate(keys),
                _unpack_and_concat(requests["data"].to_pylist(), payload_dtype),
            )
            data = _serialize_slices(
                responses.astype(np.int64, copy=False), offsets[:-1], offsets[1:], pack
            )
            return requests.drop_columns(["keys", "data"]).append_column("data", data)

        for wave in range(waves):
            requests_df = self._map(
                partial(build_requests, wave), f"{_STORAGE_SCHEMA}, keys binary"
            )
            responses_df = requests_df.groupBy("key_range").applyInArrow(
                build_responses, _STORAGE_SCHEMA
            )
            self._rows = self._append(
                responses_df.repartition(self._table_buckets, "shelf")
            )
        self._exchanges = step

    def _map(
        self,
        func: Callable[[int, BlockData, BlockResponses], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        steps = range(self._exchanges + 1)

        def map_block_group(group: pa.Table) -> pa.Table:
            row_keys = zip(
                *(group[name].to_pylist() for name in ("block", "step", "key_range"))
            )
            chunks_by_block: dict[int, list[list[bytes]]] = {}
            for (block_id, step, _), data in sorted(
                zip(row_keys, group["data"].to_pylist())
            ):
                chunks_by_block.setdefault(block_id, [[] for _ in steps])[step].append(
                    data
                )
            results = []
            for block_id, ([content], *exchanges) in chunks_by_block.items():
                responses = [
                    _unpack_and_concat(chunks, np.int64) for chunks in exchanges
                ]
                results.append(func(block_id, pickle.loads(content), responses))
            return pa.Table.from_batches(results)

        completed_df = self._rows.filter(self._rows["step"] <= self._exchanges)
        return completed_df.groupBy("shelf").applyInArrow(map_block_group, schema)

    def _append(self, df: DataFrame) -> DataFrame:
        with self._catalog_entry() as table_name:
            with settings(self._spark, _SHUFFLE_CLEANUP_CONF):
                df.write.insertInto(table_name)
            return self._spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Temporarily register a catalog table, as bucketing requires. Its files remain on exit."""
        table_name = f"blocks_{uuid.uuid4().hex}"
        location = self._folder.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_STORAGE_SCHEMA}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY (shelf) INTO {self._table_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def total_per_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the total count for each request's key. Used as an exchange response function."""
    _, group_ids = distinct(keys)
    return np.bincount(group_ids, counts).astype(np.int64)[group_ids]


def _stored(
    block_id: int, step: int, key_range: np.ndarray, **data: pa.Array
) -> pa.RecordBatch:
    metadata = {"shelf": block_id // _BLOCKS_PER_GROUP, "block": block_id, "step": step}
    columns = {name: np.full(len(key_range), value) for name, value in metadata.items()}
    return pa.record_batch({**columns, "key_range": key_range, **data})


def _serialize_slices(
    values: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    serialize: Callable[[np.ndarray], bytes],
) -> pa.Array:
    """Serialize each ``values[start:end]`` slice into one binary value."""
    return pa.array(
        [serialize(values[start:end]) for start, end in zip(starts, ends)], pa.binary()
    )


def _unpack_and_concat(chunks: list[bytes], dtype: np.dtype) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, dtype), *(unpack(chunk, dtype) for chunk in chunks)]
    )
