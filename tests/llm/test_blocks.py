"""Tests for data exchanges between stored corpus blocks."""

from __future__ import annotations

import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import column
from tests.llm.corpus import create_documents_df
from triplake.llm.arrays import distinct, mix64
from triplake.llm.blocks import BlockStore, total_per_key
from triplake.llm.packing import pack, pack_keys, unpack, unpack_keys


def list_shuffle_files(spark) -> set[Path]:
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        file
        for root in disk_manager.localDirsString()
        for file in Path(root).glob("*/shuffle_*.data")
    }


def test_exchange_persists_responses_and_cleans_up_shuffle_files(spark):
    docs = create_documents_df(
        spark, [(doc_id, "some words") for doc_id in range(12)]
    ).select("text")
    blocks = BlockStore(docs, lambda rows, texts: {"rows": len(rows)}, block_bytes=20)
    existing_files = list_shuffle_files(spark)
    blocks.exchange(
        lambda block, responses: (np.zeros(1, np.uint64), np.array([block["rows"]])),
        total_per_key,
        np.int32,
    )
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files
    totals_df = blocks.map(
        lambda block, responses: pa.record_batch({"n": responses[0]}), "n bigint"
    )
    assert set(column(totals_df, "n")) == {12}


def test_multi_wave_exchange_handles_each_request_exactly_once(spark):
    docs = create_documents_df(
        spark, [(doc_id, "some words") for doc_id in range(12)]
    ).select("text")
    blocks = BlockStore(docs, lambda rows, texts: {"rows": len(rows)}, block_bytes=20)
    keys = np.sort(mix64(np.arange(50)))
    weights = np.arange(50)
    blocks.exchange(
        lambda block, responses: (keys, weights * block["rows"]),
        total_per_key,
        np.int32,
        waves=3,
    )
    totals_df = blocks.map(
        lambda block, responses: pa.record_batch({"n": responses}), "n array<bigint>"
    )
    assert [row.n for row in totals_df.collect()] == [list(range(0, 600, 12))] * 12


@pytest.mark.parametrize("count", [0, 1, 1000])
@pytest.mark.parametrize(
    "dtype", ["u1", "f2", "i8", [("text", "V5"), ("number", "i8")]]
)
def test_pack_unpack_round_trip(dtype, count):
    data = np.random.default_rng(0).bytes(count * np.dtype(dtype).itemsize)
    assert unpack(pack(np.frombuffer(data, dtype)), dtype).tobytes() == data


def test_pack_keys_compresses_shared_bits():
    keys = np.sort(mix64(np.arange(400_000)))[:5000]
    assert len(pack_keys(keys)) < 6.5 * len(keys)
    assert unpack_keys(pack_keys(keys)).tolist() == keys.tolist()


def test_distinct_separates_hashes_differing_only_in_low_bits():
    unique, inverse = distinct(
        np.array([2**63 + 1, 3, 2**63, 1, 3, 2**63 + 1], np.uint64)
    )
    assert (unique.tolist(), inverse.tolist()) == (
        [1, 3, 2**63, 2**63 + 1],
        [3, 1, 2, 0, 1, 3],
    )
