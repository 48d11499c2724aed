"""Tests for mixing sources according to target weights."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, generate_text
from triplake.llm import pfair
from triplake.llm.mixing import mix_sources
from triplake.llm.pfair import PfairSchedule
from triplake.session import settings

DOCS = [(n, generate_text(n, 5 + n % 40)) for n in range(300)]
WEIGHTS = {"web": 0.5, "books": 0.3, None: 0.2, "absent": 9, "spam": 0}
SOURCE_EXPR = (
    "if(doc_id < 260, 'web', if(doc_id < 280, 'books', if(doc_id < 290, 'spam', NULL)))"
)


def max_schedule_lag(schedule, shares) -> Fraction:
    counts, lag = Counter(), Fraction(0)
    for num_slots, source in enumerate(schedule, 1):
        counts[source] += 1
        lag = max(
            lag,
            *(abs(counts[src] - share * num_slots) for src, share in shares.items()),
        )
    return lag


def run_mixing(spark, partitions: int):
    docs_df = create_documents_df(spark, DOCS).withColumn("source", F.expr(SOURCE_EXPR))
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        chunks = mix_sources(docs_df, WEIGHTS, block_chars=100).collect()
    return sorted(chunks, key=lambda row: row[:2])


@pytest.fixture(scope="module")
def stream(spark):
    return run_mixing(spark, partitions=3)


@pytest.mark.parametrize("seed", range(20))
def test_schedule_lag_stays_below_one_block(seed):
    rng = random.Random(seed)
    weights = [rng.choice([1, 1, 2, 3, 7, 40]) for _ in range(rng.randint(1, 12))]
    shares = {
        source: Fraction(weight, sum(weights)) for source, weight in enumerate(weights)
    }
    schedule = [
        turn.number for turn in PfairSchedule.of(weights).turns(0, 2 * sum(weights))
    ]
    assert max_schedule_lag(schedule, shares) < 1


@pytest.mark.parametrize("seed", range(20))
def test_slot_range_matches_slice_of_full_schedule(seed):
    rng = random.Random(seed)
    schedule = PfairSchedule.of([rng.random() ** 4 for _ in range(rng.randint(1, 12))])
    all_turns = list(schedule.turns(0, 400))
    assert all(
        list(schedule.turns(start, start + 5)) == all_turns[start : start + 5]
        for start in range(395)
    )


def test_schedule_does_not_drift_over_a_trillion_slots():
    weights = [
        Fraction("0.61803398875"),
        Fraction("0.38190601125"),
        Fraction("0.00006"),
    ]
    turns = list(
        PfairSchedule.of(list(map(float, weights))).turns(10**12, 10**12 + 40_000)
    )
    assert {turn.number for turn in turns} == {0, 1, 2}
    for slot, source_idx, block, _, _ in turns:
        assert weights[source_idx] * slot - 1 < block < weights[source_idx] * (slot + 1)


def test_skewed_weights_are_not_rounded(spark, monkeypatch):
    monkeypatch.setattr(pfair, "SLOTS_PER_RANGE", 1)
    shares = {
        "0": Fraction("0.66661"),
        "1": Fraction("0.33333"),
        "2": Fraction("0.00006"),
    }
    docs_df = create_documents_df(spark, DOCS[:3]).withColumn("source", F.col("doc_id"))
    weights = {source: float(share) for source, share in shares.items()}
    stream_df = mix_sources(docs_df, weights, total_chars=60_000, block_chars=1)
    slots, sources = zip(*sorted(stream_df.select("slot", "source").collect()))
    assert slots == tuple(range(60_000)) and max_schedule_lag(sources, shares) < 1


def test_every_stream_prefix_matches_target_weights(stream):
    sources = {row.slot: row.source for row in stream}
    lengths = Counter()
    for row in stream:
        assert (
            row.release <= row.slot < row.deadline and row.source == sources[row.slot]
        )
        assert row.offset == lengths[row.slot]
        lengths[row.slot] += len(row.text)
    total_chars = sum(len(text) for doc_id, text in DOCS if not 280 <= doc_id < 290)
    assert lengths == dict.fromkeys(range(-(-total_chars // 100)), 100)
    shares = {"web": Fraction(1, 2), "books": Fraction(3, 10), None: Fraction(1, 5)}
    assert max_schedule_lag(sources.values(), shares) < 1


def test_small_source_is_exhausted_before_next_epoch(stream):
    texts = defaultdict(str)
    for row in stream:
        texts[row.epoch, row.doc_id] += row.text
    assert all(
        texts[epoch, n] == DOCS[n][1] for epoch in (0, 1) for n in range(260, 280)
    )
    assert {row.epoch for row in stream if row.source == "web"} == {0}


def test_stream_is_independent_of_shuffle_partition_count(spark, stream):
    assert run_mixing(spark, partitions=17) == stream


def test_packing_preserves_edge_case_texts(spark):
    chunks_df = (
        mix_sources(create_documents_df(spark, EDGE_CASE_DOCS))
        .filter("epoch = 0")
        .orderBy("slot", "offset")
    )
    reassembled = []
    for row in chunks_df.collect():
        reassembled.append(
            (row.doc_id, (reassembled.pop()[1] if row.start else "") + row.text)
        )
    assert to_multiset(reassembled) == to_multiset(
        [doc for doc in EDGE_CASE_DOCS if doc[1]]
    )


def test_default_weights_downsample_large_sources(spark):
    docs_df = create_documents_df(spark, [(1, "a" * 900), (2, "b" * 100)]).withColumn(
        "source", F.col("doc_id")
    )
    char_counts_df = (
        mix_sources(docs_df, block_chars=50)
        .groupBy("source")
        .agg(F.sum(F.length("text")))
    )
    assert to_multiset(char_counts_df) == to_multiset([("1", 750), ("2", 250)])


def test_empty_input_returns_empty_stream(spark):
    assert mix_sources(create_documents_df(spark, [])).isEmpty()
    assert mix_sources(create_documents_df(spark, []), total_chars=100).isEmpty()
