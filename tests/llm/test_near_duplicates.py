"""Tests for near-duplicate clustering, MinHash signatures and connected components."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.helpers import to_multiset, create_df
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, words
from triplake.llm.bag_minhash import ShingleBags
from triplake.llm.components import find_component_roots
from triplake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from triplake.llm.texts import TextBatch
from triplake.session import materialize, settings


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def make_shingle_bags(*texts: str) -> ShingleBags:
    return ShingleBags.of(TextBatch.of(pa.array(texts)), 5)


LONG = words(1, 400)
REFRAIN = words(2, 6)
SHARED = words(3, 80)
DOCS = [
    # A chain in which only adjacent documents are similar, and a pair exactly at the threshold.
    *((20 - n, text(LONG[8 * n : 8 * n + 100])) for n in range(12)),
    (30, text(words(4, 44))),
    (31, text(words(4, 54))),
    (32, text(words(5, 44))),
    (33, text(words(5, 55))),
    # The same set of shingles with different frequencies.
    (40, text(REFRAIN * 3)),
    (41, text(REFRAIN * 30)),
    (42, text(REFRAIN * 28)),
    *((50 + n, text(SHARED, words(50 + n, 14))) for n in range(20)),
    *((100 + n, text(words(6, 60))) for n in range(30)),
    (140, "Some Short text"),
    (141, "some  short\nTEXT"),
    (None, text(words(6, 61))),
    *EDGE_CASE_DOCS,
]


@pytest.mark.parametrize(
    "pair",
    [
        (text(REFRAIN * 3), text(REFRAIN * 30)),
        (text(REFRAIN * 21, LONG[:40]), text(REFRAIN * 13, LONG[:60])),
        (text(LONG), text(LONG[40:])),
        (text(LONG[:5]), text(LONG[:6])),
        (text(LONG), text(SHARED)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(pair):
    expected = brute_force.weighted_jaccard(*map(brute_force.shingle_bag, pair))
    sig_a = make_shingle_bags(pair[0]).signatures(10_000)[0]
    sig_b = make_shingle_bags("", pair[1]).signatures(10_000)[1]
    assert (sig_a == sig_b).mean() == pytest.approx(expected, abs=0.015)
    assert make_shingle_bags(pair[0]).similarity(
        make_shingle_bags(pair[1])
    ).tolist() == [expected]


def test_clusters_match_brute_force(spark):
    actual = (
        cluster_near_duplicates(create_documents_df(spark, DOCS))
        .select("doc_id", "class_id")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(brute_force.find_duplicate_clusters(DOCS))
    cluster_by_doc = dict(actual)
    expected = {20: 9, 31: 30, 33: 33, 40: 40, 42: 41, 69: 69, 141: 140, 9003: 9001}
    assert {doc_id: cluster_by_doc[doc_id] for doc_id in expected} == expected


def test_keeps_one_row_per_cluster_when_all_texts_share_an_lsh_bucket(
    spark, monkeypatch
):
    def single_bucket_keys(signatures, bands):
        return (signatures[:, :bands] < 0).astype("int64")

    monkeypatch.setattr("triplake.llm.near_duplicates.band_keys", single_bucket_keys)
    docs_df = create_documents_df(spark, DOCS)
    deduped_df = drop_near_duplicates(docs_df, SimilarityConfig(bands=1))
    assert deduped_df.columns == docs_df.columns
    root_ids = {
        doc_id
        for doc_id, root_id in brute_force.find_duplicate_clusters(DOCS)
        if doc_id == root_id
    }
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        [(doc_id,) for doc_id in [*root_ids, 9008]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(0)
    path = rng.sample(range(40), 16)
    edges = [*zip(path, path[1:]), *((n, 70) for n in range(50, 90)), (45, 45)]
    edges_df = create_df(spark, "a bigint, b bigint", edges)
    edges_df = edges_df.selectExpr(
        "struct(a AS id) AS node", "struct(b AS id) AS other"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots_df = find_component_roots(edges_df, materialize).select(
            "node.id", "root.id"
        )
    expected = enumerate(brute_force.connected_components(90, edges))
    assert to_multiset(roots_df) == to_multiset(
        [(node, root) for node, root in expected if node != root]
    )
