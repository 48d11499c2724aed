"""Tests for language-model scoring with the probabilistic suffix tree."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import SuffixTree
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df
from triplake.llm.blocks import BlockStore
from triplake.llm.suffix_tree import SuffixTreeConfig, score_by_suffix_tree
from triplake.llm.texts import TextBatch

# The word after "then" can only be predicted from the word two positions before "then".
PHRASES = ["Red and then stop", "green and then go", "a", "b", "c", "d"]
RNG = random.Random(0)
DOCS = [
    (n, " ".join(RNG.choices(PHRASES, k=n % 25))) for n in range(100)
] + EDGE_CASE_DOCS
TRAINING_TEXTS = [text for doc_id, text in DOCS if doc_id is not None and doc_id % 5]


@pytest.fixture(scope="module")
def scored(spark):
    docs_df = create_documents_df(spark, DOCS)
    return score_by_suffix_tree(
        docs_df, docs_df.doc_id % 5 != 0, SuffixTreeConfig(min_count=8), 5000
    )


@pytest.fixture(scope="module")
def plain_tree():
    return SuffixTree(TRAINING_TEXTS, depth=3, min_count=8)


def test_scores_match_reference_tree(scored, plain_tree):
    def sort_key(row: tuple) -> tuple:
        return str(row[0]), row[1], round(row[-1], 6)

    actual = sorted(
        ((row[0], *row[2:7]) for row in scored.scores.collect()), key=sort_key
    )
    expected = sorted(
        ((doc_id, *plain_tree.scores(text)) for doc_id, text in DOCS), key=sort_key
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_retains_only_informative_contexts(scored, plain_tree):
    assert ("red", "and", "then") in plain_tree.retained
    assert ("c", "b", "a") not in plain_tree.retained
    nodes_pdf = scored.nodes.toPandas()
    assert len(plain_tree.retained) == nodes_pdf["retained"].sum() < len(nodes_pdf) / 2


def test_retains_rare_context_in_large_corpus(spark):
    rows = [
        *[(1, "a " * 100_000)] * 22,
        *[(2, "a rare word")] * 20,
        (3, "unseen rare word"),
    ]
    docs_df = create_documents_df(spark, rows)
    held_out = (
        score_by_suffix_tree(docs_df, docs_df.doc_id != 3)
        .scores.where("doc_id = 3")
        .first()
    )
    assert held_out.train_tokens == 2_200_102
    # "word" is scored with context "rare", and the end token with context "rare word".
    assert held_out.mean_depth == (0 + 0 + 1 + 2) / 4


def test_retains_suffix_in_blocks_without_the_divergent_context(spark):
    # A one-word context is uninformative, while a two-word context determines the next word.
    rows = [*[(1, "a a b b " * 200)] * 3, (2, "unseen a b")]
    docs_df = create_documents_df(spark, rows)
    scored = score_by_suffix_tree(docs_df, docs_df.doc_id == 1, block_bytes=100)
    assert (
        scored.nodes.where("depth = 1 AND retained AND divergence < 0.01").count() == 2
    )
    held_out = scored.scores.where("doc_id = 2").first()
    reference_tree = SuffixTree([text for _, text in rows[:-1]], depth=3, min_count=20)
    assert held_out[2:] == pytest.approx(
        (*reference_tree.scores("unseen a b"), (0 + 0 + 1 + 2) / 4)
    )


def test_probabilities_sum_to_one_for_each_context(plain_tree):
    tokens = [*plain_tree.after[()], "an unknown word"]
    for context in plain_tree.retained:
        assert sum(
            plain_tree.probability(context, token) for token in tokens
        ) == pytest.approx(1)


def test_context_improves_held_out_likelihood_over_unigram_baseline(scored):
    held_out_df = scored.scores.where("NOT trained_on AND doc_id BETWEEN 0 AND 99")
    context_score, unigram_score = held_out_df.agg(
        F.sum("score"), F.sum("unigram_score")
    ).first()
    assert unigram_score * 0.5 < context_score < 0


def test_scores_are_zero_without_training_data(spark):
    docs_df = create_documents_df(spark, [(1, "a b"), (2, None)])
    config = SuffixTreeConfig(max_depth=1)
    rows = (
        score_by_suffix_tree(docs_df, F.lit(False), config)
        .scores.orderBy("doc_id")
        .collect()
    )
    assert [row[2:7] for row in rows] == [(3, 0, 0, 0, 0), (1, 0, 0, 0, 0)]


def test_empty_input_returns_no_scores(spark):
    scored = score_by_suffix_tree(
        create_documents_df(spark, []), settings=SuffixTreeConfig(max_depth=1)
    )
    assert scored.scores.isEmpty() and scored.nodes.isEmpty()


def test_context_lookup_payload_is_smaller_than_context_hash(spark, monkeypatch):
    words = [f"w{n}" for n in range(20_000)] * 4
    random.Random(0).shuffle(words)
    original_map, payload_sizes = BlockStore._map, []

    def map_and_record_size(blocks, function, schema):
        result_df = original_map(blocks, function, schema)
        if "keys" in result_df.columns:
            payload_sizes.append(
                result_df.agg(F.sum(F.length("keys") + F.length("data"))).first()[0]
                or 0
            )
        return result_df

    monkeypatch.setattr(BlockStore, "_map", map_and_record_size)
    docs_df = create_documents_df(spark, [(1, " ".join(words))])
    score_by_suffix_tree(docs_df, settings=SuffixTreeConfig(max_depth=1, min_count=2))
    assert max(payload_sizes[2:]) < 6 * 20_000


@pytest.mark.parametrize("margin", [-1e-9, 1e-9])
def test_pruning_is_exact_near_divergence_threshold(spark, scored, margin):
    node = scored.nodes.where("depth = 1").orderBy(F.desc("divergence")).first()
    docs_df = create_documents_df(spark, DOCS)
    config = SuffixTreeConfig(1, 8, node.divergence + margin)
    nodes_df = score_by_suffix_tree(
        docs_df, docs_df.doc_id % 5 != 0, config, 5000
    ).nodes
    assert nodes_df.where(nodes_df.context == node.context).first().retained == (
        margin < 0
    )


def test_contexts_stay_distinct_when_upper_hash_bits_collide(spark):
    words = np.array([f"w{n}" for n in range(400_000)])
    batch = TextBatch.of(pa.array(words))
    upper_bits = batch.hashes(batch.words()) >> 32
    values, counts = np.unique(upper_bits, return_counts=True)
    word_a, word_b = words[upper_bits == values[counts == 2][0]]
    rows = [(1, f"{word_a} a"), (2, f"{word_b} b"), (3, f"{word_b} c")] * 20
    scored = score_by_suffix_tree(
        create_documents_df(spark, rows), None, SuffixTreeConfig(max_depth=1), 100
    )
    reference_tree = SuffixTree([text for _, text in rows], depth=1, min_count=20)
    expected = {doc_id: reference_tree.scores(text)[-1] for doc_id, text in rows}
    assert {row.doc_id: row.score for row in scored.scores.collect()} == pytest.approx(
        expected
    )
