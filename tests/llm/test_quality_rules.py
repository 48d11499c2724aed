"""Tests for the quality rules and the line-level conditional random field (CRF)."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from tests.helpers import to_multiset, column
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, generate_text, words
from triplake.llm.line_crf import UNLABELLED, LineCRF
from triplake.llm.quality_rules import (
    fit_line_model,
    evaluate_quality,
    filter_by_quality,
)

# The boilerplate and low-quality text below are synthetic.
MENU = "Home\nAbout us\nShop\nContact\nLogin"
FIVE_WORDS = "one two three four five"
DOCS = [
    *((n, generate_text(n, 90)) for n in range(20)),
    *(
        (n, f"{MENU}\n{generate_text(n, 90)}\nPrivacy policy | Terms")
        for n in range(20, 30)
    ),
    (30, " | ".join(words(30, 60))),
    (31, "!! ".join(words(31, 60)).upper()),
    (32, "\n".join(words(32, 60))),
    (33, f"{FIVE_WORDS} {generate_text(33, 40)} {FIVE_WORDS}"),
    (34, f"{FIVE_WORDS} {generate_text(34, 39)} {FIVE_WORDS}"),
    (
        35,
        f"{generate_text(35, 30)}\nYes.\n{generate_text(36, 30)}\n\n{MENU}\nMore.\nCart\nHelp",
    ),
    (37, generate_text(37, 10)),
    (38, generate_text(38, 9)),
    (39, "a b\r\na b\na b\n \n \n$5 & <b>"),
    *EDGE_CASE_DOCS,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_line_model(create_documents_df(spark, DOCS))


@pytest.fixture(scope="module")
def verdicts(spark, model):
    return evaluate_quality(create_documents_df(spark, DOCS), model).collect()


def test_text_stats_match_brute_force(verdicts):
    expected = [
        (doc_id, *brute_force.compute_text_stats(text)) for doc_id, text in DOCS
    ]
    assert to_multiset([row[:7] for row in verdicts]) == to_multiset(expected)


def test_keeps_prose_and_rejects_low_quality_docs(verdicts):
    kept_ids = {row.doc_id for row in verdicts if row.kept}
    assert kept_ids == {*range(30), 33, 35, 37, None, 9007, 9008, -9010}


def test_short_line_inherits_label_from_adjacent_lines(verdicts):
    [mixed_doc] = (row for row in verdicts if row.doc_id == 35)
    assert mixed_doc.boilerplate_lines == list(range(4, 12))


def test_filter_returns_passing_rows_unchanged(spark, model, verdicts):
    docs_df = create_documents_df(spark, DOCS)
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df) == to_multiset(
        [doc for doc, row in zip(docs_df.collect(), verdicts) if row.kept]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_handles_empty_input_and_blank_docs(spark, rows):
    assert column(evaluate_quality(create_documents_df(spark, rows)), "kept") == [
        False
    ] * len(rows)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    model = LineCRF(np.ones(1), rng.normal(size=(2, 2)))
    emissions = rng.normal(size=9)

    def score_labels(labels: tuple[int, ...]) -> float:
        return emissions @ labels + sum(
            model.transitions[pair] for pair in pairwise(labels)
        )

    best_labels = list(max(product((0, 1), repeat=9), key=score_labels))
    assert (
        model.decode(np.tile(emissions, 2)[:, None], np.array([0, 9, 9, 18])).tolist()
        == best_labels * 2
    )


def test_crf_trained_on_partial_labels_outperforms_per_line_baseline():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 16, 600)
    y_true = np.cumsum(rng.random(lengths.sum()) < 0.08) % 2
    features = np.column_stack(
        [np.ones(len(y_true)), y_true + rng.normal(0, 0.7, len(y_true))]
    )
    labels = np.where(rng.random(len(y_true)) < 0.3, UNLABELLED, y_true)
    train_size = lengths[:300].sum()
    model = LineCRF.fit(features[:train_size], labels[:train_size], lengths[:300])
    y_pred = model.decode(features[train_size:], np.cumsum([0, *lengths[300:]]))
    y_baseline = features[train_size:, 1] > 0.5
    assert (y_pred == y_true[train_size:]).mean() > (
        y_baseline == y_true[train_size:]
    ).mean() + 0.08
