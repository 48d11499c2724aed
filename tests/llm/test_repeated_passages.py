"""Tests for passage deduplication and the underlying Burrows-Wheeler routines."""

from __future__ import annotations

import os
import random
from itertools import pairwise

import numpy as np
import pytest

from tests.helpers import to_multiset, get_executed_plan
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, generate_text
from triplake.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from triplake.llm.repeated_passages import remove_repeated_passages

PASSAGE = generate_text(1, 60)
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
DOCS = [
    (5, f"{generate_text(2, 20)} {PASSAGE} {generate_text(3, 20)}"),
    (3, f"{PASSAGE[:200]}!{PASSAGE[201:]}"),
    (4, PASSAGE),
    (6, PASSAGE),
    (10, LETTERS),
    (11, f"<{LETTERS[:49]}> <{LETTERS[5:55]}>"),
    (12, LETTERS[:30]),
    (13, LETTERS[30:]),
    (20, generate_text(4, 30) * 2),
    (21, "é" * 40),
    (22, "a" + "é" * 26 + "è"),
    (23, "x" * 120),
    (None, PASSAGE[100:]),
    *EDGE_CASE_DOCS,
]


def run_passage_dedup(spark, docs, **options):
    rows = remove_repeated_passages(
        create_documents_df(spark, docs), **options
    ).collect()
    return to_multiset(
        [(*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept)) for row in rows]
    )


@pytest.mark.parametrize("alphabet", [1, 2, 4, 257])
@pytest.mark.parametrize("limit", [1, 5, 50])
def test_suffix_array_and_capped_lcp_array_match_brute_force(alphabet, limit):
    base_symbols = (
        np.random.default_rng(alphabet).integers(1, alphabet + 1, 150).tolist()
    )
    symbols = [*base_symbols, *base_symbols[20:], 0]
    expected_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    common_prefixes = [
        os.path.commonprefix([symbols[a:], symbols[b:]])
        for a, b in pairwise(expected_order)
    ]
    suffix_array = build_suffix_array(np.array(symbols, np.uint16))
    assert suffix_array.tolist() == expected_order
    lcp_array = build_lcp_array(np.array(symbols)[suffix_array - 1], limit)
    assert lcp_array.tolist() == [
        0,
        *(min(len(prefix), limit) for prefix in common_prefixes),
    ]


@pytest.mark.parametrize("options", [{}, {"crowded_above": 2, "block_bytes": 600}])
def test_removes_exactly_the_passages_seen_in_earlier_docs(spark, options):
    actual = run_passage_dedup(spark, DOCS, **options)
    assert actual == to_multiset(brute_force.without_repeats(DOCS, 50))
    removed = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert (removed[11], removed[22], removed[9011]) == (
        ((53, 103),),
        ((1, 54),),
        ((0, 70_000),),
    )
    assert removed[3] == removed[13] == removed[20] == removed[9007] == ()


@pytest.mark.parametrize("min_bytes", [3, 12, 140])
def test_removes_dense_overlapping_repeats(spark, min_bytes):
    rng = random.Random(min_bytes)
    parts = ["".join(rng.choices("ab\0\n", k=min_bytes // 2 + n)) for n in range(6)]
    docs = [
        (rng.randrange(40), "".join(rng.choices(parts, k=n % 7))) for n in range(60)
    ]
    actual = run_passage_dedup(
        spark, docs, min_bytes=min_bytes, crowded_above=12, block_bytes=3000
    )
    assert actual == to_multiset(brute_force.without_repeats(docs, min_bytes))


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    result_df = remove_repeated_passages(create_documents_df(spark, []))
    assert "Exchange" not in get_executed_plan(result_df) and result_df.isEmpty()
