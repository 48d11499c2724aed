"""Tests for detecting benchmark contamination in documents."""

from __future__ import annotations

import pytest

from tests.helpers import to_multiset, create_df
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, words
from triplake.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)

QUESTION = [f"q{n}" for n in range(30)]
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[:14])),
    (9, "What is 2+2?"),
    (3, "Éclair"),
    (4, "six short words make this item"),
    (None, "an item without id"),
    (5, None),
    (6, "?!"),
    (7, " ".join(words(9010, 30_000)[-13:])),
]
DOCS = [
    (1, ", ".join(QUESTION).upper()),
    (2, " ".join(QUESTION[3:15])),
    (3, " ".join(QUESTION[15:])),
    (4, " ".join([*words(4, 247), *QUESTION[5:18]])),
    (5, " ".join([*words(5, 248), *QUESTION[5:18]])),
    (6, " ".join([*QUESTION[10:16], "changed", *QUESTION[17:23]])),
    (7, "So what is 2 + 2? what is 2 2 2"),
    (7, "So what is 2 + 2? what is 2 2 2"),
    (8, "éclair, but not ÉCLAIR"),
    (9, "short words make this item six"),
    (10, "six short words"),
    (11, "make this item"),
    (None, "An item without id"),
    *EDGE_CASE_DOCS,
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id bigint, text string", items)


def test_hits_match_brute_force_reference(spark):
    rows = find_contamination(
        create_documents_df(spark, DOCS), create_benchmark_df(spark)
    ).collect()
    actual, expected = [], []
    for row in rows:
        hit_positions = frozenset(
            i for start, end in row.hits for i in range(start, end)
        )
        actual.append(
            (row.doc_id, row.n_words, row.n_hit, hit_positions, tuple(row.item_ids))
        )
    for doc_id, text in DOCS:
        hit_positions, item_ids = brute_force.find_benchmark_hits(text, BENCHMARK_ITEMS)
        n_words = len(brute_force.tokenize_normalized(text))
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                frozenset(hit_positions),
                tuple(item_ids),
            )
        )
    assert to_multiset(actual) == to_multiset(expected)
    assert {row.doc_id for row in rows if row.contaminated} == {1, 3, 4, 7, 8, None}


def test_lower_containment_threshold_drops_passage_with_one_edit(spark):
    two_edit_text = " ".join(
        [*QUESTION[10:13], "x", *QUESTION[14:19], "y", *QUESTION[20:23]]
    )
    docs = create_documents_df(
        spark, [DOCS[5], (1, two_edit_text), (1, two_edit_text), (2, None)]
    )
    clean_df = drop_contaminated(
        docs, create_benchmark_df(spark), OverlapConfig(containment=0.6)
    )
    assert clean_df.columns == docs.columns and to_multiset(clean_df) == to_multiset(
        docs.filter("doc_id != 6")
    )


@pytest.mark.parametrize(("docs", "items"), [([], BENCHMARK_ITEMS), (DOCS[:3], [])])
def test_no_hits_when_either_table_is_empty(spark, docs, items):
    rows = find_contamination(
        create_documents_df(spark, docs), create_benchmark_df(spark, items)
    ).collect()
    assert [row.n_hit for row in rows] == [0] * len(docs)
