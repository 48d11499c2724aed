"""Tests for secret scanning and trigram queries. All credentials here are fake."""

from __future__ import annotations

import random
import re

import pytest

from tests.helpers import to_multiset, get_executed_plan
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df
from triplake.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    find_secrets,
    build_trigram_index,
)
from triplake.llm.spans import Detector
from triplake.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query

FILLER = "Xy" * 20
DOCS = [
    (1, '😀 PassWord\' :  "abcdefghijkl" and api_key=abcdefghijk APIKEY=abcdefghijkl'),
    (2, "token=secret: abcdefghijklmnop"),
    (3, f"AKIA{'Z' * 13} AKIA{'Z' * 14}, token = {'a1' * 8} {'f' * 15}"),
    (3, f"AKIA{'Z' * 13} AKIA{'Z' * 14}, token = {'a1' * 8} {'f' * 15}"),
    (4, "ſecret=abcdefghijklm pas ass ssw swd"),
    (
        5,
        f"ghp_{FILLER} xoxb-{FILLER} sk_live_{FILLER} AIza{FILLER} eyJ{FILLER}.eyJ{FILLER}.x",
    ),
    (
        6,
        f"-----BEGIN TEST PRIVATE KEY-----\n{FILLER}\n----- db://user:invented@example.com",
    ),
    (None, f"é {'0f' * 8} " * 3000),
    *EDGE_CASE_DOCS,
]


def matches_query(query: str | TrigramQuery, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (any if query.any_part else all)(
        matches_query(part, text) for part in query.parts
    )


def test_spans_match_full_scan(spark):
    expected = []
    for doc_id, text in set(DOCS):
        expected += [(doc_id, *span) for span in brute_force.generic_secrets(text)]
        for rule in FORMAT_RULES:
            matches = re.finditer(rule.pattern, text or "")
            expected += [(doc_id, rule.kind, *match.span()) for match in matches]
    spans_df = find_secrets(create_documents_df(spark, DOCS)).select(
        "doc.doc_id", "kind", "start", "end"
    )
    assert to_multiset(spans_df) == to_multiset(expected)
    assert {kind for _, kind, _, _ in expected} == {rule.kind for rule in RULES}
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(spans_df))


def test_rules_only_run_on_trigram_index_candidates(spark):
    docs_df = create_documents_df(
        spark, [(1, "Badge 123"), (2, "badge 456"), (3, "bad edge 7")]
    )
    rules = [Detector("badge", "(?i)badge [0-9]+"), Detector("digits", "[0-9]{3}")]
    spans_df = find_secrets(
        docs_df, rules, build_trigram_index(docs_df.where("doc_id != 2"))
    )
    expected = [(1, "badge"), (1, "digits"), (2, "digits")]
    assert to_multiset(spans_df.select("doc.doc_id", "kind")) == to_multiset(expected)


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z0-9]+", {"aki", "kia"}),
        ("ab[cd]e", {"abc", "bce", "abd", "bde"}),
        ("(abc)+x|k{3}", {"abc", "bcx", "kkk"}),
        ("abcd?", {"abc"}),
        ("abc|de", set()),
        ("(abc)*", set()),
        (r"abc\p{L}", set()),
        ("[a[b]]cde", set()),
    ],
)
def test_query_contains_required_trigrams(pattern, trigrams):
    assert build_trigram_query(pattern).trigrams == trigrams


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)

    def generate_pattern(depth: int) -> str:
        atoms = ["a", "b", "ab", "ba", "B", "[ab]", "[^a]", ".", r"\b"]
        if depth:
            atoms += [
                f"{generate_pattern(0)}|{generate_pattern(0)}",
                generate_pattern(depth - 1),
            ]
        quantifiers = ["", "", "", "?", "*", "+", "{2}", "{2,4}"]
        return "".join(
            f"(?:{rng.choice(atoms)}){rng.choice(quantifiers)}" for _ in range(3)
        )

    texts = ["".join(rng.choices("aabbB ", k=8)) for _ in range(150)]
    for pattern in (generate_pattern(1) for _ in range(300)):
        query = build_trigram_query(pattern)
        assert all(
            matches_query(query, text) for text in texts if re.search(pattern, text)
        ), pattern
