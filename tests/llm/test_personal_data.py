"""Tests for PII detection and redaction. All addresses and numbers here are synthetic."""

from __future__ import annotations

from itertools import pairwise

import pytest

from tests.helpers import to_multiset
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df
from triplake.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from triplake.llm.spans import redact

PII_FORMAT_DOCS = [
    (1, "😀 a@b.example_c@d.example, x@y and 4111111111111111@cards.example"),
    (2, "192.0.2.255 192.0.2.256 0000000000192.0.2.1.7 99999999999.1.1.1 1.2.3"),
    (3, "4111-1111 1111-1111; 4111111111111112; 4111111111111111 00000; 0000000000000"),
    (4, "\ufeffé +1 (202) 555-0100\ufeff. +1 555 0100, +1234567890123456"),
    (4, "\ufeffé +1 (202) 555-0100\ufeff. +1 555 0100, +1234567890123456"),
    (5, "7 " * 30_000 + "/ 192.0.2.1"),
    (None, "mail none@example.org"),
]
# Seed emails bootstrap the "reach me" pattern, which matches the handles. Those in turn
# bootstrap the "alias" pattern, which matches one more identifier.
TRAINING_DOCS = [
    *((100 + n, f"reach me user{n}@example.org") for n in range(40)),
    *((200 + n, f"Reach me handle_{n}") for n in range(10)),
    *((300 + n, f"alias handle_{n}") for n in range(10)),
    *((400 + n, f"alias user{n}@example.org") for n in range(9)),
    (500, "alias night0wl"),
    (501, "seen with night0wl and model_500"),
    *((600 + n, "order same@example.org") for n in range(30)),
    (700, "order AB-123456"),
]
DOCS = [*PII_FORMAT_DOCS, *TRAINING_DOCS, *EDGE_CASE_DOCS]


@pytest.fixture(scope="module")
def spans(spark):
    return find_personal_data(create_documents_df(spark, DOCS))


def get_identifier_doc_ids(spans_df) -> set[int]:
    return {
        row.doc_id
        for row in spans_df.filter("kind = 'identifier'").select("doc.*").collect()
    }


def test_seed_spans_match_brute_force(spans):
    seeds_df = spans.filter("belief = 1").select("doc.doc_id", "kind", "start", "end")
    find_pii = brute_force.well_formed_personal_data
    assert to_multiset(seeds_df) == to_multiset(
        [(doc_id, *span) for doc_id, text in set(DOCS) for span in find_pii(text)]
    )


def test_bootstrapping_learns_patterns_from_discovered_identifiers(spans):
    assert get_identifier_doc_ids(spans) == {
        *range(200, 210),
        *range(300, 310),
        500,
        501,
    }


def test_single_pass_only_learns_patterns_from_seeds(spark):
    spans_df = find_personal_data(
        create_documents_df(spark, TRAINING_DOCS), BootstrapConfig(passes=1)
    )
    assert get_identifier_doc_ids(spans_df) == {*range(200, 210), *range(300, 310)}


def test_beliefs_converge_on_long_pattern_chain(spark):
    # Nine emails leave each cue just below the confidence threshold until the previous cue's
    # handle is detected.
    cues = "abcdefghi"
    rows = [
        *((100, f"{cue} user{n}@example.org") for cue in cues for n in range(9)),
        *(
            (n, f"{cue} handle_{n}")
            for n in range(len(cues))
            for cue in cues[n : n + 2]
        ),
    ]
    spans_df = find_personal_data(create_documents_df(spark, rows)).filter(
        "kind = 'identifier'"
    )
    belief_by_doc = dict(spans_df.select("doc.doc_id", "belief").collect())
    assert sorted(belief_by_doc) == list(range(len(cues)))

    beliefs = [belief_by_doc[n] for n in range(len(cues))]
    confidences = [
        (9 + beliefs[0]) / 12,
        *((9 + sum(pair)) / 13 for pair in pairwise(beliefs)),
    ]
    expected = [0.95 * max(confidences[n : n + 2]) for n in range(len(cues))]
    assert beliefs == pytest.approx(expected, abs=1e-8)


def test_redaction_only_changes_detected_spans(spark, spans):
    docs_df = create_documents_df(spark, DOCS)
    redacted_df = redact(docs_df, spans)
    rows = to_multiset(redacted_df.select("doc_id", "text"))
    assert redacted_df.columns == docs_df.columns and rows.total() == len(DOCS)
    assert rows >= to_multiset(EDGE_CASE_DOCS)
    assert rows[1, "😀 [EMAIL], x@y and [CARD]"] == 1
    assert rows[4, "\ufeffé [PHONE]\ufeff. +1 555 0100, +1234567890123456"] == 2
    assert (
        rows[None, "mail [EMAIL]"]
        == rows[501, "seen with [IDENTIFIER] and model_500"]
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(create_documents_df(spark, [])).isEmpty()
