"""Validate the built-in queries on the shared corpus against SQL, brute force and held-out labels."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.helpers import to_multiset
from tests.llm import brute_force
from tests.runs import parametrize_datasets
from triplake.llm import queries, queries_sql


def parametrize_corpus(*query_fns, size="small_dir"):
    return parametrize_datasets(*query_fns, datasets=[size])


def texts(result) -> list[tuple[int, str]]:
    return result.sql("SELECT doc_id, text FROM documents").fetchall()


def get_quality_labels(result) -> dict[int, int]:
    return dict(result.sql("SELECT doc_id, quality FROM labels").fetchall())


@parametrize_corpus(queries.benchmark_contamination)
def test_contamination_matches_sql(result):
    result.assert_matches(queries_sql.BENCHMARK_CONTAMINATION)
    assert any(row[-1] for row in result.rows)


@parametrize_corpus(queries.repeated_passage_removal)
def test_removed_passages_match_sql(result):
    result.assert_matches(queries_sql.TEXT_WITHOUT_REPEATED_PASSAGES)


@parametrize_corpus(
    queries.secret_spans, queries.personal_data_spans, size="medium_dir"
)
def test_span_counts_and_digests_match_brute_force(result):
    kinds, find_spans = ("assign", "access", "hex"), brute_force.generic_secrets
    if result.query is queries.personal_data_spans:
        kinds, find_spans = (
            "email",
            "ip",
            "card",
            "phone",
        ), brute_force.well_formed_personal_data
    count_columns = "".join(f"n_{kind} bigint, " for kind in kinds)
    assert (
        result.columns
        == f"doc_id bigint, {count_columns}base_sha256 string, spans string"
    )
    rows_by_doc = result.by_key(1)
    for doc_id, text in texts(result):
        *counts, digest, spans = rows_by_doc[doc_id,]
        expected_spans, expected_counts = brute_force.format_spans(
            find_spans(text)
        ), Counter(span[0] for span in find_spans(text))
        assert (counts, digest) == (
            [expected_counts[kind] for kind in kinds],
            brute_force.sha256(expected_spans),
        )
        assert (
            ",".join(span for span in spans.split(",") if span.startswith(kinds))
            == expected_spans
        )


@parametrize_corpus(queries.quality_scores, size="medium_dir")
def test_classifier_predicts_held_out_labels(result):
    assert (
        result.columns == "doc_id bigint, held_out boolean, score double, predicted int"
    )
    labels = get_quality_labels(result)
    correct = [
        row[3] == labels[row[0]] for row in result.rows if row[1] and row[0] in labels
    ]
    assert sum(correct) / len(correct) > 0.97


@parametrize_corpus(queries.language_model_scores)
def test_language_model_scores_match_reference_tree(result):
    rows_by_doc = result.by_key(1)
    training_texts = [
        text for doc_id, text in texts(result) if not rows_by_doc[doc_id,][0]
    ]
    reference_tree = brute_force.SuffixTree(training_texts, depth=3, min_count=20)
    for doc_id, text in texts(result):
        assert rows_by_doc[doc_id,][1:6] == pytest.approx(reference_tree.scores(text))


@parametrize_corpus(queries.quality_verdicts, size="medium_dir")
def test_quality_verdicts_agree_with_unseen_labels(result):
    expected = [
        (doc_id, *brute_force.compute_text_stats(text))
        for doc_id, text in texts(result)
    ]
    assert to_multiset([row[:7] for row in result.rows]) == to_multiset(expected)
    labels = get_quality_labels(result)
    correct = [
        row[7] == labels[row[0]]
        for row in result.rows
        if row[0] in labels and not row[6]
    ]
    assert sum(correct) / len(correct) > 0.98


@parametrize_corpus(queries.duplicate_classes, size="medium_dir")
def test_duplicate_clusters_match_brute_force(result):
    assert to_multiset(result.rows) == to_multiset(
        brute_force.find_duplicate_clusters(texts(result))
    )


@parametrize_corpus(queries.url_verdicts)
def test_every_page_verdict_follows_matched_url_rule(result):
    assert len(result.by_key(1)) == len(result.sql("FROM pages"))
    assert all(row[4] == queries.URL_RULES.get(row[3], row[4]) for row in result.rows)


@parametrize_corpus(queries.source_mixture, size="medium_dir")
def test_source_block_counts_match_target_weights(result):
    block_counts = Counter(
        block[1:] for block in {(row[0], row[2], row[3]) for row in result.rows}
    )
    assert all(
        abs(count - weight * block_counts.total()) < 1
        for (_, weight), count in block_counts.items()
    )
