"""Tests for the quadratic discriminant analysis (QDA) quality classifier."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import column, create_df
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, generate_text
from triplake.llm.quality_classifier import (
    classify_quality,
    compute_document_statistics,
    fit_quality_model,
)

LABEL_SCHEMA = "doc_id bigint, quality int"

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(text.split()[:4] * 30),
]
DOCS = [(n, generate_text(n, 20 + n)) for n in range(0, 240, 2)]
DOCS += [
    (n, TEXT_CORRUPTIONS[n % 3](generate_text(n, 20 + n))) for n in range(1, 240, 2)
]
TRAINING_LABELS = [(n, 1 - n % 2) for n in range(240) if n % 5]


def test_classifies_held_out_docs_and_scores_edge_cases(spark):
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [
            *TRAINING_LABELS,
            *TRAINING_LABELS[:9],
            (None, 0),
            (5, None),
            (10, 7),
            (777, 1),
        ],
    )
    docs_df = create_documents_df(spark, [*DOCS, *EDGE_CASE_DOCS, (500, DOCS[3][1])])
    rows = classify_quality(docs_df, labels_df).collect()
    scores = dict(rows)
    assert len(rows) == len(DOCS) + len(EDGE_CASE_DOCS) + 1
    assert all(0 <= score <= 1 for _, score in rows)
    assert all(round(scores[n]) == 1 - n % 2 for n in range(0, 240, 5))
    assert scores[9001] == scores[9002] and scores[500] == pytest.approx(
        scores[DOCS[3][0]]
    )


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    class_samples = [rng.normal(0, 1, (30, 12)), rng.normal(0.3, 0.8, (70, 12))]
    features = np.vstack(class_samples)
    stats_df = create_df(
        spark, "doc_id bigint, statistics array<double>", list(enumerate(features))
    )
    labels_df = create_df(spark, LABEL_SCHEMA, [(n, int(n >= 30)) for n in range(100)])
    scores_df = fit_quality_model(
        stats_df, labels_df, pooling=0.3, shrinkage=0.2
    ).score(stats_df)

    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = 0.3 * class_covs[0] + 0.7 * class_covs[1]
    densities = []
    for samples, class_cov in zip(class_samples, class_covs):
        covariance = 0.8 * (0.7 * class_cov + 0.3 * pooled_cov) + 0.2 * np.diag(
            features.var(axis=0)
        )
        centered = features - samples.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        sqrt_det = np.sqrt(np.linalg.det(covariance))
        densities.append((len(samples) + 1) * np.exp(-mahalanobis_sq / 2) / sqrt_det)
    actual = [row.score for row in scores_df.orderBy("doc_id").collect()]
    assert actual == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize(
    ("known", "wanted"),
    [([], [0.5, 0.5]), ([(1, 1), (2, 1)], [0.75, 0.75]), ([(1, 0), (2, 1)], [0, 1])],
)
def test_returns_scores_with_few_or_no_labels(spark, known, wanted):
    stats_df = compute_document_statistics(
        create_documents_df(spark, [(1, None), (2, generate_text(2, 50))])
    )
    model = fit_quality_model(stats_df, create_df(spark, LABEL_SCHEMA, known))
    assert column(model.score(stats_df), "score") == pytest.approx(wanted)


def test_empty_input_returns_no_scores(spark):
    assert classify_quality(
        create_documents_df(spark, []), create_df(spark, LABEL_SCHEMA, TRAINING_LABELS)
    ).isEmpty()
