"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each text is mapped to a short feature vector, transformed to be roughly normal. Each class is
modelled as a Gaussian, and the score is the posterior of the high-quality class. Training needs only
each class's count, sum and sum of products, so Spark aggregates those over all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.arrays import duplicate_mask
from triplake.llm.documents import doc_id_column
from triplake.llm.text_statistics import TokenizedTexts
from triplake.llm.texts import TextBatch, matrix_to_list_array, make_text_udf
from triplake.operators.joins import skew_safe_join
from triplake.session import materialize

_STATISTIC_COUNT = 12


@dataclass(frozen=True)
class _Gaussian:
    """A class's mean, the inverse of its covariance's Cholesky factor, and its constant terms."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> _Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis_squared = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - mahalanobis_squared / 2


@dataclass(frozen=True)
class QualityModel:
    """The low- and high-quality class densities, or only a ``prior`` if a class had no examples."""

    prior: float
    classes: tuple[_Gaussian, ...] = ()

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] per row of :func:`compute_document_statistics`."""

        def compute_posterior(vectors: pa.Array) -> pa.Array:
            features = vectors.flatten().to_numpy().reshape(-1, _STATISTIC_COUNT)
            log_negative, log_positive = (
                gaussian.log_density(features) for gaussian in self.classes
            )
            return pa.array(
                np.exp(log_positive - np.logaddexp(log_negative, log_positive))
            )

        score = F.lit(self.prior)
        if self.classes:
            score = F.arrow_udf(compute_posterior, "double")("statistics")
        return statistics.select("doc_id", score.alias("score"))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and return a ``score`` for every document.

    The score depends only on the text, and null text is treated as empty. The texts are scanned
    once.
    """
    statistics = materialize(compute_document_statistics(docs))
    return fit_quality_model(statistics, labels).score(statistics)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` feature vector for each document."""
    statistics_udf = make_text_udf(
        lambda texts: matrix_to_list_array(_compute_statistics(texts)), "array<double>"
    )
    return docs.select(
        doc_id_column(docs), statistics_udf(docs["text"]).alias("statistics")
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a Gaussian per class on all documents with ``quality`` 0 or 1 in ``labels``.

    Each class's covariance is shrunk towards the pooled covariance by ``pooling``, then towards the
    diagonal of overall variances by ``shrinkage``. This keeps it invertible even for one example.

    Other labels and null ids are ignored. Duplicate labels count once, and a document with both
    labels counts in both classes. If a class has no examples, every document's score is the
    smoothed fraction of positive examples.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("need 0 <= pooling <= 1 and 0 < shrinkage <= 1")
    moments = _compute_class_moments(statistics, labels)
    counts = moments[:, 0, 0]
    prior = float((counts[1] + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(prior)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    variances = np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-6)
    classes = []
    for mean, class_cov, class_prior in zip(means, covariances, (1 - prior, prior)):
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + shrinkage * np.diag(variances)
        classes.append(_Gaussian.of(mean, shrunk_cov, class_prior))
    return QualityModel(prior, tuple(classes))


def _compute_class_moments(statistics: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer products of each class's feature vectors, with a 1 prepended to each vector."""
    augmented_dim = _STATISTIC_COUNT + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, augmented_dim, augmented_dim))
        for batch in batches:
            features = (
                batch["statistics"].flatten().to_numpy().reshape(-1, augmented_dim - 1)
            )
            augmented = np.insert(features, 0, 1, axis=1)
            batch_labels = batch["quality"].to_numpy()
            for label in (0, 1):
                sums[label] += (
                    augmented[batch_labels == label].T
                    @ augmented[batch_labels == label]
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    valid_labels = labels.filter(labels["quality"].isin(0, 1))
    valid_labels = valid_labels.select(
        doc_id_column(valid_labels), valid_labels["quality"].cast("int")
    ).distinct()
    examples = skew_safe_join(statistics, valid_labels, ["doc_id"]).select(
        "quality", "statistics"
    )
    partial_sums = examples.mapInArrow(
        compute_partial_sums, "cell bigint, total double"
    )
    moments = np.zeros((2, augmented_dim, augmented_dim))
    for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[flat_index] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _compute_statistics(texts: TextBatch) -> np.ndarray:
    """Compute log-scaled sizes, and ratios with a variance-stabilising arcsine square root transform."""
    tokenized = TokenizedTexts.of(texts)
    words, lines = tokenized.words, tokenized.lines
    char_counts = tokenized.characters(texts.bounds[:-1])
    visible_chars = char_counts["visible"]
    line_bytes = lines.ends - lines.starts
    duplicate_word_counts = words.totals(
        duplicate_mask(tokenized.word_hashes, words.owners)
    )

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        # Smooth the denominator by 10 so very short texts do not get extreme ratios by chance.
        return np.arcsin(np.sqrt(count / (total + 10)))

    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log((visible_chars + 50) / (words.counts + 10)),
            np.log((words.counts + 10) / (lines.counts + 1)),
            arcsine_ratio(char_counts["upper"], visible_chars),
            arcsine_ratio(char_counts["digit"], visible_chars),
            arcsine_ratio(char_counts["symbol"], visible_chars),
            arcsine_ratio(char_counts["exclamation"], visible_chars),
            arcsine_ratio(char_counts["stop"], visible_chars),
            arcsine_ratio(duplicate_word_counts, words.counts),
            arcsine_ratio(words.totals(tokenized.stutters()), words.counts),
            arcsine_ratio(tokenized.repeated_word_counts(), words.counts),
            arcsine_ratio(
                lines.totals(line_bytes * tokenized.duplicate_lines()),
                lines.totals(line_bytes),
            ),
        ]
    )
