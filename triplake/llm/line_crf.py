"""A linear-chain conditional random field with two labels: content and boilerplate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BOILERPLATE, CONTENT, UNLABELLED = 0, 1, -1

_TRAINING_STEPS = 100
_LEARNING_RATE = 0.25


@dataclass(frozen=True)
class LineCRF:
    """Scores a label sequence as ``features @ weights`` per content line, plus transition scores.

    ``transitions[a, b]`` is the score of a transition from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float = 0.1,
    ) -> LineCRF:
        """Maximise the log-likelihood minus ``l2_penalty`` times half the squared parameter norm.

        The lines form consecutive sequences of the given ``lengths``. ``UNLABELLED`` lines are
        marginalised out. With no labels, all parameters stay zero and every line decodes as content.
        """
        n_features = features.shape[1]
        parameters = np.zeros(n_features + 4)
        sequence_mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
        label_mask = np.stack([labels != CONTENT, labels != BOILERPLATE])
        moment1 = np.zeros_like(parameters)
        moment2 = np.zeros_like(parameters)
        for step in range(1, _TRAINING_STEPS + 1):
            transition_potentials = np.exp(parameters[n_features:].reshape(2, 2))
            half_scores = np.clip(features @ parameters[:n_features], -40, 40) / 2
            emission_potentials = np.exp(np.stack([-half_scores, half_scores]))
            clamped_marginals, clamped_counts = _forward_backward(
                emission_potentials * label_mask, transition_potentials, sequence_mask
            )
            model_marginals, model_counts = _forward_backward(
                emission_potentials, transition_potentials, sequence_mask
            )
            gradient = np.append(
                (clamped_marginals - model_marginals) @ features,
                clamped_counts - model_counts,
            )
            gradient -= l2_penalty * parameters
            # Adam update (Kingma and Ba, 2015) with the default decay rates.
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.999 * moment2 + 0.001 * gradient**2
            denominator = np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8
            parameters += _LEARNING_RATE * moment1 / (1 - 0.9**step) / denominator
        return cls(parameters[:n_features], parameters[n_features:].reshape(2, 2))

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Decode each sequence delimited by ``bounds`` and return a mask of the content lines."""
        emission_scores = (features @ self.weights).tolist()
        offsets = bounds.tolist()
        paths = (
            self._viterbi(emission_scores[start:end])
            for start, end in zip(offsets, offsets[1:])
        )
        return np.array([label for path in paths for label in path], bool)

    def _viterbi(self, emission_scores: Sequence[float]) -> list[bool]:
        """Return the most likely labels for one sequence, breaking ties in favour of content."""
        if not emission_scores:
            return []
        (stay_boilerplate, to_content), (to_boilerplate, stay_content) = (
            self.transitions.tolist()
        )
        boilerplate_score = 0.0
        content_score = emission_scores[0]
        backpointers = []
        for emission_score in emission_scores[1:]:
            boilerplate_candidates = (
                boilerplate_score + stay_boilerplate,
                content_score + to_boilerplate,
            )
            content_candidates = (
                boilerplate_score + to_content,
                content_score + stay_content,
            )
            backpointers.append(
                (
                    boilerplate_candidates[1] >= boilerplate_candidates[0],
                    content_candidates[1] >= content_candidates[0],
                )
            )
            boilerplate_score = max(boilerplate_candidates)
            content_score = max(content_candidates) + emission_score
        labels = [content_score >= boilerplate_score]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def _forward_backward(
    emission_potentials: np.ndarray,
    transition_potentials: np.ndarray,
    sequence_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal probability of being content, and the expected transition counts.

    Runs the forward-backward algorithm on all sequences as a batch. ``sequence_mask`` has shape
    (sequences, positions) and is true for lines and false for padding.
    """
    n_sequences, max_length = sequence_mask.shape
    padded_emissions = np.ones((max_length, 2, n_sequences))
    padded_emissions.transpose(1, 2, 0)[:, sequence_mask] = emission_potentials
    alpha = np.empty_like(padded_emissions)
    for t in range(max_length):
        unscaled_alpha = padded_emissions[t] * (
            transition_potentials.T @ alpha[t - 1] if t else 1
        )
        alpha[t] = unscaled_alpha / unscaled_alpha.sum(axis=0)
    beta = np.ones_like(padded_emissions)
    transition_counts = np.zeros((2, 2))
    for t in range(max_length - 1, 0, -1):
        weighted_beta = padded_emissions[t] * beta[t]
        unscaled_beta = transition_potentials @ weighted_beta
        scale = (alpha[t - 1] * unscaled_beta).sum(axis=0)
        transition_counts += transition_potentials * (
            (alpha[t - 1] * sequence_mask[:, t] / scale) @ weighted_beta.T
        )
        beta[t - 1] = np.where(sequence_mask[:, t], unscaled_beta / scale, 1)
    marginals = alpha * beta
    return (marginals[:, CONTENT] / marginals.sum(axis=1)).T[
        sequence_mask
    ], transition_counts
