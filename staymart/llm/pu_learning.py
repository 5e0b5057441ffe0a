"""A linear classifier trained with positive-unlabelled (PU) learning.

Given the class prior ``p`` and the mean scores ``P`` of the positive and ``U`` of the unlabelled examples, the risk
under the sigmoid loss is ``p * (1 - P) + max(0, U - p * P)`` (Kiryo et al., 2017). ``U - p * P`` is an unbiased
estimate of the loss on the unobserved negatives. The true loss is non-negative, so clamping it prevents overfitting.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_RIDGE_PENALTY = 1e-5
# (low, high) z-scores, relative to the positives, between which each ramp feature rises from 0 to 1. The ramps start
# outside normal variation, which a model trained on few positives would otherwise learn to reject.
_RAMPS = ((3.0, 6.0), (6.0, 12.0), (12.0, 30.0))
_MIN_DEVIATION = 0.002
# Recall on the positives at each candidate threshold used for prior estimation.
_CANDIDATE_RECALLS = np.linspace(0.3, 0.99, 70)


class FeatureBasis(NamedTuple):
    """Expands statistics into two-sided z-score ramp features, since outliers on either side can mean low quality."""

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def of(cls, positives: np.ndarray) -> FeatureBasis:
        return cls(
            positives.mean(axis=0), np.maximum(positives.std(axis=0), _MIN_DEVIATION)
        )

    def expand(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = (statistics - self.mean) / self.deviation
        ramps = [
            np.clip((sign * z_scores - low) / (high - low), 0, 1)
            for sign in (1, -1)
            for low, high in _RAMPS
        ]
        return np.column_stack([np.ones(len(statistics)), *ramps])


def predict_scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the sigmoid of ``features @ weights``."""
    return 0.5 + 0.5 * np.tanh(features @ weights / 2)


def score_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a vector holding the sum of the scores, followed by its gradient with respect to ``weights``."""
    scores = predict_scores(features, weights)
    return np.append(scores.sum(), (scores * (1 - scores)) @ features)


def non_negative_risk(
    prior: float, positive_mean: float, unlabelled_mean: float, weights: np.ndarray
) -> float:
    """Return the non-negative PU risk for the given mean scores, plus the ridge penalty."""
    return (
        prior * (1 - positive_mean)
        + max(0.0, unlabelled_mean - prior * positive_mean)
        + _RIDGE_PENALTY * weights @ weights
    )


def minimise_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
    exact: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise the non-negative risk with Adam, using gradient ascent on the negative-class loss when it is below zero.

    ``exact`` is the mean of :func:`score_sums` at ``initial_weights`` over the population that ``unlabelled`` was
    sampled from. When given, the sample only estimates the change in that mean, so the population risk is minimised.
    """
    correction = (
        np.zeros(len(initial_weights) + 1)
        if exact is None
        else exact - score_sums(unlabelled, initial_weights) / len(unlabelled)
    )
    weights = initial_weights
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        positive_term = prior * score_sums(positives, weights) / len(positives)
        negative_term = (
            score_sums(unlabelled, weights) / len(unlabelled)
            + correction
            - positive_term
        )
        is_overfitting = (
            negative_term[0] + correction[1:] @ (weights - initial_weights) < 0
        )
        gradient = (
            -negative_term[1:]
            if is_overfitting
            else negative_term[1:] - positive_term[1:] + 2 * _RIDGE_PENALTY * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights = weights - rate * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3
        )
    return weights


def prior_thresholds(positive_margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate thresholds for :func:`estimate_prior` and the fraction of positives at or above each."""
    thresholds = (
        np.quantile(positive_margins, 1 - _CANDIDATE_RECALLS, method="lower") - 1e-9
    )
    return thresholds, (positive_margins[:, None] >= thresholds).mean(axis=0)


def estimate_prior(
    positive_pass_rates: np.ndarray, unlabelled_pass_rates: np.ndarray, n_positives: int
) -> float:
    """Estimate the fraction of positives in the unlabelled data by best-bin estimation (Garg et al., 2021).

    At a threshold that only positives pass, the ratio of the two pass rates equals the prior. The chosen threshold
    minimises an upper confidence bound on that ratio, which favours thresholds that many examples pass.
    """
    best_idx = np.argmin(
        (unlabelled_pass_rates + 1 / np.sqrt(n_positives)) / positive_pass_rates
    )
    return float(
        np.clip(
            unlabelled_pass_rates[best_idx] / positive_pass_rates[best_idx], 0.01, 1.0
        )
    )
