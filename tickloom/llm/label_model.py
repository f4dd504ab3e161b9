"""Weak supervision models, fitted without ground truth on counts of distinct vote patterns.

A vote is 1 for positive, -1 for negative, or 0 if the labeler abstains.
"""

import numpy as np

from tickloom.numpy_tasks import sigmoid

# The prior is 16 correct votes out of 20. Reliability is clipped to stay above random guessing.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_RELIABILITY_RANGE = 0.55, 0.995
_MAX_STEPS, _TOLERANCE = 1000, 1e-9


def log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each row is positive, assuming independent labeler errors."""
    return sigmoid(votes @ log_odds(reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation (Dawid and Skene, 1979)."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    # Rows with a single vote carry no information about accuracy and would only slow convergence.
    counts = np.where(np.abs(votes).sum(axis=1) > 1, counts, 0)
    for _ in range(_MAX_STEPS):
        p_positive = posterior(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * p_positive + (votes < 0) * (1 - p_positive)
        )
        estimate = (expected_correct + _PRIOR_RIGHT) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(estimate, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def fit_soft_labels(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to labels in [0, 1], with an L2 penalty around ``prior_weights``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = np.square(weights - prior_weights).sum() / 2
        return counts @ (np.logaddexp(0, logits) - labels * logits) + penalty

    weights = prior_weights
    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (probabilities - labels)) + weights - prior_weights
        )
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior_weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
