"""L2-regularised logistic regression for small, in-memory datasets."""

from __future__ import annotations

import numpy as np

MAX_ITERATIONS = 50
TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    prior_mean: np.ndarray,
    penalty: np.ndarray | float,
    sample_weight: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit weights using damped Newton steps, regularised towards ``prior_mean``. Targets may be probabilities."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = sample_weight * (np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss.sum() + (penalty * (weights - prior_mean) ** 2).sum() / 2

    weights = prior_mean.astype(np.float64)
    for _ in range(MAX_ITERATIONS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (
            sample_weight * (probabilities - targets)
        ) + penalty * (weights - prior_mean)
        weighted_features = (
            features
            * np.sqrt(sample_weight * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_features.T @ weighted_features + penalty * np.eye(len(weights)),
            gradient,
        )
        if gradient @ step < TOLERANCE:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
