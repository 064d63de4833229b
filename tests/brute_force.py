"""Brute-force reference implementations of the iterative algorithms."""

from collections import Counter
from typing import NamedTuple

import numpy as np


def page_rank_scores(weights: dict[tuple, int], iterations: int) -> dict:
    """Compute PageRank over undirected, weighted edges with a damping factor of 0.85."""
    directed_edges = [
        *weights.items(),
        *((edge[::-1], weight) for edge, weight in weights.items()),
    ]
    weighted_degree = Counter()
    for (source, _), weight in directed_edges:
        weighted_degree[source] += weight
    scores = {node: 1 / len(weighted_degree) for node in weighted_degree}
    for _ in range(iterations):
        previous = scores
        scores = {node: 0.15 / len(weighted_degree) for node in weighted_degree}
        for (source, target), weight in directed_edges:
            scores[target] += 0.85 * previous[source] * weight / weighted_degree[source]
    return scores


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of all positive-negative pairs that are ranked correctly."""
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    return float(np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


class LogisticFit(NamedTuple):
    """A converged logistic regression model. The first coefficient is the intercept."""

    means: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray
    objective: float

    def probabilities(self, features) -> np.ndarray:
        standardized = (np.asarray(features, dtype=float) - self.means) / self.scales
        return _sigmoid(self.coefficients[0] + standardized @ self.coefficients[1:])


def fit_logistic_regression(features, labels, c: float = 1.0) -> LogisticFit:
    """Fit an L2-regularized logistic regression.

    Each step uses a fixed upper bound on the Hessian, which is slow but cannot overshoot.
    """
    features = np.asarray(features, dtype=float)
    labels = np.asarray(labels, dtype=float)
    means = features.mean(axis=0)
    scales = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1)
    design = np.insert((features - means) / scales, 0, 1, axis=1)
    penalty = np.diag([0] + [1] * features.shape[1])
    inverse_hessian_bound = np.linalg.inv(c * design.T @ design / 4 + penalty)
    coefficients = np.zeros(design.shape[1])
    gradient = np.ones(1)
    while np.abs(gradient).max() > 1e-8:
        errors = _sigmoid(design @ coefficients) - labels
        gradient = c * design.T @ errors + penalty @ coefficients
        coefficients -= inverse_hessian_bound @ gradient
    loss = np.logaddexp(0, (1 - 2 * labels) * (design @ coefficients)).sum()
    objective = c * loss + coefficients @ penalty @ coefficients / 2
    return LogisticFit(means, scales, coefficients, objective)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
