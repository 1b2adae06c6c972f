"""Logistic regression on terms that hold or not, fitted on counts of their patterns.

Rows with equal terms and label are one pattern, so that the data are read once and each Newton
step works on a few figures, whatever the number of rows.
"""

from __future__ import annotations

import numpy as np


def fit_logistic(terms: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float, steps: int = 100) -> np.ndarray:
    """Intercept and weights with the least mean log loss plus ``penalty`` times the squared weights.

    ``terms`` has one row for each pattern; the intercept is not penalised. Both labels must occur.
    """
    x = np.column_stack([np.ones(len(terms)), terms])
    share = counts / counts.sum()
    ridge = 2 * penalty * np.r_[0, np.ones(terms.shape[1])]

    def loss(w: np.ndarray) -> float:
        return share @ (np.logaddexp(0, x @ w) - labels * (x @ w)) + ridge @ w**2 / 2

    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (share * (chance - labels)) + ridge * weights
        if np.abs(slope).max() < 1e-12:
            break
        step = np.linalg.solve(x.T @ (x * (share * chance * (1 - chance))[:, None]) + np.diag(ridge), slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-12:
            step /= 2
        weights = weights - step
    return weights
