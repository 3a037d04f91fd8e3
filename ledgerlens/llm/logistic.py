"""A small ridge-regularised logistic regression for models fitted on bounded samples."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -35.0, 35.0)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 40) -> np.ndarray:
    """Weights of ``x`` (intercept last) by Newton's method; each class weighs the same.

    With more columns than rows the step is solved in the space of the rows.
    A sample of one class gives a constant score for that class.
    """
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    if len(y) == 0 or y.min() == y.max():
        w = np.zeros(x.shape[1])
        w[-1] = 3.0 if len(y) and y.max() == 1 else -3.0
        return w
    share = np.where(y == 1, 0.5 / np.mean(y == 1), 0.5 / np.mean(y == 0))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        curve = np.maximum(share * p * (1 - p), 1e-9)
        target = x @ w + share * (y - p) / curve
        if x.shape[1] <= len(x):
            new = np.linalg.solve(x.T @ (x * curve[:, None]) + ridge * np.eye(x.shape[1]), x.T @ (curve * target))
        else:
            new = x.T @ np.linalg.solve(x @ x.T + ridge * np.diag(1 / curve), target)
        done = np.abs(new - w).max() < 1e-8
        w = new
        if done:
            break
    return w
