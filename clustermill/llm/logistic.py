"""Logistic function and score calibration with Platt scaling."""

import numpy as np


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-value)) element-wise without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to scores in [0, 1] and boolean labels, and return the slope and intercept.

    Uses damped Newton steps. The fitted curve is non-decreasing, and is 0 everywhere if there are no positive labels.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    if not n_positive:
        return 0.0, -np.inf
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.stack((scores - 0.5, np.ones(len(scores))))
    coefs = np.zeros(2)
    l2_penalty = 0.01
    for _ in range(50):
        probs = logistic(coefs @ features)
        hessian = (features * probs * (1 - probs)) @ features.T + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, features @ (probs - targets) + l2_penalty * coefs
        )
        coefs -= step / max(np.abs(step).max(), 1)
    if coefs[0] < 0:
        return 0.0, float(np.log(targets.mean() / (1 - targets.mean())))
    return float(coefs[0]), float(coefs[1] - coefs[0] / 2)
