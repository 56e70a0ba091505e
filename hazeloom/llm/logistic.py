"""L1-regularised logistic regression and Platt scaling on a bounded sample."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 14


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_l1_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L1-penalised coefficients with iteratively reweighted ridge steps. The first feature must be a constant 1."""
    coefficients = np.zeros(features.shape[1])
    l2_penalty = np.full(len(coefficients), penalty)
    for step in range(_NEWTON_STEPS):
        if step >= 4:
            l2_penalty = penalty / (np.abs(coefficients) + 0.01)
        l2_penalty[0] = 1e-3
        coefficients = _newton_step(
            features, labels, weights, coefficients, l2_penalty, centre=0.0
        )
    return coefficients


def calibrate(
    coefficients: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Calibrate coefficients by Platt scaling on held-out rows. With few rows, they stay nearly unchanged."""
    scores = np.column_stack([np.ones(len(labels)), features @ coefficients])
    platt_params = identity_params = np.array([0.0, 1.0])
    for _ in range(_NEWTON_STEPS):
        platt_params = _newton_step(
            scores,
            labels,
            np.ones(len(labels)),
            platt_params,
            np.array([0.5, 2.0]),
            identity_params,
        )
    calibrated = coefficients * platt_params[1]
    calibrated[0] += platt_params[0]
    return calibrated


def _newton_step(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    initial_coefficients: np.ndarray,
    l2_penalty: np.ndarray,
    centre: np.ndarray | float,
) -> np.ndarray:
    """Take one Newton step on the weighted log loss plus an L2 penalty around ``centre``, with backtracking line search."""

    def compute_loss(logits: np.ndarray, coefficients: np.ndarray) -> float:
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + l2_penalty @ (coefficients - centre) ** 2 / 2
        )

    logits = features @ initial_coefficients
    probabilities = sigmoid(logits)
    gradient = features.T @ (weights * (probabilities - labels)) + l2_penalty * (
        initial_coefficients - centre
    )
    scaled_features = (
        features * np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
    )
    step = np.linalg.solve(
        scaled_features.T @ scaled_features + np.diag(l2_penalty), gradient
    )
    logit_delta = features @ step
    initial_loss = compute_loss(logits, initial_coefficients)
    for step_size in 0.5 ** np.arange(12):
        if (
            compute_loss(
                logits - step_size * logit_delta,
                initial_coefficients - step_size * step,
            )
            <= initial_loss
        ):
            return initial_coefficients - step_size * step
    return initial_coefficients
