"""Calibrated logistic regression over binary features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Keeps the intercept finite when all labels are the same, and has a negligible effect otherwise.
_INTERCEPT_PENALTY = 1e-3


class LogisticModel(NamedTuple):
    """A linear model of the log-odds."""

    weights: np.ndarray
    bias: float

    def of(self, features: Column) -> Column:
        """Return the log-odds for an array column of active feature indices."""
        weights = F.split(F.lit(",".join(map(repr, self.weights.tolist()))), ",").cast(
            "array<double>"
        )
        return F.aggregate(
            features, F.lit(self.bias), lambda acc, index: acc + weights[index]
        )


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the prior log-odds. A pseudocount of 0.5 per class keeps it finite and gives 0 for empty labels."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, trusted: int, penalty: float
) -> LogisticModel:
    """Fit on all rows, then calibrate on the first ``trusted`` rows with Platt scaling (Platt 1999).

    Calibration uses leave-one-out margins, so a model that only memorises its training data shrinks to
    the prior. The prior is also returned if either class has fewer than two trusted examples.
    """
    prior_model = LogisticModel(
        np.zeros(features.shape[1]), prior_log_odds(labels[:trusted])
    )
    if not 2 <= labels[:trusted].sum() <= trusted - 2:
        return prior_model
    non_constant = features.any(axis=0) & ~features.all(axis=0)
    base_model, loo_margins = _fit_ridge_logistic(
        features[:, non_constant], labels, penalty
    )
    (slope,), intercept = _fit_ridge_logistic(
        loo_margins[:trusted, None], labels[:trusted], penalty=1.0
    )[0]
    weights = np.zeros(len(non_constant))
    weights[non_constant] = slope * base_model.weights
    return (
        LogisticModel(weights, float(slope * base_model.bias + intercept))
        if slope > 0
        else prior_model
    )


def _fit_ridge_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[LogisticModel, np.ndarray]:
    """Return the damped Newton ridge fit and its approximate leave-one-out margins (Rad and Maleki 2020)."""
    design = np.column_stack([features, np.ones(len(features))])
    l2_penalties = np.append(np.full(features.shape[1], penalty), _INTERCEPT_PENALTY)

    def compute_loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.logaddexp(0, margins).sum()
            - labels @ margins
            + l2_penalties @ weights**2 / 2
        )

    weights = np.append(np.zeros(features.shape[1]), prior_log_odds(labels))
    while True:
        margins = design @ weights
        probabilities = (1 + np.tanh(margins / 2)) / 2
        variances = probabilities * (1 - probabilities)
        gradient = design.T @ (probabilities - labels) + l2_penalties * weights
        weighted_design = design * np.sqrt(variances)[:, None]
        inverse_hessian = np.linalg.inv(
            weighted_design.T @ weighted_design + np.diag(l2_penalties)
        )
        step = inverse_hessian @ gradient
        if step @ gradient < 1e-3:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    leverages = np.einsum("ij,ij->i", design @ inverse_hessian, design)
    loo_margins = margins + (probabilities - labels) * leverages / (
        1 - variances * leverages
    )
    return LogisticModel(weights[:-1], float(weights[-1])), loo_margins
