"""Linear models and least-squares solvers that operate on moments.

The last column of the moments is the label. Coefficients are the weights followed by the intercept. The
solvers accept batched moments and penalties, so fitting a whole grid takes one pass over the data and one call.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from coverline.functions.sql import literal, quote
from coverline.models.moments import Moments
from coverline.models.stages import SqlStage

# Hyperparameter grids: SWEEP_GRID for lasso penalties or logistic regression costs, RIDGE_GRID for ridge penalties.
SWEEP_GRID = (
    0.0001,
    0.0003,
    0.0006,
    0.001,
    0.003,
    0.006,
    0.01,
    0.03,
    0.06,
    0.1,
    0.3,
    0.6,
    1.0,
    3.0,
    6.0,
    10.0,
)
RIDGE_GRID = (0.1, 0.3, 0.9, 1.0, 1.3, 1.9, 2.0, 2.3, 2.9)

MAX_ITERATIONS = 1_000_000

_TOLERANCE = 1e-10


class ConvergenceError(ArithmeticError):
    """Raised when a solver reaches its iteration limit without converging."""


def weighted_sum(values: Iterable[str], weights: Iterable[str], intercept: str) -> str:
    """Return the SQL expression for a weighted sum plus an intercept."""
    terms = (
        f"{weight} * {value}" for value, weight in zip(values, weights, strict=True)
    )
    return f"({' + '.join([intercept, *terms])})"


def sigmoid(log_odds: str) -> str:
    """Return the SQL expression that converts log-odds to a probability."""
    return f"(1D / (1D + exp(-{log_odds})))"


@dataclass(frozen=True)
class LinearModel(SqlStage):
    """Predicts a weighted sum of features or, if ``logistic``, the sigmoid of that sum."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    logistic: bool = False

    @classmethod
    def of(
        cls, features: Sequence[str], coefficients: np.ndarray, logistic: bool = False
    ) -> LinearModel:
        """Create a model from a solver's coefficients."""
        *weights, intercept = coefficients.tolist()
        return cls(tuple(features), tuple(weights), intercept, logistic)

    def prediction(self) -> str:
        """Return the SQL expression for the model's prediction."""
        score = weighted_sum(
            map(quote, self.features),
            map(literal, self.weights),
            literal(self.intercept),
        )
        return sigmoid(score) if self.logistic else score

    def outputs(self) -> dict[str, str]:
        return {"prediction": self.prediction()}

    def terms(self) -> dict[str, float]:
        """Return the weights keyed by feature name, plus ``intercept``."""
        return dict(zip(self.features, self.weights)) | {"intercept": self.intercept}


# Fallback model for when there is no training data. Always predicts 0.5.
UNIFORM_BASELINE_MODEL = LinearModel((), (), 0.0, logistic=True)


def fit_ridge(moments: Moments, alpha: float | np.ndarray) -> np.ndarray:
    """Minimize the sum of squared errors plus ``alpha`` times the sum of squared weights."""
    gram = moments.scatter[..., :-1, :-1]
    regularized_gram = gram + np.asarray(alpha)[..., None, None] * np.eye(
        gram.shape[-1]
    )
    return _append_intercept(
        moments,
        np.linalg.solve(regularized_gram, moments.scatter[..., :-1, -1:])[..., 0],
    )


def fit_lasso(
    moments: Moments, alpha: float | np.ndarray, l1_share: float = 1.0
) -> np.ndarray:
    """Minimize half the mean squared error plus ``alpha`` times the sum of absolute weights.

    An ``l1_share`` below 1 gives an elastic net, applying the rest of the penalty to half the squared weights.
    Uses coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010).
    """
    covariance = moments.scatter / np.maximum(moments.rows, 1)[..., None, None]
    cov_xx = covariance[..., :-1, :-1]
    cov_xy = covariance[..., :-1, -1]
    variances = np.diagonal(cov_xx, axis1=-2, axis2=-1)
    l1_penalty = np.asarray(alpha) * l1_share
    curvature = variances + (np.asarray(alpha) - l1_penalty)[..., None]
    step_sizes = np.divide(
        1.0, curvature, out=np.zeros_like(curvature), where=curvature > 0
    )
    tolerance = _TOLERANCE * np.sqrt(np.abs(covariance[..., -1:, -1]))
    weights = np.zeros_like(curvature)
    for _ in range(MAX_ITERATIONS):
        prev_weights = weights.copy()
        for i in range(weights.shape[-1]):
            weights[..., i] = 0.0
            residual_cov = cov_xy[..., i] - (cov_xx[..., i, :] * weights).sum(axis=-1)
            weights[..., i] = (
                residual_cov
                - np.minimum(np.maximum(residual_cov, -l1_penalty), l1_penalty)
            ) * step_sizes[..., i]
        if not (
            np.abs(weights - prev_weights) * np.sqrt(np.abs(variances)) > tolerance
        ).any():
            return _append_intercept(moments, weights)
    raise ConvergenceError(f"the lasso has not converged after {MAX_ITERATIONS} sweeps")


def sum_squared_errors(moments: Moments, coefficients: np.ndarray) -> np.ndarray:
    """Compute a model's sum of squared errors on the rows summarized by ``moments``."""
    residual_weights = np.concatenate(
        [-coefficients[..., :-1], np.ones_like(coefficients[..., -1:])], axis=-1
    )
    bias = (residual_weights * moments.mean).sum(axis=-1) - coefficients[..., -1]
    return (
        np.einsum(
            "...i,...ij,...j->...", residual_weights, moments.scatter, residual_weights
        )
        + moments.rows * bias**2
    )


def r_squared_from_moments(moments: Moments, coefficients: np.ndarray) -> np.ndarray:
    """Compute a model's R-squared from moments. Return NaN if there are no rows or the label is constant."""
    ss_total = moments.scatter[..., -1, -1]
    return 1 - sum_squared_errors(moments, coefficients) / np.where(
        ss_total > _TOLERANCE, ss_total, np.nan
    )


def _append_intercept(moments: Moments, weights: np.ndarray) -> np.ndarray:
    intercept = moments.mean[..., -1] - (weights * moments.mean[..., :-1]).sum(axis=-1)
    return np.concatenate([weights, intercept[..., None]], axis=-1) + 0.0
