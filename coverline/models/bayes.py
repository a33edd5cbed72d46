"""Gaussian naive Bayes for a 0/1 label, fitted in a single aggregation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from coverline.functions.sql import aggregate, array, literal, quote
from coverline.models.linear import sigmoid
from coverline.models.stages import SqlStage

# Fraction of the largest variance added to every variance, to avoid division by zero for constant features.
VARIANCE_SMOOTHING = 1e-9


@dataclass(frozen=True, eq=False)
class NaiveBayes(SqlStage):
    """Gaussian naive Bayes model that predicts the probability of label 1. Each array has one row per class."""

    features: tuple[str, ...]
    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def outputs(self) -> dict[str, str]:
        def quadratic_term(label: int, i: int) -> str:
            deviation = f"{quote(self.features[i])} - {literal(self.means[label, i])}"
            return f"pow({deviation}, 2) / {literal(2 * self.variances[label, i])}"

        intercept = (
            math.log(self.priors[1] / self.priors[0])
            + np.log(self.variances[0] / self.variances[1]).sum() / 2
        )
        feature_terms = (
            f"({quadratic_term(0, i)} - {quadratic_term(1, i)})"
            for i in range(len(self.features))
        )
        return {
            "prediction": sigmoid(
                f"({' + '.join([literal(intercept), *feature_terms])})"
            )
        }


def fit_naive_bayes(
    examples: DataFrame, features: Sequence[str], label: str
) -> NaiveBayes | None:
    """Fit Gaussian naive Bayes. Return ``None`` if either class is missing or all features are constant."""
    agg_exprs = {
        "rows": "count(*)",
        "means": array(f"avg({quote(name)})" for name in features),
        "variances": array(f"var_pop({quote(name)})" for name in features),
    }
    class_stats = sorted(
        aggregate(
            examples.filter(f"{quote(label)} IN (0, 1)"), [label], agg_exprs
        ).collect()
    )
    if len(class_stats) < 2:
        return None
    counts, means, variances = (
        np.array([row[name] for row in class_stats]) for name in agg_exprs
    )
    smoothed = smoothed_variances(counts, means, variances)
    return (
        None
        if np.isnan(smoothed).any()
        else NaiveBayes(tuple(features), counts / counts.sum(), means, smoothed)
    )


def smoothed_variances(
    counts: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Return smoothed per-class variances, or NaN if the model cannot be fitted. Supports batches of models."""
    priors = (counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1))[..., None]
    overall_mean = (priors * means).sum(axis=-2, keepdims=True)
    max_variance = (
        (priors * (variances + (means - overall_mean) ** 2))
        .sum(axis=-2, keepdims=True)
        .max(axis=-1, keepdims=True)
    )
    is_valid = (max_variance > 0) & (priors > 0).all(axis=-2, keepdims=True)
    return np.where(is_valid, variances + VARIANCE_SMOOTHING * max_variance, np.nan)
