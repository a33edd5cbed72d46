"""Fit multiple ridge models in one job: one per league, or one per season trained on the preceding seasons."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from coverline.functions.sql import (
    aggregate,
    array,
    with_columns,
    to_named_columns,
    quote,
)
from coverline.models import linear, scaling
from coverline.models.moments import Moments, compute_moments_by_group
from coverline.operators.relational import lookup_join, with_group_aggregates
from coverline.sources.tables import create_small_table


def fit_ridge_per_group(
    examples: DataFrame,
    group_col: str,
    features: Sequence[str],
    label: str,
    alpha: float,
) -> DataFrame:
    """Fit a ridge model per group, returning ``games``, ``intercept``, a ``w_`` weight per feature and ``train_r2``.

    Features are standardized within each group. A regular aggregation reduces the rows to sums of
    cross-products, so a large group is distributed across tasks and only its sums reach the solver.
    """
    weight_cols = [f"w_{name}" for name in features]
    num_cols = len(features) + 1
    row_indices, col_indices = np.triu_indices(num_cols)
    sums_df = aggregate(
        _centre_within_groups(examples, group_col, features, label),
        [group_col],
        {
            "games": "count(*)",
            "label_mean": "min(label_mean)",
            "products": array(
                f"sum(centred_{i} * centred_{j})"
                for i, j in zip(row_indices, col_indices)
            ),
        },
    )

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            means = np.zeros((len(batch), num_cols))
            scatter = np.zeros((len(batch), num_cols, num_cols))
            means[:, -1] = batch["label_mean"]
            scatter[:, row_indices, col_indices] = scatter[
                :, col_indices, row_indices
            ] = np.stack(batch["products"])
            moments = Moments(batch["games"].to_numpy(), means, scatter)
            coefficients = linear.fit_ridge(moments, alpha)
            scores = linear.r_squared_from_moments(moments, coefficients)
            yield batch[[group_col, "games"]].assign(
                intercept=coefficients[:, -1],
                **dict(zip(weight_cols, coefficients.T)),
                train_r2=scores,
            )

    output_exprs = dict.fromkeys(
        ["intercept", *weight_cols, "train_r2"], "double(NULL)"
    )
    return sums_df.mapInPandas(
        fit_batches,
        sums_df.select(group_col, "games", *to_named_columns(output_exprs)).schema,
    )


def fit_ridge_per_season(
    examples: DataFrame, features: Sequence[str], label: str, alpha: float
) -> DataFrame:
    """Fit a ridge model for each season after the first, trained on all earlier seasons.

    Returns ``history_games``, ``means``, ``weights`` and ``intercept`` per season. The weights apply to
    centred, unscaled features.

    One pass is enough even though scaling differs by season: a centred feature with nulls filled with 0 equals
    ``value - mean * present``, so its moments can be derived from those of the raw value and a non-null indicator.
    """
    feature_exprs = {
        f"_value_{name}": f"coalesce({quote(name)}, 0D)" for name in features
    }
    feature_exprs |= {
        f"_present_{name}": f"double({quote(name)} IS NOT NULL)" for name in features
    }
    cumulative_moments = Moments.empty(len(feature_exprs) + 1)
    model_rows = []
    for season, moments in compute_moments_by_group(
        with_columns(examples, feature_exprs), [*feature_exprs, label], "season"
    ).items():
        if cumulative_moments.rows:
            model_rows.append(
                (
                    season,
                    int(cumulative_moments.rows),
                    *_fit_scaled_ridge(cumulative_moments, len(features), alpha),
                )
            )
        cumulative_moments = Moments.pooled([cumulative_moments, moments])
    schema = "season int, history_games bigint, means array<double>, weights array<double>, intercept double"
    return create_small_table(examples.sparkSession, model_rows, schema)


def predict_per_season(
    df: DataFrame, models_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``history_games`` and ``prediction`` to rows whose season has a model from :func:`fit_ridge_per_season`."""
    centred_exprs = (
        f"coalesce({quote(name)} - means[{i}], 0D)" for i, name in enumerate(features)
    )
    prediction = linear.weighted_sum(
        centred_exprs, (f"weights[{i}]" for i in range(len(features))), "intercept"
    )
    return with_columns(
        lookup_join(df, models_df, ["season"]), {"prediction": prediction}
    ).drop("means", "weights", "intercept")


def _centre_within_groups(
    examples: DataFrame, group_col: str, features: Sequence[str], label: str
) -> DataFrame:
    """Standardize the features and centre the label within each group.

    Returns the group column, ``label_mean`` and ``centred_0``, ``centred_1``, ... (the features, then the label).
    """
    feature_exprs = [f"double({quote(name)})" for name in features]
    label_expr = f"double({quote(label)})"
    agg_exprs = {
        "_means": array(map(scaling.mean_of, feature_exprs)),
        "_deviations": array(map(scaling.deviation_of, feature_exprs)),
        "label_mean": scaling.mean_of(label_expr),
    }
    z_scores = [
        scaling.standard_score(expr, f"_means[{i}]", f"_deviations[{i}]")
        for i, expr in enumerate(feature_exprs)
    ]
    centred_exprs = (
        f"{expr} AS centred_{i}"
        for i, expr in enumerate([*z_scores, f"{label_expr} - label_mean"])
    )
    return with_group_aggregates(examples, [group_col], agg_exprs).selectExpr(
        quote(group_col), "label_mean", *centred_exprs
    )


def _fit_scaled_ridge(
    moments: Moments, num_features: int, alpha: float
) -> tuple[list[float], list[float], float]:
    non_null_rates = np.maximum(moments.mean[num_features:-1], np.finfo(float).tiny)
    means = moments.mean[:num_features] / non_null_rates
    centring = np.zeros((2 * num_features + 1, num_features + 1))
    centring[:num_features, :-1], centring[num_features:-1, :-1], centring[-1, -1] = (
        np.eye(num_features),
        -np.diag(means),
        1.0,
    )
    centred_moments = moments.mapped(centring)
    variances = np.diag(centred_moments.scatter)[:-1] / (moments.rows * non_null_rates)
    # Any variance in a constant feature is rounding error, so skip scaling to avoid amplifying it.
    stddevs = np.sqrt(np.where(variances > 1e-14 * means**2, variances, 1.0))
    coefficients = linear.fit_ridge(
        centred_moments.mapped(np.diag(np.append(1 / stddevs, 1.0))), alpha
    )
    return (
        means.tolist(),
        (coefficients[:-1] / stddevs).tolist(),
        float(coefficients[-1]),
    )
