"""NumPy reference implementations of the models, using game history and matchups from the reference SQL queries."""

import datetime as dt
from dataclasses import dataclass

import numpy as np
import pandas as pd

from coverline.functions.betting import SPREAD_LADDER
from tests.support.tables import stated

AUGUST_2015 = dt.date(2015, 8, 1)
AUGUST_2016 = dt.date(2016, 8, 1)


def load_reference_frame(data_dir, name):
    return pd.DataFrame(stated(data_dir, name)).set_index("game_id").sort_index()


def to_indexed_pandas(df):
    return df.toPandas().set_index("game_id").sort_index()


def load_played_games(data_dir):
    return load_reference_frame(data_dir, "game_differentials").join(
        load_reference_frame(data_dir, "game_labels")
    )


def matchups(data_dir, first_date, first_week):
    games = load_reference_frame(data_dir, "matchup_features").join(
        load_reference_frame(data_dir, "market_lines")["home_line"]
    )
    games = games.join(
        load_reference_frame(data_dir, "game_labels").drop(columns="home_line")
    )
    has_prior_games = (games.home_prior_games > 0) & (games.away_prior_games > 0)
    return games[
        (games.game_date >= first_date) & (games.week >= first_week) & has_prior_games
    ]


@dataclass
class GameHistory:
    """Training set of played games, with feature standardization based on those games."""

    games: pd.DataFrame
    features: tuple

    @classmethod
    def before(cls, data_dir, cutoff, features):
        games = load_played_games(data_dir)
        return cls(games[games.game_date < cutoff], features)

    def scale(self, games):
        train_features = self.games[list(self.features)].astype(float)
        stddevs = train_features.std(ddof=0).where(train_features.nunique() > 1, 1.0)
        return (
            (
                (games[list(self.features)].astype(float) - train_features.mean())
                / stddevs
            )
            .fillna(0.0)
            .to_numpy()
        )

    @property
    def inputs(self):
        return self.scale(self.games)

    def fit(self, label, alpha=0.0):
        return fit_ridge(self.inputs, self.games[label].to_numpy(float), alpha)

    def least_squares_prediction(self, label, games):
        return predict(self.scale(games), self.fit(label))


def add_intercept_column(inputs):
    return np.column_stack([inputs, np.ones(len(inputs))])


def predict(inputs, coefficients):
    return add_intercept_column(inputs) @ coefficients


def fit_ridge(inputs, labels, alpha=0.0):
    num_features = inputs.shape[1]
    augmented_design = np.vstack(
        [
            add_intercept_column(inputs),
            np.sqrt(alpha) * np.eye(num_features, num_features + 1),
        ]
    )
    return np.linalg.lstsq(augmented_design, np.append(labels, np.zeros(num_features)))[
        0
    ]


def fit_lasso(inputs, labels, alpha, steps=20_000):
    """Fit lasso regression by proximal gradient descent on standardized features."""
    scale = np.maximum(inputs.std(axis=0), 1e-12)
    standardized = (inputs - inputs.mean(axis=0)) / scale
    gram = standardized.T @ standardized / len(labels)
    xty = standardized.T @ labels / len(labels)
    step_size = 1 / np.linalg.eigvalsh(gram)[-1]
    weights = np.zeros(len(xty))
    for _ in range(steps):
        updated_weights = weights - step_size * (gram @ weights - xty)
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - step_size * alpha / scale, 0
        )
    return np.append(
        weights / scale, labels.mean() - inputs.mean(axis=0) @ (weights / scale)
    )


def logistic(inputs, labels, cost, steps=3000):
    """Fit L2-regularized logistic regression by gradient descent, with a step size small enough to converge."""
    design = add_intercept_column(inputs)
    penalty_mask = np.append(np.ones(inputs.shape[1]), 0.0)
    step_size = 1 / (1 + cost * np.linalg.eigvalsh(design.T @ design)[-1] / 4)
    coefficients = np.zeros(design.shape[1])
    for _ in range(steps):
        coefficients -= step_size * (
            penalty_mask * coefficients
            + cost * (sigmoid(design @ coefficients) - labels) @ design
        )
    return coefficients


def sigmoid(scores):
    return 1 / (1 + np.exp(-scores))


def r_squared(labels, predictions):
    return (
        1 - ((labels - predictions) ** 2).sum() / ((labels - labels.mean()) ** 2).sum()
    )


def correlation(x, y):
    return np.corrcoef(x, y)[0, 1]


def probabilities_to_spreads(probabilities):
    probabilities = np.asarray(probabilities)
    points = (
        1
        + np.searchsorted(
            SPREAD_LADDER, np.maximum(probabilities, 1 - probabilities), side="right"
        )
    ) / 2
    return np.where(probabilities < 0.5, points, -points)


def hits(games, model_lines):
    """Score each pick against the spread: 1 if correct, 0 if incorrect, NaN if the game has no line or result."""
    return (
        ((model_lines <= games.home_line) == (games.cover == 1))
        .astype(float)
        .where(games.cover.notna())
    )
