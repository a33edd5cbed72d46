"""Learners with a hyperparameter grid and recursive feature elimination.

Every learner takes scaled examples with the labels ``home_win``, ``margin`` and ``result_line``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.sql import DataFrame

from coverline.models import classifiers, linear, trees
from coverline.models.moments import Moments, compute_moments
from coverline.models.permutation import PermutedExamples
from coverline.models.predictors import Predictor
from coverline.operators import metrics
from coverline.session import run_concurrently

# Label column and scoring metric (accuracy or R-squared) for each model output type.
LABEL_COLUMNS = {"probability": "home_win", "margin": "margin", "line": "result_line"}
SCORING_METRICS = {
    "probability": metrics.accuracy("home_win", "int(prediction > 0.5D)"),
    "margin": metrics.r_squared("margin", "prediction"),
    "line": metrics.r_squared("result_line", "prediction"),
}


class Learner(ABC):
    """Base class for training algorithms. ``settings`` holds the hyperparameter values to search."""

    settings: Sequence[float]

    @abstractmethod
    def fit(
        self, examples: DataFrame, features: Sequence[str], param_value: float
    ) -> Predictor:
        """Fit a single model with the given hyperparameter value."""

    @abstractmethod
    def eliminate(
        self, examples: DataFrame, features: Sequence[str], keep: int
    ) -> list[list[Predictor]]:
        """Return the models along the recursive feature elimination path for each hyperparameter value.

        Each path starts with all features and drops the least important one per step until ``keep`` remain.
        """


@dataclass(frozen=True)
class LogisticLearner(Learner):
    """Logistic regression on ``home_win``. ``settings`` holds the costs, whose fits share each pass over the data."""

    settings: Sequence[float] = linear.SWEEP_GRID

    def fit(
        self, examples: DataFrame, features: Sequence[str], param_value: float
    ) -> Predictor:
        return Predictor(
            features,
            [classifiers.fit_logistic(examples, features, "home_win", param_value)],
            "probability",
        )

    def eliminate(
        self, examples: DataFrame, features: Sequence[str], keep: int
    ) -> list[list[Predictor]]:
        results = classifiers.eliminate_features(
            examples, features, "home_win", self.settings, keep
        )
        return [
            [Predictor(model.features, [model], "probability") for model in result.path]
            for result in results
        ]


@dataclass(frozen=True)
class LassoLearner(Learner):
    """Lasso regression on ``result_line``. ``settings`` holds the L1 penalties, whose fits share a single pass."""

    settings: Sequence[float] = linear.SWEEP_GRID

    def fit(
        self, examples: DataFrame, features: Sequence[str], param_value: float
    ) -> Predictor:
        return self._path(
            compute_moments(examples, [*features, "result_line"]),
            features,
            param_value,
            len(features),
        )[0]

    def eliminate(
        self, examples: DataFrame, features: Sequence[str], keep: int
    ) -> list[list[Predictor]]:
        moments = compute_moments(examples, [*features, "result_line"])
        return [self._path(moments, features, alpha, keep) for alpha in self.settings]

    @staticmethod
    def _path(
        moments: Moments, features: Sequence[str], alpha: float, keep: int
    ) -> list[Predictor]:
        remaining, path = list(range(len(features))), []
        while len(remaining) >= keep:
            selected_moments = moments.mapped(
                np.eye(len(features) + 1)[:, [*remaining, -1]]
            )
            model = linear.LinearModel.of(
                [features[i] for i in remaining],
                linear.fit_lasso(selected_moments, alpha),
            )
            path.append(Predictor(model.features, [model], "line"))
            del remaining[np.abs(model.weights).argmin()]
        return path


@dataclass(frozen=True)
class SparkLearner(Learner):
    """Wraps a Spark ML regressor or probabilistic classifier. ``settings`` holds the values to try for ``parameter``.

    Feature elimination fits one model per value and step. Features are ranked by the model's ``coefficients`` or
    ``featureImportances``, falling back to permutation importance if it has neither.
    """

    estimator: Estimator
    parameter: str
    settings: Sequence[float]
    output: str = "probability"

    def fit(
        self, examples: DataFrame, features: Sequence[str], param_value: float
    ) -> Predictor:
        model = trees.fit_estimator(
            self._at(param_value), examples, features, LABEL_COLUMNS[self.output]
        )
        return self._predictor(model, features)

    def eliminate(
        self, examples: DataFrame, features: Sequence[str], keep: int
    ) -> list[list[Predictor]]:
        get_permuted = cache(
            lambda: PermutedExamples(
                examples.select(*features, LABEL_COLUMNS[self.output]), features
            )
        )

        def get_importances(model: Predictor) -> Sequence[float]:
            native_importances = trees.importances(model.stages[0])
            if native_importances is not None:
                return native_importances
            return list(
                get_permuted()
                .importances(model, model.features, SCORING_METRICS[self.output])[1]
                .values()
            )

        def fit_elimination_path(param_value: float) -> list[Predictor]:
            remaining = list(features)
            path = [fit_fn(features, param_value)]
            while len(remaining) > keep:
                del remaining[np.argmin(get_importances(path[-1]))]
                path.append(fit_fn(remaining, param_value))
            return path

        with self._refitting(examples, features) as fit_fn:
            return run_concurrently(
                examples.sparkSession, fit_elimination_path, self.settings
            )

    @contextmanager
    def _refitting(
        self, examples: DataFrame, features: Sequence[str]
    ) -> Iterator[Callable[..., Predictor]]:
        """Yield a function that fits ``examples`` for a feature subset and hyperparameter value.

        Tree models share their passes over the data where possible.
        """
        estimators = [self._at(param_value) for param_value in self.settings]
        label = LABEL_COLUMNS[self.output]
        if trees.share_bins(estimators, examples, features, label):
            with trees.on_shared_bins(
                estimators[0], examples, features, label
            ) as fit_fn:
                yield lambda selected, param_value: self._predictor(
                    fit_fn(self._at(param_value), selected), selected
                )
        else:
            yield partial(self.fit, examples)

    def _at(self, param_value: float) -> Estimator:
        return self.estimator.copy(
            {self.estimator.getParam(self.parameter): param_value}
        )

    def _predictor(self, model: PipelineModel, features: Sequence[str]) -> Predictor:
        probability_stages = (
            [trees.ClassProbability()]
            if isinstance(self.estimator, ProbabilisticClassifier)
            else []
        )
        return Predictor(tuple(features), [model, *probability_stages], self.output)
