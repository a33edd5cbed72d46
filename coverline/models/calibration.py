"""Platt scaling (Platt, 1999) of classifier scores into win probabilities for betting against the spread.

Classifiers are trained on box scores but predict from team form, which yields scores much closer to zero. Calibration
is therefore fitted on the form features of past games. A single *tuning table* holds the training, calibration and
evaluation rows, identified by ``role``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import LinearSVCModel, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from coverline.functions.sql import with_columns, literal
from coverline.models import classifiers
from coverline.models.linear import LinearModel, sigmoid
from coverline.models.passes import select_as_doubles
from coverline.models.predictors import Predictor, with_predictions
from coverline.models.scaling import Scaler
from coverline.models.stages import SqlStage, Stage
from coverline.operators import picks
from coverline.operators.games import with_result
from coverline.session import run_concurrently
from coverline.workspace import cached, stored

# Filter predicates for the training, calibration and evaluation rows.
FITTING, CALIBRATING, GRADED = (
    f"role = '{role}'" for role in ("fitting", "calibrating", "graded")
)

# High enough to make regularization negligible. It only keeps the slope finite when the classes are separable.
_CALIBRATION_COST = 1e9
_PROBABILITY_EPSILON = 1e-6


def build_tuning_table(
    history: DataFrame, matchups: DataFrame, features: Sequence[str], cutoff: dt.date
) -> DataFrame:
    """Union scaled box scores (training), played matchups before the cutoff (calibration) and later ones (evaluation).

    Only evaluation rows have a market line, so the whole table can be passed to a picks evaluator.
    """
    is_holdout = f"game_date >= {literal(cutoff)}"
    role_exprs = {
        "role": f"IF({is_holdout}, 'graded', 'calibrating')",
        "home_line": f"IF({is_holdout}, home_line, NULL)",
    }
    games = with_columns(
        with_result(matchups.filter(f"played OR {is_holdout}")), role_exprs
    )
    tuning_df = games.select(
        "game_id", *features, "home_win", *picks.GRADING_COLUMNS, "role"
    ).unionByName(
        history.selectExpr("game_id", *features, "home_win", "'fitting' AS role"),
        allowMissingColumns=True,
    )
    return stored(tuning_df, split_by=["role"])


@dataclass(frozen=True)
class Calibration(SqlStage):
    """Replaces the score in ``prediction`` with the probability ``sigmoid(slope * score + shift)``."""

    slope: float
    shift: float

    def outputs(self) -> dict[str, str]:
        return {
            "prediction": sigmoid(
                f"({literal(self.slope)} * prediction + {literal(self.shift)})"
            )
        }

    def replaced(self) -> Sequence[str]:
        return ("prediction",)


def fit_calibrations(
    scorers: Sequence[Sequence[Stage]], games: DataFrame, label: str
) -> list[Calibration]:
    """Fit a calibration for each scoring pipeline by minimizing logistic loss. All fits share each data pass."""
    scored_df, expressions = with_predictions(games, scorers)
    score_exprs = {
        f"_score_{i}": expression for i, expression in enumerate(expressions)
    }
    with cached(
        select_as_doubles(with_columns(scored_df, score_exprs), [*score_exprs, label])
    ) as cached_df:
        scaler = Scaler.fit(cached_df, list(score_exprs))
        active_mask = np.column_stack(
            [np.eye(len(score_exprs), dtype=bool), np.ones(len(score_exprs), bool)]
        )
        costs = np.full(len(score_exprs), _CALIBRATION_COST)
        coefficients, _ = classifiers.minimize(
            scaler.transform(cached_df), classifiers.logistic_loss, costs, active_mask
        )
    slopes = np.diagonal(coefficients) / scaler.deviations
    intercepts = coefficients[:, -1] - slopes * [mean or 0.0 for mean in scaler.means]
    return list(map(Calibration, slopes.tolist(), intercepts.tolist()))


class SignedScore(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces the predicted class with the log-odds if probabilities are available, otherwise the raw margin."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if "probability" not in dataset.columns:
            return dataset.withColumn("prediction", vector_to_array("rawPrediction")[1])
        probability_df = dataset.withColumn(
            "prediction", vector_to_array("probability")
        )
        return with_columns(
            probability_df,
            {
                "prediction": f"ln(({_PROBABILITY_EPSILON}D + prediction[1]) / ({_PROBABILITY_EPSILON}D + prediction[0]))"
            },
        )


class CalibratedModel(Model):
    """A fitted classifier and its calibration, exposed as ``predictor`` for sweeps, persistence and picks."""

    def __init__(
        self, features: Sequence[str], scorer: Sequence[Stage], calibration: Calibration
    ):
        super().__init__()
        self.scorer = scorer
        self.calibration = calibration
        self.predictor = Predictor(
            tuple(features), [*scorer, calibration], "probability"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predictor.transform(dataset)


class CalibratedClassifier(Estimator):
    """Fits and calibrates any binary classifier on a tuning table. Param grids use the wrapped classifier's params."""

    def __init__(
        self, classifier: Estimator, features: Sequence[str], label: str = "home_win"
    ):
        super().__init__()
        self._classifier = classifier
        self._features = list(features)
        self._label = label

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[Mapping]
    ) -> Iterator[tuple[int, CalibratedModel]]:
        scorers = self._fit_scorers(
            dataset.filter(FITTING).select(*self._features, self._label), paramMaps
        )
        calibrations = fit_calibrations(
            scorers, dataset.filter(CALIBRATING), self._label
        )
        return enumerate(
            [
                CalibratedModel(self._features, *components)
                for components in zip(scorers, calibrations)
            ]
        )

    def fit(
        self, dataset: DataFrame, params: Mapping | Sequence[Mapping] | None = None
    ):
        return (
            super().fit(dataset, [params])[0]
            if isinstance(params, Mapping)
            else super().fit(dataset, params)
        )

    def _fit(self, dataset: DataFrame) -> CalibratedModel:
        return self.fit(dataset, {})

    def _fit_scorers(
        self, examples: DataFrame, param_maps: Sequence[Mapping]
    ) -> list[list[Stage]]:
        classifier = self._classifier.copy()._set(labelCol=self._label)
        assembler = VectorAssembler(inputCols=self._features, outputCol="_features")
        if classifier.hasParam("inputCols"):
            classifier._set(inputCols=self._features)
        else:
            classifier._set(featuresCol="_features")
            examples = assembler.transform(examples)
        with cached(examples):
            model_iter = classifier.fitMultiple(examples, param_maps)
            models = dict(
                run_concurrently(
                    examples.sparkSession, lambda _: next(model_iter), param_maps
                )
            )

        def build_scorer(model: Stage) -> list[Stage]:
            if isinstance(model, LinearSVCModel | LogisticRegressionModel):
                return [
                    LinearModel.of(
                        self._features,
                        np.append(model.coefficients.toArray(), model.intercept),
                    )
                ]
            return (
                [model]
                if isinstance(model, LinearModel)
                else [assembler, model, SignedScore()]
            )

        return [build_scorer(models[i]) for i in range(len(param_maps))]
