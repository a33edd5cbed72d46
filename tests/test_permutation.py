"""Tests for permutation importance against a brute-force reference that substitutes values across all row pairs."""

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes

from coverline.models import permutation
from coverline.models.learners import SparkLearner
from coverline.models.linear import LinearModel
from coverline.operators import metrics
from coverline.plans import fitting
from coverline.schema import EFF9
from coverline.sources.store import TableStore
from tests.support import naive_models as naive
from tests.support.naive_models import AUGUST_2015, GameHistory
from tests.support.tables import assert_same_rows


def compute_expected_accuracies(terms, intercept, labels):
    """Return an additive model's baseline accuracy and its expected accuracy with each feature's term permuted."""
    scores = terms.sum(axis=1) + intercept
    permuted = [
        (((scores - term)[:, None] + term > 0) == labels[:, None]).mean()
        for term in terms.T
    ]
    return ((scores > 0) == labels).mean(), np.array(permuted)


@pytest.mark.parametrize("rows", [1, 30])
def test_importance_over_all_shifts_matches_uniform_permutation_expectation(
    examples, planted, rows
):
    permuted_examples = permutation.PermutedExamples(
        examples.where(f"game_id < {rows}"), ["a", "b"], repeats=100
    )
    model = LinearModel(("a", "b"), (2.0, -1.0), 0.1)
    metric = metrics.accuracy("win", "int(prediction > 0)")
    accuracy, importances = permuted_examples.importances(model, ["a", "b"], metric)
    baseline, permuted = compute_expected_accuracies(
        planted[["a", "b"]].values[:rows] * [2, -1], 0.1, planted.win.values[:rows]
    )
    assert [accuracy, *importances.values()] == pytest.approx(
        [baseline, *(baseline - permuted)]
    )


def test_naive_bayes_eliminates_noise_feature_first(examples):
    games_df = examples.selectExpr("a", "sin(game_id) AS noise", "b", "win AS home_win")
    (models,) = SparkLearner(
        NaiveBayes(modelType="gaussian"), "smoothing", (1.0,)
    ).eliminate(games_df, games_df.columns[:3], 1)
    assert [model.features for model in models] == [
        ("a", "noise", "b"),
        ("a", "b"),
        ("a",),
    ]


def test_each_elimination_round_matches_exact_refit(spark, data_dir, tmp_path):
    actual = fitting.permutation_elimination(spark, data_dir, str(tmp_path)).toPandas()
    history = GameHistory.before(data_dir, AUGUST_2015, EFF9)
    games = naive.load_played_games(data_dir)
    test_games, remaining_features = games[games.game_date >= AUGUST_2015], list(EFF9)
    assert len(actual) == 6 * 9 and set(actual.games) == {len(test_games)}
    for round_no, rows in actual.set_index("feature").groupby("round_no"):
        feature_mask = np.isin(EFF9, remaining_features)
        terms = 0
        for label in (0, 1):
            class_inputs = history.inputs[history.games.home_win == label][
                :, feature_mask
            ]
            variance = (
                class_inputs.var(axis=0)
                + 1e-9 * history.inputs[:, feature_mask].var(axis=0).max()
            )
            deviation = history.scale(test_games)[:, feature_mask] - class_inputs.mean(
                axis=0
            )
            terms = (
                terms
                - (2 * label - 1) * (deviation**2 / variance + np.log(variance)) / 2
            )
        prior = history.games.home_win.mean()
        baseline, permuted = compute_expected_accuracies(
            terms, np.log(prior / (1 - prior)), test_games.home_win.to_numpy()
        )
        importances = rows.importance[remaining_features]
        assert rows.accuracy.tolist() == pytest.approx(
            [baseline] * 9
        ) and rows.importance.count() == len(remaining_features)
        assert importances.tolist() == pytest.approx(
            baseline - permuted, abs=1 / np.sqrt(len(test_games))
        )
        assert list(rows.index[rows.dropped]) == [importances.idxmin()] * (round_no < 6)
        remaining_features = [
            name for name in remaining_features if not rows.dropped[name]
        ]
    assert TableStore(spark, str(tmp_path)).notes == {
        "kept_features": remaining_features,
        "accuracy": pytest.approx(baseline),
    }


def test_elimination_with_spark_ml_naive_bayes_matches_default_classifier(
    spark, awkward_dir
):
    default_df = fitting.permutation_elimination(spark, awkward_dir, keep=8)
    spark_ml_df = fitting.permutation_elimination(
        spark, awkward_dir, keep=8, classifier=NaiveBayes(modelType="gaussian")
    )
    assert_same_rows(spark_ml_df, default_df)
