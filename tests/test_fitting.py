"""Tests comparing data splits and model fits with reference implementations on the same training data."""

import itertools

import numpy as np
import pandas as pd
import pytest

from coverline.models.linear import RIDGE_GRID, SWEEP_GRID
from coverline.plans import examples, fitting
from coverline.schema import EFF8, EFF9, FEATURES, VOL8
from coverline.sources.feature_files import DEFAULT_INPUT_COLUMNS
from coverline.sources.store import TableStore
from tests.support import naive_models as naive
from tests.support.naive_models import (
    AUGUST_2015,
    AUGUST_2016,
    GameHistory,
    to_indexed_pandas,
)
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    stated,
    write_tables,
)


def coefficients(row, features):
    return np.array([*(row[f"w_{name}"] for name in features), row["intercept"]])


def test_holdout_is_about_20_percent_of_each_group(spark, data_dir):
    split = to_indexed_pandas(fitting.holdout_split(spark, data_dir))
    assert split.index.equals(GameHistory.before(data_dir, AUGUST_2015, ()).games.index)
    for _, group in [
        (None, split),
        *split.groupby("season"),
        *split.groupby("home_win"),
    ]:
        assert group.held_out.sum() == pytest.approx(
            0.2 * len(group), abs=2 * len(group) ** 0.5 + 1
        )


def test_shuffle_splits_are_independent(spark, data_dir):
    splits = (
        fitting.shuffle_splits(spark, data_dir)
        .toPandas()
        .pivot(index="game_id", columns="split_no", values="held_out")
    )
    n = len(GameHistory.before(data_dir, AUGUST_2015, ()).games)
    assert splits.shape == (n, 10)
    assert splits.sum().to_numpy() == pytest.approx(0.2 * n, abs=2 * n**0.5 + 1)
    for first, second in itertools.combinations(splits, 2):
        assert (splits[first] & splits[second]).sum() == pytest.approx(
            0.04 * n, abs=n**0.5 + 1
        )


def test_stratified_fold_class_counts_differ_by_at_most_one(spark, data_dir):
    folds = to_indexed_pandas(fitting.stratified_folds(spark, data_dir))
    class_counts = pd.crosstab(folds.fold, folds.home_win)
    assert folds.index.equals(GameHistory.before(data_dir, AUGUST_2016, ()).games.index)
    assert (
        list(class_counts.index) == [1, 2, 3, 4, 5]
        and ((class_counts.max() - class_counts.min()) <= 1).all()
    )


@pytest.mark.parametrize(
    "job", [fitting.holdout_split, fitting.shuffle_splits, fitting.stratified_folds]
)
def test_splits_ignore_row_order_and_duplicates(spark, awkward_dir, tmp_path, job):
    reordered_dir = write_tables(
        tmp_path, scraped_games=read_rows(awkward_dir, "scraped_games")[::-1] * 2
    )
    assert_same_rows(job(spark, reordered_dir), job(spark, awkward_dir))


def test_logistic_fit(spark, data_dir):
    history = GameHistory.before(data_dir, AUGUST_2015, EFF9)
    weights = naive.logistic(history.inputs, history.games.home_win.to_numpy(), 0.003)
    expected = [
        {"term": term, "weight": weight, "games": len(history.games)}
        for term, weight in zip([*EFF9, "intercept"], weights)
    ]
    assert_same_rows(fitting.logistic_fit(spark, data_dir), expected, tolerance=1e-6)


def test_feature_elimination(spark, data_dir):
    remaining, expected = list(EFF9), []
    for step in range(1, 7):
        history = GameHistory.before(data_dir, AUGUST_2015, remaining)
        weights = naive.logistic(
            history.inputs, history.games.home_win.to_numpy(), 0.003
        )[:-1]
        if step < 6:
            expected.append(
                {
                    "feature": remaining.pop(np.abs(weights).argmin()),
                    "kept": False,
                    "dropped_in_round": step,
                    "weight": None,
                }
            )
    expected += [
        {"feature": name, "kept": True, "dropped_in_round": None, "weight": weight}
        for name, weight in zip(remaining, weights)
    ]
    assert_same_rows(
        fitting.feature_elimination(spark, data_dir), expected, tolerance=1e-6
    )


def test_lasso_path(spark, data_dir):
    history = GameHistory.before(data_dir, AUGUST_2015, EFF8)
    coef_path = (
        fitting.lasso_path(spark, data_dir)
        .toPandas()
        .pivot(index="alpha", columns="term", values="weight")
    )
    assert tuple(coef_path.index) == SWEEP_GRID
    for alpha, coefs in coef_path[[*EFF8, "intercept"]].iterrows():
        assert coefs.to_numpy() == pytest.approx(
            naive.fit_lasso(
                history.inputs, history.games.result_line.to_numpy(float), alpha, 3000
            ),
            abs=1e-6,
        )


def test_ridge_path(spark, data_dir):
    history = GameHistory.before(data_dir, AUGUST_2016, VOL8)
    games = naive.load_played_games(data_dir)
    test_games = games[games.game_date >= AUGUST_2016]
    rows = collect_rows(fitting.ridge_path(spark, data_dir))
    assert tuple(row["alpha"] for row in rows) == RIDGE_GRID
    for row in rows:
        expected_coefs = history.fit("margin", row["alpha"])
        assert coefficients(row, VOL8) == pytest.approx(expected_coefs, abs=1e-9)
        assert row["test_r2"] == pytest.approx(
            naive.r_squared(
                test_games.margin,
                naive.predict(history.scale(test_games), expected_coefs),
            ),
            abs=1e-9,
        )


def test_league_ridge_models(spark, data_dir):
    games_by_league = dict(
        list(GameHistory.before(data_dir, AUGUST_2016, VOL8).games.groupby("league_id"))
    )
    rows = collect_rows(fitting.league_ridge_models(spark, data_dir))
    assert {row["league_id"]: row["games"] for row in rows} == {
        league: len(games) for league, games in games_by_league.items()
    }
    for row in rows:
        history = GameHistory(games_by_league[row["league_id"]], VOL8)
        expected_coefs = history.fit("margin", 1.0)
        assert coefficients(row, VOL8) == pytest.approx(expected_coefs, abs=1e-9)
        assert row["train_r2"] == pytest.approx(
            naive.r_squared(
                history.games.margin, naive.predict(history.inputs, expected_coefs)
            ),
            abs=1e-9,
        )


def test_tree_importances(spark, sample_dir):
    history = GameHistory.before(sample_dir, AUGUST_2016, FEATURES)
    ranking = (
        fitting.tree_importances(spark, sample_dir).toPandas().sort_values("position")
    )
    abs_correlations = pd.Series(
        [
            abs(naive.correlation(column, history.games.home_win))
            for column in history.inputs.T
        ],
        FEATURES,
    )
    assert (
        set(ranking.feature) == set(FEATURES)
        and list(ranking.top_ten) == [True] * 10 + [False] * 5
    )
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )
    assert ranking.feature.iloc[0] in abs_correlations.nlargest(5).index
    assert ranking.train_accuracy.min() > 0.8


@pytest.mark.parametrize(
    "job",
    [
        fitting.svm_learning_curve,
        fitting.naive_bayes_learning_curve,
        fitting.lasso_learning_curve,
    ],
)
def test_learning_curves_converge_to_full_data_baseline(spark, sample_dir, job):
    games = GameHistory.before(sample_dir, AUGUST_2015, EFF8).games
    inputs = games[list(EFF8)].fillna(games[list(EFF8)].mean()).to_numpy()
    if job is fitting.lasso_learning_curve:
        labels = games.result_line.to_numpy(float)
        baseline_score = naive.r_squared(
            labels, naive.predict(inputs, naive.fit_lasso(inputs, labels, 10.0))
        )
    else:
        baseline_score = (
            (naive.predict(inputs, naive.fit_ridge(inputs, games.home_win)) > 0.5)
            == games.home_win
        ).mean()

    curve = job(spark, sample_dir).toPandas().set_index("train_share").sort_index()
    assert list(curve.index) == [0.1, 0.325, 0.55, 0.775, 1.0] and set(
        curve.history_games
    ) == {len(games)}
    assert curve.train_games.to_numpy() == pytest.approx(
        0.8 * len(games) * curve.index.to_numpy(), rel=0.1
    )
    assert [curve.train_mean[1.0], curve.test_mean[1.0]] == pytest.approx(
        [baseline_score, baseline_score], abs=0.02
    )
    assert curve.train_sd[0.1] > curve.train_sd[1.0] > 0


def test_principal_components(spark, data_dir, tmp_path):
    samples = pd.DataFrame(stated(data_dir, "read_feature_files")).sort_values(
        ["file_id", "line_no"]
    )
    centered = (
        samples[list(DEFAULT_INPUT_COLUMNS)]
        - samples[list(DEFAULT_INPUT_COLUMNS)].mean()
    ).to_numpy()
    _, singular_values, components = np.linalg.svd(centered, full_matrices=False)
    components *= np.sign(
        [component[np.abs(component).argmax()] for component in components]
    )[:, None]
    variances = singular_values**2 / (len(samples) - 1)
    expected = [
        {
            "component": i + 1,
            "feature": name,
            "loading": loading,
            "variance": variances[i],
            "variance_share": variances[i] / variances.sum(),
        }
        for i, component in enumerate(components)
        for name, loading in zip(DEFAULT_INPUT_COLUMNS, component)
    ]
    assert_same_rows(
        examples.principal_components(spark, data_dir, str(tmp_path)), expected
    )
    coordinates = (
        TableStore(spark, str(tmp_path))
        .read("coordinates")
        .toPandas()
        .sort_values(["file_id", "line_no"])
    )
    np.testing.assert_allclose(
        coordinates.filter(like="component_"), centered @ components.T, atol=1e-8
    )


def test_pca_lasso_mse_is_comparable_to_least_squares(spark, data_dir):
    samples = pd.DataFrame(stated(data_dir, "read_feature_files"))
    result = (
        examples.pca_lasso_predictions(spark, data_dir)
        .toPandas()
        .merge(samples, validate="1:1")
    )
    train = result[~result.held_out]
    test = result[result.held_out]
    inputs = test[list(DEFAULT_INPUT_COLUMNS)].to_numpy()
    assert len(result) == len(samples) and len(test) == pytest.approx(
        len(samples) / 4, abs=2.5 * len(samples) ** 0.5
    )
    assert train.prediction.isna().all() and result.alpha.nunique() == 1
    np.testing.assert_allclose(
        naive.predict(inputs, naive.fit_ridge(inputs, test.prediction)),
        test.prediction,
        atol=1e-7,
    )
    baseline = naive.predict(
        inputs,
        naive.fit_ridge(train[list(DEFAULT_INPUT_COLUMNS)].to_numpy(), train.label),
    )
    assert ((test.prediction - test.label) ** 2).mean() <= 1.1 * (
        (baseline - test.label) ** 2
    ).mean()
