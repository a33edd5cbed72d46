"""Jobs that split the training history, fit models and report model diagnostics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from coverline.functions.sql import aggregate
from coverline.models import (
    bayes,
    classifiers,
    curves,
    grouped,
    linear,
    permutation,
    recipes,
    trees,
)
from coverline.models.learners import SCORING_METRICS
from coverline.models.moments import compute_moments
from coverline.models.network import ALL_ROWS, Training
from coverline.models.predictors import Predictor, evaluate_predictors
from coverline.models.recipes import WIN_MODEL_COST
from coverline.models.study import TrainingHistory, build_training_examples
from coverline.operators import metrics, splits
from coverline.operators.games import (
    filter_games_from,
    filter_played_before,
    with_result,
)
from coverline.plans.inputs import (
    BACKTEST_START,
    FIRST_BACKTEST_WEEK,
    PICKS_START,
    load_games,
    load_history,
    load_backtest_dataset,
)
from coverline.schema import EFF8, EFF9, FEATURES, RAW8, VOL8
from coverline.session import run_concurrently
from coverline.sources.store import TableStore
from coverline.sources.tables import create_small_table
from coverline.workspace import cached, materialize, stored

# Number of features retained by feature elimination.
NUM_SELECTED_FEATURES = 4


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = BACKTEST_START,
    share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Return a reproducible random split of the history into training and holdout sets."""
    history = with_result(filter_played_before(load_games(spark, data_dir), cutoff))
    return splits.with_holdout(
        history.selectExpr("game_id", "season", "home_win"), ["game_id"], share, seed
    )


def shuffle_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = BACKTEST_START,
    count: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return independent, reproducible 80/20 splits of the history for repeated validation."""
    history = filter_played_before(load_games(spark, data_dir), cutoff)
    return splits.with_shuffle_splits(
        history.select("game_id"), ["game_id"], count, seed=seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = PICKS_START, folds: int = 5
) -> DataFrame:
    """Split the history into cross-validation folds stratified by ``home_win``."""
    history = with_result(filter_played_before(load_games(spark, data_dir), cutoff))
    outcomes = materialize(history.selectExpr("game_id", "home_win"))
    return splits.with_stratified_folds(outcomes, ["game_id"], "home_win", folds)


def logistic_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = BACKTEST_START,
    cost: float = WIN_MODEL_COST,
) -> DataFrame:
    """Return the weights of a regularized logistic regression for ``home_win``; empty unless both classes occur."""
    history = load_history(spark, data_dir, EFF9, cutoff)
    rows = []
    if history.has_both_outcomes():
        model = classifiers.fit_logistic(history.scaled, EFF9, "home_win", cost)
        rows = [(term, weight, history.games) for term, weight in model.terms().items()]
    return create_small_table(spark, rows, "term string, weight double, games bigint")


def feature_elimination(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = BACKTEST_START,
    cost: float = WIN_MODEL_COST,
    keep: int = NUM_SELECTED_FEATURES,
) -> DataFrame:
    """Select features for the logistic model by recursive feature elimination."""
    history = load_history(spark, data_dir, EFF9, cutoff)
    rows = []
    if history.has_both_outcomes():
        (result,) = classifiers.eliminate_features(
            history.scaled, EFF9, "home_win", [cost], keep
        )
        rows += [
            (name, True, None, weight)
            for name, weight in zip(result.model.features, result.model.weights)
        ]
        rows += [
            (name, False, round_no, None)
            for round_no, name in enumerate(result.dropped, start=1)
        ]
    return create_small_table(
        spark, rows, "feature string, kept boolean, dropped_in_round int, weight double"
    )


def permutation_elimination(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cutoff: dt.date = BACKTEST_START,
    classifier: Estimator | None = None,
    keep: int = NUM_SELECTED_FEATURES,
    repeats: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Recursively eliminate features by permutation importance (drop in accuracy), for models without weights.

    ``classifier`` can be any Spark ML classifier and defaults to Gaussian naive Bayes. Each round fits it on the
    history, evaluates it on the actual box scores from the cutoff on and drops the least important feature. Returns
    one row per round and feature, or no rows if there are no test games or no initial model can be fitted.
    Publishes ``rounds`` and reports the selected features with their accuracy.
    """
    history = TrainingHistory(
        stored(
            build_training_examples(load_games(spark, data_dir), EFF9),
            split_by=["season"],
        ),
        EFF9,
        cutoff,
    )
    test_examples = history.scaler.transform(
        filter_games_from(history.examples, cutoff)
    ).select("game_id", *EFF9, "home_win")
    permuted, store, rounds = (
        permutation.PermutedExamples(test_examples, EFF9, ["game_id"], repeats, seed),
        TableStore(spark, output),
        [],
    )

    def fit(features: Sequence[str]) -> Predictor:
        if classifier:
            model = trees.fit_estimator(
                classifier, history.sharded(history.scaled), features, "home_win"
            )
        elif not (model := bayes.fit_naive_bayes(history.scaled, features, "home_win")):
            model = linear.LinearModel(
                (), (), metrics.evaluate_aggregate(history.scaled, "avg(home_win)")
            )
        return Predictor(tuple(features), [model], "probability")

    if permuted.rows and bayes.fit_naive_bayes(history.scaled, EFF9, "home_win"):
        rounds = permutation.eliminate(
            fit, permuted, EFF9, keep, SCORING_METRICS["probability"]
        )
        store.report(kept_features=rounds[-1].model.features, accuracy=rounds[-1].score)
    rows = [
        (
            round_no,
            name,
            permuted.rows,
            result.score,
            result.importances.get(name),
            name == result.dropped,
        )
        for round_no, result in enumerate(rounds, start=1)
        for name in EFF9
    ]
    schema = "round_no int, feature string, games bigint, accuracy double, importance double, dropped boolean"
    store.write("rounds", create_small_table(spark, rows, schema))
    store.commit()
    return store.read("rounds")


def lasso_path(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = BACKTEST_START
) -> DataFrame:
    """Compute the lasso regularization path for the point spread at 16 alphas, showing which weights stay nonzero."""
    history = load_history(spark, data_dir, EFF8, cutoff)
    alphas = linear.SWEEP_GRID if history.games else ()
    coef_path = linear.fit_lasso(
        compute_moments(history.scaled, [*EFF8, "result_line"]), np.array(alphas)
    )
    models = {
        alpha: linear.LinearModel.of(EFF8, coefs)
        for alpha, coefs in zip(alphas, coef_path)
    }
    rows = [
        (alpha, term, weight)
        for alpha, model in models.items()
        for term, weight in model.terms().items()
    ]
    return create_small_table(spark, rows, "alpha double, term string, weight double")


def ridge_path(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = PICKS_START
) -> DataFrame:
    """Fit ridge models of the margin at nine alphas, scoring each by R-squared on box scores from the cutoff on."""
    history = TrainingHistory(
        stored(
            build_training_examples(load_games(spark, data_dir), VOL8),
            split_by=["season"],
        ),
        VOL8,
        cutoff,
    )
    alphas = linear.RIDGE_GRID if history.games else ()
    columns = [*VOL8, "margin"]
    coef_path = linear.fit_ridge(
        compute_moments(history.scaled, columns), np.array(alphas)
    )
    test_examples = history.scaler.transform(
        filter_games_from(history.examples, cutoff)
    )
    scores = linear.r_squared_from_moments(
        compute_moments(test_examples, columns), coef_path
    )
    rows = [
        (alpha, coefs[-1], *coefs[:-1], score)
        for alpha, coefs, score in zip(alphas, coef_path, scores)
    ]
    output_columns = [
        "alpha",
        "intercept",
        *(f"w_{feature}" for feature in VOL8),
        "test_r2",
    ]
    return create_small_table(
        spark, rows, ", ".join(f"{name} double" for name in output_columns)
    )


def league_ridge_models(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = PICKS_START,
    alpha: float = 1.0,
) -> DataFrame:
    """Fit one ridge model of the margin per league, using that league's own history and feature scaling."""
    examples = build_training_examples(
        filter_played_before(load_games(spark, data_dir), cutoff), VOL8
    )
    examples = materialize(examples.selectExpr("league_id", *VOL8, "margin"))
    return grouped.fit_ridge_per_group(examples, "league_id", VOL8, "margin", alpha)


def tree_importances(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = PICKS_START, depth: int = 8
) -> DataFrame:
    """Rank all features by their importance in a decision tree for ``home_win`` and flag the top ten."""
    history = load_history(spark, data_dir, FEATURES, cutoff)
    # With a single class the tree has no splits, and always predicting that class gives an accuracy of 1.
    importances, accuracy = [(name, 0.0) for name in sorted(FEATURES)], (
        1.0 if history.games else None
    )
    if history.has_both_outcomes():
        with cached(
            history.sharded(history.scaled).selectExpr(*FEATURES, "home_win")
        ) as examples:
            tree = trees.fit_classification_tree(examples, FEATURES, "home_win", depth)
            accuracy = metrics.evaluate_aggregate(
                tree.transform(examples), metrics.accuracy("home_win", "prediction")
            )
        importances = trees.ranked_importances(tree, FEATURES)
    rows = [
        (*entry, rank, rank <= 10, accuracy)
        for rank, entry in enumerate(importances, start=1)
    ]
    schema = "feature string, importance double, position int, top_ten boolean, train_accuracy double"
    return create_small_table(spark, rows, schema)


def forest_depth_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = BACKTEST_START,
    size: int = 20,
    depths: Sequence[int] = (5, 10, trees.MAX_DEPTH),
) -> DataFrame:
    """Return a random forest's node count, R-squared and record against the spread for each maximum depth.

    R-squared is computed for ``home_win`` on both the training and holdout sets. Returns no rows if the training
    set is empty.
    """
    dataset = load_backtest_dataset(spark, data_dir, EFF9, cutoff)
    depths = () if dataset.train.isEmpty() else depths
    rows = []
    models = run_concurrently(
        spark, lambda depth: recipes.win_forest(dataset, size, depth=depth), depths
    )
    (records,) = (
        evaluate_predictors(models, dataset.matchups(FIRST_BACKTEST_WEEK))
        if models
        else [()]
    )
    metric_exprs = {"r2": metrics.r_squared("home_win", "prediction")}
    for depth, model, record in zip(depths, models, records):
        r2_by_held_out = dict(
            aggregate(
                model.transform(dataset.scaled), ["held_out"], metric_exprs
            ).collect()
        )
        rows.append(
            (
                depth,
                model.stages[0].stages[-1].totalNumNodes,
                r2_by_held_out.get(False),
                r2_by_held_out.get(True),
                *record,
            )
        )
    metrics_schema = "train_r2 double, holdout_r2 double, graded bigint, hits bigint, hit_rate double"
    return create_small_table(spark, rows, f"depth int, nodes bigint, {metrics_schema}")


def network_loss_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = BACKTEST_START,
    units: int = 100,
    steps: int = 40,
    batch_rows: int = 100,
) -> DataFrame:
    """Compute the regression network's loss curves for mini-batch Adagrad, full-batch Adagrad and L-BFGS.

    Each row holds one step's loss (half the MSE on its batch) and the fully trained network's holdout MSE.
    """
    history = load_history(spark, data_dir, RAW8, cutoff)

    def compute_loss_curve(config: Training) -> list[tuple]:
        model = recipes.win_network(history, units, config, logistic=False)
        holdout_mse = metrics.evaluate_aggregate(
            model.transform(history.test),
            metrics.mean_squared_error("home_win", "prediction"),
        )
        optimizer_fields = config.optimizer, config.batch_rows == ALL_ROWS
        return [
            (*optimizer_fields, step, loss, holdout_mse)
            for step, loss in enumerate(model.stages[0].step_losses, start=1)
        ]

    configs = (
        Training(steps, batch_rows),
        Training(steps, ALL_ROWS),
        Training(steps, ALL_ROWS, "lbfgs"),
    )
    rows = [
        row
        for curve_rows in run_concurrently(spark, compute_loss_curve, configs)
        for row in curve_rows
    ]
    return create_small_table(
        spark,
        rows,
        "optimizer string, full_batch boolean, step int, loss double, holdout_mse double",
    )


def svm_learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = BACKTEST_START,
    count: int = 10,
    folded: bool = False,
) -> DataFrame:
    """Compute the learning curve of the SVM winner classifier: accuracy at five training set sizes.

    Scores are averaged over ``count`` random splits or, if ``folded``, over that many folds.
    """
    history = load_history(spark, data_dir, EFF8, cutoff)
    examples = history.scaler.fill_gaps(history.unscaled)
    return _with_history_size(
        curves.svm_curve(
            examples, EFF8, "home_win", 1.0, _make_curve_splits(count, folded)
        ),
        history,
    )


def lasso_learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = BACKTEST_START,
    count: int = 100,
    folded: bool = False,
    alpha: float = 10.0,
) -> DataFrame:
    """Compute the learning curve of the lasso spread regression: R-squared at five training set sizes.

    Scores are averaged over ``count`` random splits or, if ``folded``, over that many folds.
    """
    history = load_history(spark, data_dir, EFF8, cutoff)
    examples = history.scaler.fill_gaps(history.unscaled)
    return _with_history_size(
        curves.lasso_curve(
            examples, EFF8, "result_line", alpha, _make_curve_splits(count, folded)
        ),
        history,
    )


def naive_bayes_learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = BACKTEST_START,
    count: int = 100,
    folded: bool = False,
) -> DataFrame:
    """Compute the learning curve of the naive Bayes baseline: accuracy at five training set sizes.

    Scores are averaged over ``count`` random splits or, if ``folded``, over that many folds.
    """
    history = load_history(spark, data_dir, EFF8, cutoff)
    curve = curves.naive_bayes_curve(
        history.scaled, EFF8, "home_win", _make_curve_splits(count, folded)
    )
    return _with_history_size(curve, history)


def _make_curve_splits(count: int, folded: bool) -> curves.LearningCurveSplits:
    return (
        curves.LearningCurveSplits.over_folds(count)
        if folded
        else curves.LearningCurveSplits(count)
    )


def _with_history_size(curve: DataFrame, history: TrainingHistory) -> DataFrame:
    size_expr = f"{history.games}L AS history_games"
    return curve.selectExpr(
        "train_share", "splits", size_expr, "* EXCEPT (train_share, splits)"
    )
