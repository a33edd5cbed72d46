"""Backtests: train on box scores before a cutoff, predict later games from team form and grade the predictions."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from coverline.functions import betting
from coverline.functions.sql import with_columns, to_double
from coverline.models import bayes, classifiers, grouped, linear, recipes, totals
from coverline.models.moments import Moments, compute_moments_by_group
from coverline.models.network import ALL_ROWS, Training
from coverline.models.predictors import Predictor, evaluate_predictors
from coverline.models.scaling import MinMaxRescaler
from coverline.operators import form, metrics, picks
from coverline.operators.calendar import filter_from_week
from coverline.operators.games import (
    deduplicate_records,
    filter_games_from,
    filter_played_before,
    with_result,
)
from coverline.operators.sides import with_differentials
from coverline.plans.inputs import (
    BACKTEST_START,
    FIRST_BACKTEST_WEEK,
    FIRST_PICK_WEEK,
    load_games_with_weeks,
    load_backtest_dataset,
)
from coverline.schema import (
    EFF8,
    EFF9,
    LEAGUE_SEASON,
    RAW8,
    VOL8,
    get_required_statistics,
)
from coverline.sources.store import TableStore, publish_table
from coverline.sources.tables import read_table, create_small_table
from coverline.workspace import materialize

GAME_WEEK_COLUMNS = ("game_id", *LEAGUE_SEASON, "week")
GRADED_PICK_COLUMNS = (
    *GAME_WEEK_COLUMNS,
    "home_line",
    "cover",
    "home_prob",
    "model_line",
    "pick",
    "hit",
)


def svm_winner_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cutoff: dt.date = BACKTEST_START,
) -> DataFrame:
    """Predict the winners of games from the cutoff onward with a linear support vector classifier.

    Publishes ``predictions`` and reports the holdout and forecast accuracy.
    """
    dataset = load_backtest_dataset(spark, data_dir, EFF8, cutoff)
    model = classifiers.fit_linear_svm(dataset.train, EFF8, "home_win")
    predicted_win_expr = "int(prediction > 0)"
    holdout_accuracy = dataset.holdout_accuracy(model, threshold=0.0)
    predictions_df = with_result(
        model.transform(dataset.matchups(FIRST_BACKTEST_WEEK).filter("played"))
    ).selectExpr(
        *GAME_WEEK_COLUMNS,
        "home_win",
        "prediction AS decision",
        f"{predicted_win_expr} AS predicted_win",
        f"{betting.hit(predicted_win_expr, 'home_win')} AS hit",
        f"{to_double(holdout_accuracy)} AS holdout_accuracy",
    )
    return _publish_graded(
        predictions_df,
        output,
        "predictions",
        "forecast_accuracy",
        holdout_accuracy=holdout_accuracy,
    )


def naive_bayes_winners(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = BACKTEST_START
) -> DataFrame:
    """Predict home win probabilities for later games with Gaussian naive Bayes, a baseline for the other classifiers."""
    dataset = load_backtest_dataset(spark, data_dir, EFF8, cutoff)
    model = bayes.fit_naive_bayes(dataset.scaled, EFF8, "home_win")
    matchups_df = dataset.matchups(FIRST_BACKTEST_WEEK)
    predictions_df = (
        model.transform(matchups_df)
        if model
        else linear.UNIFORM_BASELINE_MODEL.transform(matchups_df.limit(0))
    )
    return predictions_df.selectExpr(
        *GAME_WEEK_COLUMNS,
        "prediction AS home_prob",
        "int(prediction > 0.5D) AS predicted_win",
    )


def lasso_sweep_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cutoff: dt.date = BACKTEST_START,
    last_week: int | None = None,
) -> DataFrame:
    """Fit the point spread at sixteen lasso penalties and backtest each fit against the market, one row per penalty.

    Publishes ``sweep`` and reports the penalty with the most hits. Set ``last_week`` to exclude later weeks from
    grading, leaving them for an out-of-sample test of that penalty.
    """
    dataset = load_backtest_dataset(spark, data_dir, EFF8, cutoff)
    moments_by_split = compute_moments_by_group(
        dataset.scaled, [*EFF8, "result_line"], "held_out"
    )
    train_moments, test_moments = (
        moments_by_split.get(held_out, Moments.empty(len(EFF8) + 1))
        for held_out in (False, True)
    )
    fits = linear.fit_lasso(train_moments, np.array(linear.SWEEP_GRID))
    r2_scores = linear.r_squared_from_moments(test_moments, fits)

    models = [linear.LinearModel.of(EFF8, fit) for fit in fits]
    matchups_df = dataset.matchups(FIRST_BACKTEST_WEEK, last_week)
    (records,) = evaluate_predictors(
        [Predictor(EFF8, [model], "line") for model in models], matchups_df
    )
    best_index = metrics.argmax_hits(records)

    rows = [
        (
            alpha,
            models[i].intercept,
            *models[i].weights,
            r2_scores[i],
            *records[i],
            i == best_index,
        )
        for i, alpha in enumerate(linear.SWEEP_GRID)
    ]
    weights_schema = ", ".join(f"w_{feature} double" for feature in EFF8)
    metrics_schema = (
        "holdout_r2 double, graded bigint, hits bigint, hit_rate double, best boolean"
    )
    sweep_df = create_small_table(
        spark,
        rows,
        f"alpha double, intercept double, {weights_schema}, {metrics_schema}",
    )
    return publish_table(
        sweep_df,
        "sweep",
        output,
        best_alpha=linear.SWEEP_GRID[best_index],
        hit_rate=records[best_index].hit_rate,
    )


def forest_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cutoff: dt.date = BACKTEST_START,
    size: int = 500,
    depth: int = 5,
    features_per_split: str = "all",
    leaf_rows: int = 1,
) -> DataFrame:
    """Pick against the spread with a random forest of ``size`` trees, using its output as the home win probability.

    ``depth`` can be at most 30; ``forest_depth_curve`` shows its effect. Publishes ``picks`` and the
    ``model``, and reports the hit rate.
    """
    dataset = load_backtest_dataset(spark, data_dir, EFF9, cutoff)
    model = recipes.win_forest(
        dataset,
        size,
        depth=depth,
        features_per_split=features_per_split,
        leaf_rows=leaf_rows,
    )
    holdout_r2 = metrics.evaluate_aggregate(
        model.transform(dataset.test), metrics.r_squared("home_win", "prediction")
    )
    predictions_df = model.transform(
        dataset.matchups(FIRST_BACKTEST_WEEK).filter("played")
    )
    graded_df = picks.grade_probabilities(predictions_df, "prediction")
    picks_df = graded_df.selectExpr(
        *GRADED_PICK_COLUMNS, f"{to_double(holdout_r2)} AS holdout_r2"
    )
    return _publish_graded(
        picks_df, output, model=model.after(dataset.scaler), holdout_r2=holdout_r2
    )


def neural_classifier_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cutoff: dt.date = BACKTEST_START,
    units: int = 300,
    steps: int = 1000,
    batch_rows: int = 100,
    optimizer: str = "adagrad",
    decay: float = 0.0,
) -> DataFrame:
    """Pick against the spread using home win probabilities from a neural network with three hidden layers.

    Each step trains on ``batch_rows`` games, or on all games if it is 0, which the ``lbfgs`` optimizer requires.
    Publishes ``picks`` and the ``model``, and reports the hit rate and the number of training steps.
    """
    dataset = load_backtest_dataset(spark, data_dir, RAW8, cutoff)
    model = recipes.win_network(
        dataset, units, Training(steps, batch_rows, optimizer, decay)
    )
    predictions_df = model.transform(
        dataset.matchups(FIRST_BACKTEST_WEEK).filter("played")
    )
    picks_df = picks.grade_probabilities(predictions_df, "prediction").selectExpr(
        *GRADED_PICK_COLUMNS
    )
    extra_metrics = {
        "steps": len(model.stages[0].step_losses),
        "holdout_accuracy": dataset.holdout_accuracy(model),
    }
    return _publish_graded(
        picks_df, output, model=model.after(dataset.scaler), **extra_metrics
    )


def neural_regressor_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cutoff: dt.date = BACKTEST_START,
    units: int = 100,
    steps: int = 500,
    batch_rows: int = ALL_ROWS,
    optimizer: str = "adagrad",
    decay: float = 0.0,
) -> DataFrame:
    """Pick against the spread with a regression network whose scores are min-max scaled into probabilities.

    Training is full-batch unless ``batch_rows`` is above 0. The ``optimizer`` is ``adagrad`` or ``lbfgs``.
    The rescaler is fit on the scores of all graded games, including later weeks. Publishes ``picks`` and the ``model``,
    which includes the rescaler, and reports the hit rate, the number of training steps and the holdout MSE.
    """
    dataset = load_backtest_dataset(spark, data_dir, RAW8, cutoff)
    model = recipes.win_network(
        dataset, units, Training(steps, batch_rows, optimizer, decay), logistic=False
    )
    holdout_mse = metrics.evaluate_aggregate(
        model.transform(dataset.test),
        metrics.mean_squared_error("home_win", "prediction"),
    )
    predictions_df = model.transform(
        dataset.matchups(FIRST_BACKTEST_WEEK).filter("played")
    )
    scores_df = materialize(
        predictions_df.selectExpr(
            *GAME_WEEK_COLUMNS, *picks.GRADING_COLUMNS, "prediction AS raw_score"
        )
    )
    rescaler = MinMaxRescaler(
        *scores_df.selectExpr("min(raw_score)", "max(raw_score)").first()
    )
    picks_df = picks.grade_probabilities(
        scores_df, rescaler.of("raw_score")
    ).selectExpr(*GRADED_PICK_COLUMNS, "raw_score")
    predictor = Predictor(
        RAW8, [dataset.scaler, *model.stages, rescaler], "probability"
    )
    return _publish_graded(
        picks_df,
        output,
        model=predictor,
        steps=len(model.stages[0].step_losses),
        holdout_mse=holdout_mse,
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = 1.0,
    first_week: int = FIRST_PICK_WEEK,
) -> DataFrame:
    """Backtest each season with a ridge model of the margin trained only on earlier seasons."""
    games_df = with_result(
        materialize(
            load_games_with_weeks(
                spark, data_dir, get_required_statistics(VOL8)
            ).filter("played")
        )
    )
    fits = grouped.fit_ridge_per_season(
        with_differentials(games_df, VOL8), VOL8, "margin", alpha
    )
    matchups_df = filter_from_week(form.matchups(games_df, VOL8), first_week).filter(
        form.BOTH_HAVE_FORM
    )
    predictions_df = grouped.predict_per_season(
        matchups_df.filter("home_line IS NOT NULL"), fits, VOL8
    )
    picks_df = picks.grade_lines(predictions_df, "-prediction")
    error_exprs = {
        "model_mae": metrics.mean_line_error("model_line"),
        "market_mae": metrics.mean_line_error("home_line"),
    }
    summary_df = metrics.summarize_picks(
        picks_df, ["season", "history_games"], **error_exprs
    )
    return summary_df.selectExpr(
        "season", "history_games", "graded", "hits", "hit_rate", *error_exprs
    )


def point_total_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cutoff: dt.date = BACKTEST_START,
    alpha: float = 1.0,
) -> DataFrame:
    """Predict each later game's total points from both teams' form, and pick over (1) or under (0) the market total.

    Fits a ridge model on the games before the cutoff; if there are none, predictions are null. Publishes
    ``picks`` and reports their hit rate and the model's weights.
    """
    return _run_total_backtest(
        load_games_with_weeks(spark, data_dir, totals.STATISTICS, ["market_total"]),
        output,
        cutoff,
        alpha,
    )


def paced_total_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cutoff: dt.date = BACKTEST_START,
    alpha: float = 1.0,
) -> DataFrame:
    """Run ``point_total_backtest`` on ``paced_games``, scraped from leagues whose teams differ in scoring pace."""
    games_df = deduplicate_records(read_table(spark, data_dir, "paced_games"))
    games_with_weeks_df = load_games_with_weeks(
        spark, data_dir, totals.STATISTICS, ["market_total"], games_df
    )
    return _run_total_backtest(games_with_weeks_df, output, cutoff, alpha)


def _run_total_backtest(
    games: DataFrame, output: str | None, cutoff: dt.date, alpha: float
) -> DataFrame:
    examples_df = materialize(
        filter_from_week(
            totals.build_total_examples(materialize(games)), FIRST_BACKTEST_WEEK
        )
    )
    scaler, model = totals.fit_totals(filter_played_before(examples_df, cutoff), alpha)
    test_df = scaler.transform(filter_games_from(examples_df, cutoff))
    predictions_df = with_columns(
        test_df,
        {"predicted_total": model.prediction() if scaler.rows else to_double(None)},
    )
    picks_df = totals.with_graded_total(predictions_df).selectExpr(
        *GAME_WEEK_COLUMNS,
        "market_total",
        "predicted_total",
        "total_points",
        "pick",
        "went_over",
        "push",
        "hit",
    )
    return _publish_graded(picks_df, output, weights=model.terms())


def _publish_graded(
    graded_df: DataFrame,
    output: str | None,
    name: str = "picks",
    metric_name: str = "hit_rate",
    model: Predictor | None = None,
    **extra_metrics,
) -> DataFrame:
    """Publish a DataFrame with a ``hit`` column, report its hit rate and extra metrics, and return the stored table."""
    store = TableStore(graded_df.sparkSession, output)
    store.write(name, graded_df)
    if model:
        model.save(store.new_location("model"))
    stored_df = store.read(name)
    store.report(
        **extra_metrics,
        **{metric_name: metrics.evaluate_aggregate(stored_df, "avg(hit)")},
    )
    store.commit()
    return stored_df
