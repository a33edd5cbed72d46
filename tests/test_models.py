"""Tests for the learners on synthetic data with a known signal and on degenerate input."""

import datetime as dt
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from coverline.models import bayes, curves, grouped, linear, passes
from coverline.models.learners import SparkLearner
from coverline.models.moments import compute_moments
from coverline.models.predictors import evaluate_predictors
from coverline.models.scaling import Scaler
from coverline.operators import metrics
from coverline.workspace import get_shared_root
from tests.support.tables import assert_same_rows, collect_rows

INPUT_COLUMNS = ["a", "b"]


def test_moments_are_merged_by_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 2)
    moments = compute_moments(
        spark.range(0, 7, numPartitions=11).selectExpr("1e9 + id AS x"), ["x"]
    )
    assert (
        moments.rows,
        moments.mean[0] - 1e9,
        moments.scatter[0, 0],
    ) == pytest.approx((7, 3, 28))


def test_scaler_handles_nulls_and_constant_columns(spark):
    train_df = spark.createDataFrame(
        [(1.0, 0.1, None), (3.0, 0.1, None), (None, 0.1, None)],
        "a double, b double, c double",
    )
    test_df = spark.createDataFrame(
        [(4.0, 2.1, 5.0), (None, 0.1, None)], train_df.schema
    )
    scaled_df = Scaler.fit(train_df, train_df.columns).transform(test_df)
    assert collect_rows(scaled_df) == [
        {"a": 2.0, "b": 2.0, "c": 0.0},
        {"a": 0.0, "b": 0.0, "c": 0.0},
    ]


def test_lasso_and_ridge_match_hand_computed_coefficients(spark):
    moments = compute_moments(
        spark.createDataFrame([(1, 2.1), (2, 3.7), (3, 6.2)], "x int, y double"),
        ["x", "y"],
    )
    assert linear.fit_lasso(moments, 0.3) == pytest.approx([1.6, 0.8])
    assert linear.fit_ridge(moments, 0.9)[0] == pytest.approx(1.413793)
    assert linear.fit_lasso(moments, 0.3, l1_share=0.0) == pytest.approx(
        linear.fit_ridge(moments, 0.9)
    )


def test_two_pass_naive_bayes_curve_matches_separate_fits_on_same_folds(
    examples, planted
):
    splits = curves.LearningCurveSplits.over_folds(3, shares=(0.01, 1.0))
    fit = partial(bayes.fit_naive_bayes, features=INPUT_COLUMNS, label="win")
    expected = collect_rows(
        curves.learning_curve(
            examples, fit, metrics.accuracy("win", "int(prediction > 0.5)"), splits
        )
    )
    assert_same_rows(
        curves.naive_bayes_curve(examples, INPUT_COLUMNS, "win", splits), expected
    )
    assert max(row["train_games"] for row in expected) == pytest.approx(
        2 / 3 * len(planted)
    )


def test_feature_elimination_and_parameter_sweep_accept_any_spark_ml_estimator(
    examples,
):
    games_df = examples.selectExpr(
        *INPUT_COLUMNS,
        "line AS margin",
        "line AS home_score",
        "0 AS away_score",
        "0D AS home_line"
    )
    learner = SparkLearner(
        LinearRegression(elasticNetParam=1.0), "regParam", (0.0, 100.0), output="margin"
    )
    (full_model, reduced_model), (constant_model, _) = learner.eliminate(
        games_df, INPUT_COLUMNS, keep=1
    )
    overall_metrics, empty_metrics = evaluate_predictors(
        [full_model, reduced_model, constant_model], games_df, ["true", "false"]
    )
    assert reduced_model.features == ("a",) and set(empty_metrics) == {(0, 0, None)}
    assert [record.hit_rate for record in overall_metrics] == pytest.approx(
        [0.866, 0.804, 0.5], abs=0.015
    )


def test_learning_curve_accepts_any_spark_ml_estimator(examples):
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=INPUT_COLUMNS, outputCol="features"),
            LinearRegression(labelCol="line"),
        ]
    )
    splits = curves.LearningCurveSplits(splits=2, shares=(0.5, 1.0))
    rows = collect_rows(
        curves.learning_curve(
            examples, pipeline.fit, metrics.r_squared("line", "prediction"), splits
        )
    )
    assert [row["test_mean"] for row in rows] == pytest.approx([5 / 6, 5 / 6], abs=0.02)


def test_grouped_ridge_handles_single_row_groups_and_constant_features(spark):
    rows = [(1, 5.0, None, 7), (2, 0.1, 1.0, 0), (2, 0.1, 3.0, 6), (2, 0.1, None, 3)]
    df = spark.createDataFrame(rows, "season int, a double, b double, margin int")
    expected = [
        {
            "season": 1,
            "games": 1,
            "intercept": 7.0,
            "w_a": 0.0,
            "w_b": 0.0,
            "train_r2": None,
        },
        {
            "season": 2,
            "games": 3,
            "intercept": 3.0,
            "w_a": 0.0,
            "w_b": 2.0,
            "train_r2": 8 / 9,
        },
    ]
    assert_same_rows(
        grouped.fit_ridge_per_group(df, "season", INPUT_COLUMNS, "margin", 1.0),
        expected,
    )

    reversed_seasons_df = df.withColumn("season", -df.season)
    season_models = grouped.fit_ridge_per_season(
        reversed_seasons_df, INPUT_COLUMNS, "margin", 1.0
    )
    (predicted,) = collect_rows(
        grouped.predict_per_season(reversed_seasons_df, season_models, INPUT_COLUMNS)
    )
    assert (predicted["history_games"], predicted["prediction"]) == (
        3,
        pytest.approx(3.0),
    )
