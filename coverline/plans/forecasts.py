"""Jobs that convert external forecasts into picks and evaluate the forecasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverline.operators import metrics, picks
from coverline.operators.games import with_cover, with_market, with_result
from coverline.plans.inputs import load_forecasts, load_games
from coverline.schema import LEAGUE_SEASON
from coverline.workspace import materialize

_FORECASTER_SEASON = ("forecaster_id", "season")


def forecast_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each forecaster's latest home win probability for each game to a half-point home line."""
    lines = picks.with_ladder_line(load_forecasts(spark, data_dir))
    return lines.selectExpr(
        *picks.FORECAST_KEY, "forecast_id", "home_prob", "model_line"
    )


def rescaled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each forecaster's raw scores to [0, 1] and convert them to lines."""
    scores = materialize(
        load_forecasts(spark, data_dir).selectExpr(*picks.FORECAST_KEY, "home_prob")
    )
    rescaled = picks.with_min_max_scaled(
        scores, "home_prob", "rescaled_prob", by=["forecaster_id"]
    )
    lines = picks.with_ladder_line(rescaled, "rescaled_prob")
    return lines.selectExpr(
        *picks.FORECAST_KEY, "home_prob", "rescaled_prob", "model_line"
    )


def pick_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest forecasts to their games' market lines, adding the implied pick and whether it won."""
    graded_picks = picks.grade_forecasts(
        load_forecasts(spark, data_dir), with_market(load_games(spark, data_dir))
    )
    fixture_columns = (*LEAGUE_SEASON, "game_date", "home_team", "away_team")
    return graded_picks.selectExpr(
        *picks.FORECAST_KEY,
        *fixture_columns,
        "model_line",
        "home_line",
        "pick",
        "cover",
        "push",
        "hit",
    )


def hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's record against the spread per league season, with and without pushes."""
    return metrics.summarize_picks(
        pick_sheet(spark, data_dir), ["forecaster_id", *LEAGUE_SEASON]
    )


def best_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecaster with the highest hit rate in each league season."""
    return metrics.select_best_record(
        hit_rates(spark, data_dir), LEAGUE_SEASON, "forecaster_id"
    )


def winner_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and confusion matrix of winner predictions per forecaster and season."""
    forecasts = _load_played_game_forecasts(spark, data_dir).filter(
        "home_prob IS NOT NULL"
    )
    return metrics.compute_confusion_matrix(
        forecasts, "home_win", "int(home_prob > 0.5D)", _FORECASTER_SEASON
    )


def margin_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared error, absolute error and R-squared of predicted margins per forecaster and season."""
    forecasts = _load_played_game_forecasts(spark, data_dir)
    return metrics.compute_regression_metrics(
        forecasts, "margin", "home_margin", _FORECASTER_SEASON
    )


def market_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baselines per league season: the results of naive strategies and the error of the market line."""
    return metrics.evaluate_baselines(
        with_cover(with_result(with_market(load_games(spark, data_dir)))), LEAGUE_SEASON
    )


def _load_played_game_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    results = with_result(load_games(spark, data_dir).filter("played"))
    return load_forecasts(spark, data_dir).join(results, "game_id")
