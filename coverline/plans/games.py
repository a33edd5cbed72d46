"""Jobs that derive calendars, betting lines, labels and box score statistics from the games table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from coverline.models.study import build_training_examples
from coverline.operators import calendar, calibration, games, sides
from coverline.plans.inputs import (
    PICKS_START,
    load_games,
    load_overrides,
    load_games_with_weeks,
)
from coverline.schema import (
    FEATURES,
    LEAGUE_SEASON,
    SIDES,
    STATISTICS,
    get_required_statistics,
)
from coverline.workspace import stored

LEGACY_FEATURES = (
    "yards_diff",
    "poss_diff",
    "third_diff",
    "fourth_diff",
    "turn_diff",
    "sack_diff",
    "sack_ydiff",
    "pens_diff",
    "rush_yards_diff",
    "rush_attempt_diff",
    "p_yards_diff",
    "p_attempt_diff",
)


def market_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's quoted favourite and line, the line as the home team's handicap, and the point total."""
    games_with_market = games.with_market(load_games(spark, data_dir))
    return games_with_market.selectExpr(
        "game_id", "favourite", "quoted_line", "home_line", "market_total"
    )


def ladder_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the favourite's win probability by line for each league, alongside the fixed mapping used for picks."""
    return calibration.calibrate_ladder(
        games.with_market(load_games(spark, data_dir)), ["league_id"]
    )


def game_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for each played game: margin, winner and result against the spread."""
    labelled_games = games.with_cover(
        games.with_result(
            games.with_market(load_games(spark, data_dir).filter("played"))
        )
    )
    return labelled_games.selectExpr(
        "game_id", "margin", "result_line", "home_win", "home_line", "cover", "push"
    )


def game_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each game to a week of its season. Weeks start on Tuesday, and manual overrides take precedence."""
    game_dates = stored(
        load_games(spark, data_dir).selectExpr("game_id", *LEAGUE_SEASON, "game_date")
    )
    games_with_weeks = calendar.with_weeks(game_dates, load_overrides(spark, data_dir))
    return games_with_weeks.selectExpr(
        "game_id", *LEAGUE_SEASON, "game_date", "calendar_week", "week", "overridden"
    )


def season_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league season's start and end dates, and how much of it has been played."""
    return calendar.summarize_seasons(load_games(spark, data_dir))


def season_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams in each league season with their home and away game counts."""
    return sides.teams_per_season(load_games(spark, data_dir))


def earliest_games(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: dt.date = PICKS_START,
    limit: int = 20,
) -> DataFrame:
    """Return each league's earliest games from ``first_date`` on with their quoted lines, to spot-check new data."""
    first_games = games.get_earliest_per_league(
        games.filter_games_from(load_games(spark, data_dir), first_date), limit
    )
    return first_games.selectExpr(
        "league_id",
        "position",
        "game_id",
        "game_date",
        "home_team",
        "away_team",
        "vegasline",
    )


def passing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each side's passing line in every played game into five statistics, all null if it is malformed."""
    statistic_by_alias = {
        "completions": "completions",
        "attempts": "pass_attempts",
        "yards": "gross_pass_yards",
        "touchdowns": "pass_touchdowns",
        "interceptions": "interceptions",
    }
    passing_stats = sides.with_side_statistics(
        load_games(spark, data_dir).filter("played"), list(statistic_by_alias.values())
    )
    return sides.explode_sides(
        passing_stats,
        ["game_id"],
        lambda side: {
            alias: f"{side}_{name}" for alias, name in statistic_by_alias.items()
        },
    )


def possession_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each played game's time of possession in hours, and as shares that sum to 1 even after overtime."""
    possession_stats = sides.with_side_statistics(
        load_games(spark, data_dir).filter("played"), ["poss_hours", "poss_share"]
    )
    columns = (
        f"{side}_poss_{unit} AS {side}_{unit}"
        for unit in ("hours", "share")
        for side in SIDES
    )
    return possession_stats.selectExpr("game_id", *columns)


def box_score_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed or inconsistent box scores in played games, with one row per side and violated rule."""
    return sides.find_rule_violations(load_games(spark, data_dir))


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each game into one row per team, with its week and the 17 side statistics."""
    games_with_weeks = load_games_with_weeks(spark, data_dir, STATISTICS)
    team_rows = sides.stack_sides(
        games_with_weeks, ["game_id", *LEAGUE_SEASON, "week", "played"]
    )
    return team_rows.selectExpr(
        "game_id",
        "side",
        *LEAGUE_SEASON,
        "week",
        "team",
        "opponent",
        "played",
        *STATISTICS,
    )


def game_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 training features for each played game: home minus away in its own box score."""
    examples = build_training_examples(load_games(spark, data_dir), FEATURES)
    return examples.selectExpr("game_id", *LEAGUE_SEASON, "game_date", *FEATURES)


def sentinel_training_table(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = PICKS_START
) -> DataFrame:
    """Build the training table for consumers that cannot handle nulls, filling missing statistics with -999999."""
    statistics = get_required_statistics(LEGACY_FEATURES)
    history = sides.with_side_statistics(
        games.filter_played_before(load_games(spark, data_dir), cutoff), statistics
    )
    filled = sides.with_differentials(
        sides.fill_missing(history, statistics), LEGACY_FEATURES
    )
    return games.with_result(filled).selectExpr("game_id", "margin", *LEGACY_FEATURES)
