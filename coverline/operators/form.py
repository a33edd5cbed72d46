"""Team form: each statistic's season-to-date mean, and the matchups built from it.

A team's form for a week is the per-game mean over its played games in strictly earlier weeks of the
same league and season, ignoring nulls separately for each statistic. Hot keys (team names with very many games)
are pre-aggregated by team and week to avoid skewed window partitions.

The functions take games with ``week`` and the ``home_`` and ``away_`` columns of the statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coverline.functions.sql import aggregate, with_columns
from coverline.operators.calendar import with_latest_week
from coverline.operators.relational import lookup_join, split_hot_keys
from coverline.operators.sides import (
    stack_sides,
    with_differentials,
    with_side_statistics,
)
from coverline.schema import (
    FEATURES,
    LEAGUE_SEASON,
    SIDES,
    STATISTICS,
    TEAM_SEASON,
    TEAM_WEEK,
    get_required_statistics,
)

BOTH_HAVE_FORM = "home_prior_games > 0 AND away_prior_games > 0"

_WEEK_WINDOW_SPEC = f"PARTITION BY {', '.join(TEAM_SEASON)} ORDER BY week"


def compute_weekly_form(
    games: DataFrame, statistics: Sequence[str] = STATISTICS
) -> DataFrame:
    """Compute each team's form going into every week in which it has a game.

    A typical team has about one game a week, so pre-aggregating would double the row width without reducing the row
    count. Non-hot keys are therefore shuffled once and summed by week using the sort order the window already needs.
    """
    non_hot_df, hot_df = split_hot_keys(
        _stack_weekly_sides(games, statistics), TEAM_SEASON
    )
    same_week_window = (
        f"({_WEEK_WINDOW_SPEC} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    )
    weekly_totals = non_hot_df.selectExpr(
        *TEAM_WEEK,
        *(
            f"{expr} OVER {same_week_window} AS {name}"
            for name, expr in _total_exprs(statistics).items()
        ),
        f"rank() OVER ({_WEEK_WINDOW_SPEC}) = row_number() OVER ({_WEEK_WINDOW_SPEC}) AS opens_week",
    ).filter("opens_week")
    form_exprs = (
        *TEAM_WEEK,
        *_window_mean_exprs(
            f"({_WEEK_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
            statistics,
        ),
    )
    return weekly_totals.selectExpr(*form_exprs).union(
        _aggregate_weekly_totals(hot_df, statistics).selectExpr(*form_exprs)
    )


def compute_calendar_form(
    games: DataFrame,
    first_week: int,
    last_week: int,
    statistics: Sequence[str] = STATISTICS,
) -> DataFrame:
    """Compute each team's form going into every week of a range, including bye weeks.

    The form after a game week is forward-filled through the next game week. A team's first row also generates
    the weeks up to and including its own, which have no form yet.
    """
    post_week_form = _aggregate_weekly_totals(
        _stack_weekly_sides(games, statistics), statistics
    ).selectExpr(
        *TEAM_SEASON,
        "week AS game_week",
        f"IF(row_number() OVER ({_WEEK_WINDOW_SPEC}) = 1, {first_week}, greatest(week + 1L, {first_week})) AS holds_from",
        f"least(lead(week) OVER ({_WEEK_WINDOW_SPEC}), {last_week}) AS holds_to",
        *_window_mean_exprs(
            f"({_WEEK_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)", statistics
        ),
    )
    week_ranges = post_week_form.filter("holds_from <= holds_to")
    return week_ranges.selectExpr(
        "*", "explode(sequence(int(holds_from), holds_to)) AS week"
    ).selectExpr(
        *TEAM_WEEK,
        "IF(week > game_week, prior_games, 0) AS prior_games",
        *(f"IF(week > game_week, {name}, NULL) AS {name}" for name in statistics),
    )


def compute_form_before_week(
    games: DataFrame, week_expr: str, statistics: Sequence[str] = STATISTICS
) -> DataFrame:
    """Compute each team's form going into the week ``week_expr``, which must be constant within a league season."""
    flagged_games = with_columns(
        games, {"counts": f"played AND week < {week_expr}", "week": week_expr}
    )
    sides = stack_sides(flagged_games, [*LEAGUE_SEASON, "week", "counts"], statistics)
    mean_exprs = {name: f"avg(IF(counts, {name}, NULL))" for name in statistics}
    return aggregate(
        sides, TEAM_WEEK, {"prior_games": "count_if(counts)", **mean_exprs}
    )


def compute_current_form(
    games: DataFrame, statistics: Sequence[str] = STATISTICS
) -> DataFrame:
    """Compute each team's form going into the latest week of its league season."""
    return compute_form_before_week(with_latest_week(games), "latest_week", statistics)


def season_averages(
    games: DataFrame, statistics: Sequence[str] = STATISTICS
) -> DataFrame:
    """Compute each team's means over all its played games in a season, directly from the games table."""
    game_stats = with_side_statistics(games.filter("played"), statistics)
    sides = stack_sides(game_stats, [*LEAGUE_SEASON, "game_date"], statistics)
    mean_exprs = {name: f"avg({name})" for name in statistics}
    return aggregate(
        sides,
        TEAM_SEASON,
        {"games": "count(*)", "last_game_date": "max(game_date)", **mean_exprs},
    )


def with_form(
    games: DataFrame, form: DataFrame, statistics: Sequence[str]
) -> DataFrame:
    """Add both teams' form for the game's week, as ``<side>_prior_games`` and ``<side>_form_<statistic>``."""
    for side in SIDES:
        side_form = form.selectExpr(
            *LEAGUE_SEASON,
            f"team AS {side}_team",
            "week",
            f"prior_games AS {side}_prior_games",
            *(f"{name} AS {side}_form_{name}" for name in statistics),
        )
        games = lookup_join(
            games, side_form, [*LEAGUE_SEASON, f"{side}_team", "week"], "left"
        )
    return games


def matchups(games: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return every game with its features, computed as the home team's form minus the away team's."""
    statistics = get_required_statistics(features)
    return with_differentials(
        with_form(games, compute_weekly_form(games, statistics), statistics),
        features,
        prefix="form_",
    )


def build_latest_matchups(
    games: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build the :func:`matchups` of each league season's latest week, without computing form for the other weeks."""
    statistics = get_required_statistics(features)
    annotated_games = with_latest_week(games)
    form = compute_form_before_week(annotated_games, "latest_week", statistics)
    return with_differentials(
        with_form(annotated_games.filter("week = latest_week"), form, statistics),
        features,
        prefix="form_",
    )


def _stack_weekly_sides(games: DataFrame, statistics: Sequence[str]) -> DataFrame:
    return stack_sides(games, [*LEAGUE_SEASON, "week", "played"], statistics)


def _aggregate_weekly_totals(sides: DataFrame, statistics: Sequence[str]) -> DataFrame:
    return aggregate(sides, TEAM_WEEK, _total_exprs(statistics))


def _total_exprs(statistics: Sequence[str]) -> dict[str, str]:
    exprs = {"games": "count_if(played)"}
    for name in statistics:
        exprs |= {
            f"{name}_sum": f"sum(double({name}))",
            f"{name}_count": f"count({name})",
        }
    return exprs


def _window_mean_exprs(window: str, statistics: Sequence[str]) -> list[str]:
    """Build expressions for ``prior_games`` and each statistic's mean over a window of weekly totals."""
    mean_exprs = (
        f"try_divide(sum({name}_sum) OVER {window}, sum({name}_count) OVER {window}) AS {name}"
        for name in statistics
    )
    return [f"coalesce(sum(games) OVER {window}, 0) AS prior_games", *mean_exprs]
