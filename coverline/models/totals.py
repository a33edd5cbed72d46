"""Predict a game's total points from both teams' season-to-date offensive and defensive statistics.

A game's own box score would leak the target, so unlike the spread models this one is also trained on form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coverline.functions import betting
from coverline.functions.sql import with_columns
from coverline.models import linear
from coverline.models.moments import compute_moments
from coverline.models.scaling import Scaler
from coverline.operators import form
from coverline.schema import LEAGUE_SEASON

STATISTICS = (
    "score",
    "points_allowed",
    "total_yards",
    "yards_allowed",
    "turnovers",
    "third_rate",
    "yards_per_pass",
    "yards_per_carry",
)

_FEATURES = {
    f"{name}_sum": f"home_form_{name} + away_form_{name}" for name in STATISTICS
}


def build_total_examples(games: DataFrame) -> DataFrame:
    """Return the games where both teams have form, with their summed form features and ``total_points``."""
    matchups = form.with_form(
        games, form.compute_weekly_form(games, STATISTICS), STATISTICS
    ).filter(form.BOTH_HAVE_FORM)
    examples = with_columns(
        matchups, {**_FEATURES, "total_points": "bigint(home_score) + away_score"}
    )
    return examples.selectExpr(
        "game_id",
        *LEAGUE_SEASON,
        "week",
        "game_date",
        "played",
        "market_total",
        "total_points",
        *_FEATURES,
    )


def fit_totals(history: DataFrame, alpha: float) -> tuple[Scaler, linear.LinearModel]:
    """Fit a scaler and a ridge model of total points on played games from :func:`build_total_examples`."""
    features = list(_FEATURES)
    scaler = Scaler.fit(history, features)
    moments = compute_moments(scaler.transform(history), [*features, "total_points"])
    return scaler, linear.LinearModel.of(features, linear.fit_ridge(moments, alpha))


def with_graded_total(df: DataFrame) -> DataFrame:
    """Add ``pick`` (1 for over), ``went_over``, ``push`` and ``hit``. A push counts as under."""
    pick = "int(predicted_total > market_total)"
    went_over = "int(total_points > market_total)"
    push = "int(total_points = market_total)"
    return with_columns(
        df,
        {
            "pick": pick,
            "went_over": went_over,
            "push": push,
            "hit": betting.hit(pick, went_over),
        },
    )
