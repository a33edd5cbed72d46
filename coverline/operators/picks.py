"""Convert forecasts into lines and picks, and grade the picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coverline.functions import betting, numbers
from coverline.functions.sql import with_columns, quote
from coverline.operators.games import with_cover
from coverline.operators.relational import deduplicate_by_key, with_group_aggregates

FORECAST_KEY = ("game_id", "forecaster_id")
FORECAST_PRECEDENCE = ("issued_at", "forecast_id")
GRADING_COLUMNS = ("home_line", "home_score", "away_score")


def with_finite_values(forecasts: DataFrame) -> DataFrame:
    """Replace NaN or infinite probabilities and margins with null."""
    return with_columns(
        forecasts,
        {name: numbers.finite_or_null(name) for name in ("home_prob", "home_margin")},
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return each forecaster's latest forecast for each game, even if it has no usable value."""
    return with_finite_values(
        deduplicate_by_key(forecasts, FORECAST_KEY, FORECAST_PRECEDENCE)
    )


def with_min_max_scaled(
    df: DataFrame, input_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``input_col`` min-max scaled to [0, 1] within each group; null where a group's values are all equal."""
    quoted_col = quote(input_col)
    bounds_df = with_group_aggregates(
        df, by, {"_low": f"min({quoted_col})", "_high": f"max({quoted_col})"}
    )
    return with_columns(
        bounds_df, {output_col: f"try_divide({quoted_col} - _low, _high - _low)"}
    ).drop("_low", "_high")


def with_ladder_line(
    df: DataFrame, home_prob: str = "home_prob", flip_sign: bool = False
) -> DataFrame:
    """Add ``model_line``, the half-point home line for a home win probability, or the away line if ``flip_sign`` is set."""
    line = betting.win_prob_to_spread(quote(home_prob))
    return with_columns(df, {"model_line": f"-{line}" if flip_sign else line})


def with_pick(df: DataFrame) -> DataFrame:
    """Add ``pick``, the side that ``model_line`` favours against ``home_line``."""
    return with_columns(df, {"pick": betting.pick("model_line", "home_line")})


def with_graded_pick(df: DataFrame) -> DataFrame:
    """Add ``pick``, ``cover``, ``push`` and ``hit`` to rows that have both lines and both scores."""
    return with_columns(
        with_cover(with_pick(df)), {"hit": betting.hit("pick", "cover")}
    )


def grade_lines(df: DataFrame, model_line: str) -> DataFrame:
    """Add an expression as ``model_line``, with its graded pick."""
    return with_graded_pick(with_columns(df, {"model_line": model_line}))


def grade_probabilities(df: DataFrame, home_prob: str) -> DataFrame:
    """Add an expression as ``home_prob``, with its line and its graded pick."""
    return with_graded_pick(
        with_ladder_line(with_columns(df, {"home_prob": home_prob}))
    )


def grade_forecasts(forecasts: DataFrame, games: DataFrame) -> DataFrame:
    """Join current forecasts to their games and grade the picks. ``games`` must include ``home_line``."""
    return with_graded_pick(with_ladder_line(forecasts).join(games, "game_id"))
