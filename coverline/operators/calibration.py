"""Compare favourites' observed win rates by line size with the fixed spread ladder's probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coverline.functions.betting import SPREAD_LADDER
from coverline.functions.sql import aggregate, array, with_columns, literal, quote


def calibrate_ladder(
    games: DataFrame, group_cols: Sequence[str], ladder: Sequence[float] = SPREAD_LADDER
) -> DataFrame:
    """Compute the favourites' record, ``fitted_prob`` and ``ladder_prob`` for each group and ``line_size``.

    The line size is the absolute line rounded up to a half point and capped at the ladder's maximum. Ties do not count
    as wins, and games without a result or a favourite are excluded. The fit is a non-decreasing isotonic regression
    weighted by game count.
    """
    line_size = (
        f"least(ceil(2 * least(abs(home_line), {len(ladder)})), {len(ladder) + 1}) / 2D"
    )
    eligible_games = with_columns(
        games.filter("played AND home_line <> 0"), {"line_size": line_size}
    )
    favourite_won = (
        "IF(home_line < 0, home_score > away_score, away_score > home_score)"
    )
    records = aggregate(
        eligible_games,
        [*group_cols, "line_size"],
        {"games": "count(*)", "wins": f"count_if({favourite_won})"},
    )
    return records.selectExpr(
        "*",
        "wins / games AS win_rate",
        f"{_isotonic_fit_expr(group_cols)} AS fitted_prob",
        f"{array(map(literal, (0.5, *ladder)))}[int(2 * line_size) - 1] AS ladder_prob",
    )


def _isotonic_fit_expr(group_cols: Sequence[str]) -> str:
    """Build the isotonic regression expression using the max-min formula.

    Among intervals containing this line size, take the minimum pooled win rate for each lower bound, then the maximum
    of those. A group has at most one row per ladder step, so its rows fit in one small array.
    """
    buckets = f"collect_list(struct(line_size, games, wins)) OVER (PARTITION BY {', '.join(map(quote, group_cols)) or 'true'})"

    def range_sum(field: str) -> str:
        value_in_range = f"IF(rung.line_size BETWEEN low AND high, rung.{field}, 0)"
        return f"aggregate(rungs, 0L, (so_far, rung) -> so_far + {value_in_range})"

    rates = f"transform(filter(rungs.line_size, high -> high >= line_size), high -> {range_sum('wins')} / {range_sum('games')})"
    min_rates = f"transform(filter(rungs.line_size, low -> low <= line_size), low -> array_min({rates}))"
    return f"transform(array({buckets}), rungs -> array_max({min_rates}))[0]"
