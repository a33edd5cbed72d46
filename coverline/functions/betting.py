"""SQL expressions for betting lines, picks and grading.

By convention, a line is the home team's point spread, negative when the home team is
favoured. For picks and covers, 1 means the home team.
"""

from __future__ import annotations

from collections.abc import Sequence

from coverline.functions.numbers import parse_plain_decimal
from coverline.functions.sql import literal, quote

# Win probability thresholds at which the favourite's spread increases by half a point, from 0.5 up to 16.5.
SPREAD_LADDER = (
    0.513,
    0.525,
    0.535,
    0.545,
    0.594,
    0.643,
    0.658,
    0.673,
    0.681,
    0.690,
    0.707,
    0.724,
    0.752,
    0.781,
    0.791,
    0.802,
    0.807,
    0.811,
    0.836,
    0.860,
    0.871,
    0.882,
    0.885,
    0.887,
    0.893,
    0.900,
    0.924,
    0.949,
    0.956,
    0.963,
    0.981,
    0.998,
)

# Quoted in place of a spread when neither team is favoured.
PICK_EM_QUOTE = "Pick"


def parse_spread(quote: str) -> str:
    """Parse the spread from a ``<favourite> <number>`` quote, returning 0 for a pick'em."""
    return f"IF(trim({quote}) = {literal(PICK_EM_QUOTE)}, 0D, {parse_plain_decimal(_last_word(quote))})"


def parse_favourite(quote: str, spread: str) -> str:
    """Parse the favourite from a quote, given its :func:`parse_spread` result; null if spread or name is missing."""
    team_name = f"trim(left(trim({quote}), length(trim({quote})) - length({_last_word(quote)})))"
    return f"CASE WHEN {spread} IS NOT NULL THEN nullif({team_name}, '') END"


def home_line(spread: str, favourite: str, home_team: str, away_team: str) -> str:
    """Convert a quoted spread to the home line. The quoted sign is ignored because it varies between markets."""
    return (
        f"CASE WHEN {spread} = 0 THEN 0D WHEN {favourite} = {home_team} THEN -abs({spread}) "
        f"WHEN {favourite} = {away_team} THEN abs({spread}) END"
    )


def market_total(quote: str) -> str:
    """Parse the quoted point total, returning null unless it is a positive number."""
    total = parse_plain_decimal(f"trim({quote})")
    return f"CASE WHEN {total} > 0 THEN {total} END"


def win_prob_to_spread(
    home_prob: str, thresholds: Sequence[float] = SPREAD_LADDER
) -> str:
    """Convert a home win probability to a nonzero home line in half-point steps; null for null or NaN input."""
    favourite_prob = f"greatest({home_prob}, 1D - {home_prob})"
    when_clauses = " ".join(
        f"WHEN {favourite_prob} < {literal(upper)} THEN {steps}"
        for steps, upper in enumerate(thresholds, start=1)
    )
    half_points = f"CASE {when_clauses} WHEN {home_prob} <> double('NaN') THEN {len(thresholds) + 1} END"
    return f"(IF({home_prob} < 0.5D, 0.5D, -0.5D) * {half_points})"


def pick(model_line: str, market_line: str) -> str:
    """Return 1 (home) if the model line is at or below the market line, or 0 (away) if it is above."""
    return f"int({model_line} <= {market_line})"


def cover(home_score: str, away_score: str, line: str) -> str:
    """Return 1 if the home team covers the spread. A push returns 0, so it counts as a win for an away pick."""
    return f"int({home_score} + {line} > {away_score})"


def is_push(home_score: str, away_score: str, line: str) -> str:
    """Return 1 if the scores are tied after applying the spread."""
    return f"int({home_score} + {line} = {away_score})"


def hit(prediction: str, outcome: str) -> str:
    """Return 1 if the prediction matches the outcome, or null if either is null."""
    return f"int({prediction} = {outcome})"


def _last_word(text: str) -> str:
    return f"substring_index(trim({text}), ' ', -1)"
