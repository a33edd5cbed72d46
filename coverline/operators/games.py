"""Build the games table from raw records and derive each game's market line and result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from coverline.functions import betting, dates, numbers
from coverline.functions.sql import with_columns, literal
from coverline.operators.relational import deduplicate_by_key, top_n_per_key
from coverline.schema import GAME_FIELDS, RATE_FIELDS, RESULT_FIELDS

GAME_COLUMNS = ("game_id", "record_id", "league_id", "season", "played", *GAME_FIELDS)
RECORD_PRECEDENCE = ("played", "scraped_at", "record_id")

_GAME_DATE = dates.parse_iso_date("trim(game_date)")
_REJECT_REASON = f"""CASE
    WHEN {_GAME_DATE} IS NULL THEN 'bad_date'
    WHEN coalesce(trim(home_team), '') = '' OR coalesce(trim(away_team), '') = '' THEN 'missing_team'
    WHEN trim(home_team) = trim(away_team) THEN 'same_team' END"""

# Upcoming games are published with zero scores, so only the possession times identify them as unplayed.
_PLAYED = "home_score IS NOT NULL AND away_score IS NOT NULL AND NOT (home_poss <=> '00:00' AND away_poss <=> '00:00')"


def validate_records(records: DataFrame) -> DataFrame:
    """Parse the date, trim the team names and add ``played``, ``season`` and ``reject_reason``."""
    validated_df = with_columns(
        records,
        {
            "game_date": _GAME_DATE,
            "home_team": "trim(home_team)",
            "away_team": "trim(away_team)",
            "played": _PLAYED,
            "reject_reason": _REJECT_REASON,
        },
    )
    return with_columns(validated_df, {"season": dates.season("game_date")})


def nullify_unplayed_stats(records: DataFrame) -> DataFrame:
    """Set the box score of unplayed games and any non-finite rate to null."""
    field_exprs = {
        field: numbers.finite_or_null(field) if field in RATE_FIELDS else field
        for field in RESULT_FIELDS
    }
    return with_columns(
        records,
        {field: f"IF(played, {expr}, NULL)" for field, expr in field_exprs.items()},
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that have a valid date and two different teams."""
    return nullify_unplayed_stats(
        validate_records(records).filter("reject_reason IS NULL").drop("reject_reason")
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that fail validation, with a ``reason`` column."""
    return with_columns(records, {"reason": _REJECT_REASON}).filter(
        "reason IS NOT NULL"
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Build the games table with one valid record per game, preferring results to placeholders, then the latest."""
    return deduplicate_by_key(
        get_valid_records(records), ["game_id"], RECORD_PRECEDENCE
    )


def with_market(games: DataFrame) -> DataFrame:
    """Add ``quoted_line``, ``favourite``, ``home_line`` and ``market_total``."""
    market_exprs = {
        "quoted_line": betting.parse_spread("vegasline"),
        "market_total": betting.market_total("overunder"),
    }
    market_df = with_columns(
        with_columns(games, market_exprs),
        {"favourite": betting.parse_favourite("vegasline", "quoted_line")},
    )
    return with_columns(
        market_df,
        {
            "home_line": betting.home_line(
                "quoted_line", "favourite", "home_team", "away_team"
            )
        },
    )


def with_result(games: DataFrame) -> DataFrame:
    """Add ``margin``, ``result_line`` (the margin signed like a line) and ``home_win``, which is 0 for a tie."""
    return with_columns(
        games,
        {
            "margin": "bigint(home_score) - away_score",
            "result_line": "bigint(away_score) - home_score",
            "home_win": "int(home_score > away_score)",
        },
    )


def with_cover(games: DataFrame, line: str = "home_line") -> DataFrame:
    """Add ``cover`` and ``push`` against a line; both are null without a result or a line."""
    return with_columns(
        games,
        {
            "cover": betting.cover("home_score", "away_score", line),
            "push": betting.is_push("home_score", "away_score", line),
        },
    )


def filter_played_before(games: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return the games played before the cutoff, which are eligible for model training."""
    return games.filter(
        f"played AND season <= {dates.get_season(cutoff)} AND game_date < {literal(cutoff)}"
    )


def filter_games_from(games: DataFrame, start_date: dt.date) -> DataFrame:
    """Return the games on or after ``start_date``, played or not."""
    return filter_seasons_from(games, start_date).filter(
        f"game_date >= {literal(start_date)}"
    )


def filter_seasons_from(games: DataFrame, start_date: dt.date) -> DataFrame:
    """Return the full season of ``start_date`` and all later ones, as needed to compute weeks and form from that date."""
    return games.filter(f"season >= {dates.get_season(start_date)}")


def get_earliest_per_league(games: DataFrame, limit: int) -> DataFrame:
    """Return each league's first ``limit`` games by date, with their rank in ``position``."""
    return top_n_per_key(games, ["league_id"], ["game_date", "game_id"], limit)
