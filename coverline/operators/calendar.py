"""Season calendars and week numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coverline.functions import dates
from coverline.functions.sql import aggregate, with_columns
from coverline.operators.relational import (
    broadcast_if_small,
    lookup_join,
    with_group_aggregates,
)
from coverline.schema import LEAGUE_SEASON
from coverline.workspace import materialize


def with_weeks(
    games: DataFrame, overrides: DataFrame, week_start: str = dates.WEEK_START
) -> DataFrame:
    """Add ``calendar_week``, counted from the season's first game, and ``week``, which applies manual overrides.

    The latest override for each league and date is used, and ``overridden`` flags the games that have one.
    A season's overrides, at most one per day, are held in a map next to its first date, so the games are joined once.
    """
    valid_overrides = with_columns(
        overrides.filter("week_no IS NOT NULL"), {"season": dates.season("game_date")}
    )
    latest = aggregate(
        valid_overrides,
        [*LEAGUE_SEASON, "game_date"],
        {"week_no": "max_by(week_no, override_id)"},
    )
    override_maps = aggregate(
        latest,
        LEAGUE_SEASON,
        {"entries": "map_from_entries(collect_list((game_date, week_no)))"},
    )
    seasons = aggregate(games, LEAGUE_SEASON, {"first_date": "min(game_date)"})
    # Spark estimates as many calendar rows as games, and would shuffle all games before learning the actual size.
    calendars = broadcast_if_small(
        materialize(seasons.join(override_maps, list(LEAGUE_SEASON), "left"))
    )
    joined = lookup_join(games, calendars, LEAGUE_SEASON, "left")

    calendar_week = dates.week_number("game_date", "first_date", week_start)
    override_week = "try_element_at(entries, game_date)"
    week_exprs = {
        "calendar_week": calendar_week,
        "week": f"coalesce({override_week}, {calendar_week})",
        "overridden": f"{override_week} IS NOT NULL",
    }
    return with_columns(joined, week_exprs).drop("first_date", "entries")


def with_latest_week(games: DataFrame) -> DataFrame:
    """Add ``latest_week``, the highest week in which the league season has a game, played or not."""
    return with_group_aggregates(games, LEAGUE_SEASON, {"latest_week": "max(week)"})


def filter_from_week(games: DataFrame, first_week: int) -> DataFrame:
    """Filter out the opening weeks, where form is based on too few games. Apply this after computing form."""
    return games.filter(f"week >= {first_week}")


def summarize_seasons(games: DataFrame) -> DataFrame:
    """Return the date range and the total and played game counts for each league season."""
    aggregates = {
        "first_date": "min(game_date)",
        "last_date": "max(game_date)",
        "last_played_date": "max(IF(played, game_date, NULL))",
        "games": "count(*)",
        "played_games": "count_if(played)",
    }
    return aggregate(games, LEAGUE_SEASON, aggregates)
