"""Point-in-time form as of the morning of each game, using only the records scraped by then.

Every version of a result has a validity interval. It starts once the version has been scraped and its week is over,
and ends when a correction has been scraped. Current versions are accumulated as daily running totals, while a
superseded version is added only on the team's game days within its interval. This avoids joining each game to all
earlier games, and since nothing is ever subtracted, a corrected outlier leaves no floating-point error behind.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from coverline.functions import dates
from coverline.functions.sql import aggregate, with_columns
from coverline.operators.games import RECORD_PRECEDENCE, get_valid_records
from coverline.operators.relational import (
    deduplicate_by_key,
    lookup_join,
    split_hot_keys,
)
from coverline.operators.sides import (
    side_columns,
    stack_sides,
    with_differentials,
    with_side_statistics,
)
from coverline.schema import LEAGUE_SEASON, SIDES, TEAM_SEASON, get_required_statistics
from coverline.workspace import stored

_TEAM_DAY = (*TEAM_SEASON, "day")


def build_point_in_time_matchups(
    records: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return every game with ``<side>_known_games`` and the form differentials over those games."""
    statistics = get_required_statistics(features)
    measures = _measure_exprs(statistics)
    versions = stored(_build_record_versions(records, statistics))

    results = versions.filter("played AND (exits IS NULL OR enters < exits)")
    result_sides = with_columns(
        stack_sides(
            results, ["game_id", *LEAGUE_SEASON, "enters", "exits"], statistics
        ),
        measures,
    )
    games = versions.filter("exits IS NULL").withColumnRenamed("game_date", "day")
    game_sides = stack_sides(games, ["game_id", *LEAGUE_SEASON, "day"], statistics=())

    current_totals = _sum_current_versions(
        result_sides.filter("exits IS NULL"), game_sides, list(measures)
    )
    superseded_totals = _sum_superseded_versions(
        result_sides.filter("exits IS NOT NULL"), game_sides, list(measures)
    )
    totals = current_totals.unionByName(superseded_totals).withColumnRenamed(
        "day", "game_date"
    )
    matchups = with_differentials(_aggregate_form_by_game(totals, statistics), features)
    return matchups.selectExpr(
        "game_id", "game_date", "home_known_games", "away_known_games", *features
    )


def _measure_exprs(statistics: Sequence[str]) -> dict[str, str]:
    """Build expressions for what one side of a result contributes to its team's totals."""
    measures = {"games": "1L"}
    for name in statistics:
        measures |= {
            f"{name}_sum": f"coalesce(double({name}), 0D)",
            f"{name}_count": f"bigint({name} IS NOT NULL)",
        }
    return measures


def _aggregate_form_by_game(totals: DataFrame, statistics: Sequence[str]) -> DataFrame:
    """Aggregate partial totals by game and side into one row per game with both teams' means."""

    def sum_expr(side: str, measure: str) -> str:
        return f"sum(IF(side = '{side}', {measure}, 0))"

    form_exprs = {f"{side}_known_games": sum_expr(side, "games") for side in SIDES}
    for side, name in itertools.product(SIDES, statistics):
        form_exprs[f"{side}_{name}"] = (
            f"try_divide({sum_expr(side, name + '_sum')}, {sum_expr(side, name + '_count')})"
        )
    # A game's few rows come from different tasks, so partial aggregation before the shuffle would only widen them.
    return aggregate(
        totals.repartition("game_id"), ["game_id", "game_date"], form_exprs
    )


def _build_record_versions(records: DataFrame, statistics: Sequence[str]) -> DataFrame:
    """Return each game's latest record per day, valid from ``enters`` (inclusive) to ``exits`` (exclusive).

    Only the current version has a null ``exits``. Results sort after placeholders, so a late-arriving
    placeholder does not supersede a result.
    """
    dated_records = with_columns(
        get_valid_records(records), {"known_from": "date_add(date(scraped_at), 1)"}
    )
    # One shuffle by game serves both the daily deduplication and the window across days.
    dedup_key, (non_hot_df, hot_df) = ["game_id", "known_from"], split_hot_keys(
        dated_records, ["game_id"]
    )
    partitioned_df = non_hot_df.union(
        deduplicate_by_key(hot_df, dedup_key, RECORD_PRECEDENCE)
    ).repartition("game_id")
    daily_records = deduplicate_by_key(partitioned_df, dedup_key, RECORD_PRECEDENCE)
    return with_side_statistics(daily_records, statistics).selectExpr(
        "game_id",
        *LEAGUE_SEASON,
        "game_date",
        "played",
        *side_columns(["team", *statistics]),
        f"greatest(known_from, next_day(game_date, '{dates.WEEK_START}')) AS enters",
        "lead(known_from) OVER (PARTITION BY game_id ORDER BY played, known_from) AS exits",
    )


def _expand_to_game_days(
    superseded_versions: DataFrame, game_sides: DataFrame
) -> DataFrame:
    """Explode each superseded version into one row per ``day`` in its validity interval on which its team has a game."""
    calendars = aggregate(game_sides, TEAM_SEASON, {"days": "collect_set(day)"})
    valid_days_expr = (
        "explode(filter(days, day -> enters <= day AND day < exits)) AS day"
    )
    return lookup_join(superseded_versions, calendars, TEAM_SEASON).selectExpr(
        "* EXCEPT (days, side)", valid_days_expr
    )


def _sum_current_versions(
    current_versions: DataFrame, game_sides: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum the current versions as of game day for each side of each game.

    For non-hot keys, a team's results and games share one window. Hot keys are pre-aggregated by day.
    """
    result_events = current_versions.selectExpr(
        *TEAM_SEASON, "enters AS day", "false AS asked", *measures
    )
    lookup_events = game_sides.selectExpr(
        *_TEAM_DAY,
        "true AS asked",
        "game_id",
        "side",
        *(f"0 AS {name}" for name in measures),
    )
    non_hot_df, hot_df = split_hot_keys(
        result_events.unionByName(lookup_events, allowMissingColumns=True), TEAM_SEASON
    )

    def compute_as_of_totals(events: DataFrame) -> DataFrame:
        running_window = f"(PARTITION BY {', '.join(TEAM_SEASON)} ORDER BY day, asked ROWS UNBOUNDED PRECEDING)"
        return with_columns(
            events, {name: f"sum({name}) OVER {running_window}" for name in measures}
        ).filter("asked")

    daily_totals = aggregate(
        hot_df,
        _TEAM_DAY,
        {"asked": "bool_or(asked)"} | {name: f"sum({name})" for name in measures},
    )
    hot_totals = lookup_join(
        hot_df.filter("asked").select("game_id", "side", *_TEAM_DAY),
        compute_as_of_totals(daily_totals),
        _TEAM_DAY,
    )
    return (
        compute_as_of_totals(non_hot_df)
        .unionByName(hot_totals)
        .select("game_id", "day", "side", *measures)
    )


def _sum_superseded_versions(
    superseded_versions: DataFrame, game_sides: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum the superseded versions that were valid on game day, for each side of a game that has any.

    A game whose date was corrected could leak an earlier version of itself into its own form. It is marked as that
    version's ``owner`` and gets the day's totals excluding it. Rows with a null owner get the full totals.
    """
    version_days = stored(_expand_to_game_days(superseded_versions, game_sides))
    team_days = version_days.select(*_TEAM_DAY).distinct()
    games = stored(
        lookup_join(
            game_sides.select("game_id", "side", *_TEAM_DAY), team_days, _TEAM_DAY
        )
    )
    owners = version_days.join(games, ["game_id", *_TEAM_DAY]).selectExpr(
        "game_id", *_TEAM_DAY, "game_id AS owner"
    )
    version_days, games_with_owner = (
        df.join(owners, ["game_id", *_TEAM_DAY], "left") for df in (version_days, games)
    )
    null_owner_rows = owners.selectExpr(
        *_TEAM_DAY, "NULL AS owner", *(f"0 AS {name}" for name in measures)
    )
    sum_exprs = {name: f"sum({name})" for name in measures}
    owner_totals = aggregate(
        null_owner_rows.unionByName(version_days.select(*null_owner_rows.columns)),
        [*_TEAM_DAY, "owner"],
        sum_exprs,
    )

    def sum_preceding(name: str, direction: str) -> str:
        frame = f"ORDER BY owner {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum({name}) OVER (PARTITION BY {', '.join(_TEAM_DAY)} {frame}), 0)"

    total_exprs = {
        name: f"IF(owner IS NULL, {name}, 0) + {sum_preceding(name, 'ASC')} + {sum_preceding(name, 'DESC')}"
        for name in sum_exprs
    }
    return lookup_join(
        games_with_owner, with_columns(owner_totals, total_exprs), [*_TEAM_DAY, "owner"]
    ).select("game_id", "day", "side", *measures)
