"""Jobs that compute team form and the matchup features derived from it, without look-ahead bias."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coverline.functions.sql import literal
from coverline.models.stages import save_model
from coverline.models.study import select_modelling_columns
from coverline.operators import form, maintenance
from coverline.operators.calendar import filter_from_week, with_weeks
from coverline.operators.games import filter_seasons_from, with_cover
from coverline.operators.known_form import build_point_in_time_matchups
from coverline.operators.relational import broadcast_if_small
from coverline.operators.sides import with_side_statistics
from coverline.plans.inputs import (
    BACKTEST_START,
    FIRST_BACKTEST_WEEK,
    FIRST_PICK_WEEK,
    PICKS_START,
    load_games,
    load_overrides,
    load_games_with_weeks,
    load_backtest_dataset,
)
from coverline.schema import (
    EFF8,
    FEATURES,
    LEAGUE_SEASON,
    STATISTICS,
    TEAM_WEEK,
    VOL8,
    get_required_statistics,
)
from coverline.sources.store import TableStore
from coverline.sources.tables import read_table, get_table_fingerprint
from coverline.workspace import materialize

LAST_WEEK = 21
UPDATE_FROM = dt.datetime(2016, 10, 1)

_FIXTURE_COLUMNS = (
    "game_id",
    *LEAGUE_SEASON,
    "week",
    "game_date",
    "home_team",
    "away_team",
)


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season-to-date averages as of the start of every week in which it has a game."""
    return form.compute_weekly_form(load_games_with_weeks(spark, data_dir, STATISTICS))


def team_form_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    first_week: int = FIRST_PICK_WEEK,
    last_week: int = LAST_WEEK,
) -> DataFrame:
    """Compute each team's season-to-date averages as of the start of every week in a range, even without a game."""
    return form.compute_calendar_form(
        load_games_with_weeks(spark, data_dir, STATISTICS), first_week, last_week
    )


def current_team_form(
    spark: SparkSession, data_dir: str, *, first_date: dt.date = PICKS_START
) -> DataFrame:
    """Compute each team's averages as of the start of its league's latest week, for seasons from ``first_date`` on."""
    recent_games = materialize(
        select_modelling_columns(
            filter_seasons_from(load_games(spark, data_dir), first_date), STATISTICS
        )
    )
    return form.compute_current_form(
        with_weeks(recent_games, load_overrides(spark, data_dir))
    )


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 prediction features for every game: the home team's form minus the away team's."""
    games = load_games_with_weeks(spark, data_dir, get_required_statistics(FEATURES))
    return form.matchups(games).selectExpr(
        *_FIXTURE_COLUMNS, "home_prior_games", "away_prior_games", *FEATURES
    )


def matchup_covers(
    spark: SparkSession, data_dir: str, *, first_week: int = FIRST_BACKTEST_WEEK
) -> DataFrame:
    """Return each game's form differentials and whether the home team covered the spread, from ``first_week`` on."""
    games = materialize(
        load_games_with_weeks(spark, data_dir, get_required_statistics(EFF8))
    )
    matchups = filter_from_week(form.matchups(games, EFF8), first_week)
    return with_cover(matchups).selectExpr(
        *_FIXTURE_COLUMNS, *EFF8, "home_line", "cover", "push"
    )


def scaled_matchups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cutoff: dt.date = BACKTEST_START,
) -> DataFrame:
    """Standardize the matchups from ``cutoff`` on for model input, using a scaler fitted on the earlier games.

    Publishes ``scaler``, which ``load_model`` reads back, and reports its means and standard deviations.
    """
    dataset = load_backtest_dataset(spark, data_dir, FEATURES, cutoff)
    store = TableStore(spark, output)
    save_model([dataset.scaler], store.new_location("scaler"))
    store.report(scaling=dataset.scaler.table())
    store.commit()
    return dataset.matchups(FIRST_BACKTEST_WEEK).selectExpr(
        "game_id", *LEAGUE_SEASON, "week", "played", *FEATURES
    )


def form_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time matchup features from scrapes before each game day, so late-arriving data cannot leak."""
    return build_point_in_time_matchups(
        read_table(spark, data_dir, "scraped_games"), VOL8
    )


def incremental_form_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    update_from: dt.datetime = UPDATE_FROM,
) -> DataFrame:
    """Upsert the scrapes from ``update_from`` on and recompute stored form for the affected league seasons only.

    If the output has no ``games`` and ``form`` tables, they are first backfilled from the earlier scrapes. Returns
    the updated form table, with each row's pre-update ``prior_games`` as ``prior_games_before``.
    """
    records = read_table(spark, data_dir, "scraped_games")
    overrides = load_overrides(spark, data_dir)
    store = TableStore(spark, output)
    overrides_fingerprint = get_table_fingerprint(spark, data_dir, "week_overrides")

    def apply_batch(batch: DataFrame) -> DataFrame | None:
        change = maintenance.upsert_scrapes(store, batch)
        build_form = partial(_build_form_table, overrides=overrides)
        affected_seasons = maintenance.refresh_league_seasons(
            store, "form", change, build_form, overrides_fingerprint
        )
        store.commit()
        return affected_seasons

    if not store.has("form"):
        apply_batch(records.filter(f"scraped_at < {literal(update_from)}"))
    previous_form = store.read("form").selectExpr(
        *TEAM_WEEK, "prior_games AS prior_games_before"
    )
    affected_seasons = apply_batch(
        records.filter(f"scraped_at >= {literal(update_from)}")
    )
    return _with_prior_games_before(store.read("form"), previous_form, affected_seasons)


def _with_prior_games_before(
    updated_form: DataFrame,
    previous_form: DataFrame,
    affected_seasons: DataFrame | None,
) -> DataFrame:
    """Add ``prior_games_before``. Rows outside ``affected_seasons`` are unchanged, so they reuse ``prior_games``."""
    if affected_seasons is None:
        return updated_form.join(previous_form, list(TEAM_WEEK), "left")
    affected_seasons, join_keys = broadcast_if_small(affected_seasons), list(
        LEAGUE_SEASON
    )
    new_rows, old_rows = (
        df.join(affected_seasons, join_keys, "left_semi")
        for df in (updated_form, previous_form)
    )
    unchanged_rows = updated_form.join(
        affected_seasons, join_keys, "left_anti"
    ).selectExpr("*", "prior_games AS prior_games_before")
    return new_rows.join(old_rows, list(TEAM_WEEK), "left").unionByName(unchanged_rows)


def _build_form_table(games: DataFrame, overrides: DataFrame) -> DataFrame:
    return form.compute_weekly_form(with_side_statistics(with_weeks(games, overrides)))
