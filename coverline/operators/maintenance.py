"""Incremental updates to the stored tables, shared by batch and streaming jobs.

Nothing here commits. The caller commits once, so a table and its derived tables are updated atomically.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from coverline.functions import dates
from coverline.functions.sql import aggregate, with_columns
from coverline.operators import form, games, pages, picks
from coverline.operators.crawl import FETCH_PRECEDENCE
from coverline.operators.relational import deduplicate_by_key, broadcast_if_small
from coverline.operators.upsert import (
    ChangeSet,
    make_coarse_key_filter,
    filter_seasons,
    make_key_filter,
    replace_rows,
    upsert,
)
from coverline.schema import GAME_FIELDS, LEAGUE_SEASON, TEAM_SEASON
from coverline.sources import game_files
from coverline.sources.store import TableStore
from coverline.sources.tables import (
    SchemaMismatchError,
    read_table,
    get_table_fingerprint,
)
from coverline.workspace import materialize

GAMES_TABLE = "games"
RESULT_COLUMNS = ("game_id", "season", *games.RECORD_PRECEDENCE, *picks.GRADING_COLUMNS)

# A game parsed from a crawled page takes precedence over a scrape with the same timestamp.
_GAME_PRECEDENCE = ("played", "scraped_at", "crawled", "record_id")
_MERGED_SCRAPES = "absorbed_scrapes"
_TALLY_KEY = ("forecaster_id", "season")
_TALLY_AGGREGATES = {
    "forecasts": "count(*)",
    "picks": "count(pick)",
    "graded": "count(hit)",
    "hits": "count_if(hit = 1)",
}


def upsert_scrapes(store: TableStore, records: DataFrame) -> ChangeSet:
    """Upsert raw scrapes into the games table."""
    return _upsert_games(store, with_columns(records, {"crawled": "false"}))


def merge_scrape_folder(store: TableStore, data_dir: str) -> None:
    """Upsert all raw scrapes in a data folder into the games table and record their fingerprint."""
    store.notes[_MERGED_SCRAPES] = get_table_fingerprint(
        store.spark, data_dir, "scraped_games"
    )
    upsert_scrapes(store, read_table(store.spark, data_dir, "scraped_games"))


def preview_merged_games(store: TableStore, data_dir: str) -> DataFrame:
    """Return the games table that :func:`merge_scrape_folder` would produce, without writing anything."""
    existing_games = store.read(GAMES_TABLE)
    if store.notes.get(_MERGED_SCRAPES) == get_table_fingerprint(
        store.spark, data_dir, "scraped_games"
    ):
        return existing_games
    scraped_games = _to_game_rows(
        with_columns(
            read_table(store.spark, data_dir, "scraped_games"), {"crawled": "false"}
        )
    )
    if set(existing_games.columns) != set(scraped_games.columns):
        raise SchemaMismatchError(
            f"{data_dir} holds both scrapes and games from another kind of source"
        )
    return deduplicate_by_key(
        existing_games.unionByName(scraped_games), ["game_id"], _GAME_PRECEDENCE
    )


def upsert_crawled_games(store: TableStore, crawled_games: DataFrame) -> ChangeSet:
    """Upsert games parsed from pages into the games table, using the fetch time as ``scraped_at``."""
    records = crawled_games.selectExpr(
        "page_id AS record_id",
        "game_id",
        "league_id",
        "fetched_at AS scraped_at",
        "true AS crawled",
        *GAME_FIELDS,
    )
    return _upsert_games(
        store, with_columns(records, {"game_date": "string(game_date)"})
    )


def refresh_league_seasons(
    store: TableStore,
    table: str,
    change_set: ChangeSet,
    transform: Callable[[DataFrame], DataFrame],
    inputs_fingerprint: str = "",
) -> DataFrame | None:
    """Recompute a table derived from the games, for only the league seasons that changed games were or are now in.

    The whole table is rebuilt if it has missed an earlier change to the games, or if ``inputs_fingerprint``, which covers
    the other inputs of ``transform``, has changed. Returns the affected league seasons, or ``None`` after a rebuild.
    """
    return _refresh_derived_table(
        store,
        table,
        change_set,
        change_set.places().select(*LEAGUE_SEASON).distinct(),
        transform,
        inputs_fingerprint,
    )


def refresh_team_averages(store: TableStore, change_set: ChangeSet) -> None:
    """Recompute ``team_averages`` for only the teams in the old or new version of a changed game."""
    teams = change_set.places().selectExpr(
        *LEAGUE_SEASON, "explode(array(home_team, away_team)) AS team"
    )
    _refresh_derived_table(
        store,
        "team_averages",
        change_set,
        teams.select(*TEAM_SEASON).distinct(),
        form.season_averages,
        "",
    )


def upsert_fetches(store: TableStore, validated_fetches: DataFrame) -> None:
    """Upsert each game's latest valid fetch into ``page_games`` and quarantine the rejected ones."""
    store.quarantine(
        "rejected_pages", pages.get_rejected_fetches(validated_fetches), append=True
    )
    valid_df = with_columns(
        pages.get_valid_fetches(validated_fetches),
        {"season": dates.season("game_date")},
    )
    upsert(store, "page_games", valid_df, ["game_id"], FETCH_PRECEDENCE)


def upsert_export_lines(store: TableStore, lines: DataFrame) -> None:
    """Upsert the validated lines of CSV exports into the games table, with a hash of each game's key as ``game_id``."""
    keyed_lines = with_columns(
        game_files.get_valid_lines(lines),
        {"game_id": f"xxhash64({', '.join(game_files.GAME_KEY)})"},
    )
    upsert(
        store, GAMES_TABLE, keyed_lines, game_files.GAME_KEY, game_files.LINE_PRECEDENCE
    )


def update_sighting_counts(store: TableStore, lines: DataFrame) -> None:
    """Add the valid lines to each game's count in the ``sightings`` table. Requires exactly-once delivery."""
    key = game_files.GAME_KEY
    new_sightings = game_files.get_valid_lines(lines).selectExpr(
        *key, "season", "1L AS sightings"
    )

    def sum_sightings(sightings: DataFrame) -> DataFrame:
        return aggregate(sightings, [*key, "season"], {"sightings": "sum(sightings)"})

    if store.has("sightings"):
        existing_sightings = store.read(
            "sightings", make_key_filter(new_sightings.select(*key))
        )
        replace_rows(
            store,
            "sightings",
            sum_sightings(new_sightings.unionByName(existing_sightings)),
            key,
        )
    else:
        store.write(
            "sightings", sum_sightings(new_sightings), split_by="season", key=key
        )


def extract_results(records: DataFrame) -> DataFrame:
    """Return the valid scrapes with only the columns needed to grade picks."""
    return games.with_market(games.get_valid_records(records)).selectExpr(
        *RESULT_COLUMNS
    )


def update_pick_tallies(
    store: TableStore, forecasts: DataFrame, results: DataFrame
) -> None:
    """Incrementally update ``pick_tallies``, keyed by forecaster and season, with new forecasts and results.

    Forecasts are stored whether or not their game is known yet. For games in either input, the old grades are
    retracted from the tallies and the new ones added. For other games that pass the coarse filter, the deltas cancel.
    """

    def upsert_inputs() -> None:
        cleaned_forecasts = with_columns(
            picks.with_finite_values(forecasts), {"season": dates.season("issued_at")}
        )
        upsert(
            store,
            "forecasts",
            cleaned_forecasts,
            picks.FORECAST_KEY,
            picks.FORECAST_PRECEDENCE,
        )
        upsert(store, "results", results, ["game_id"], games.RECORD_PRECEDENCE)

    if not store.has("pick_tallies"):
        upsert_inputs()
        store.write(
            "pick_tallies",
            _compute_tally_deltas(
                store.read("forecasts"), store.read("results"), sign=1
            ),
        )
        return

    game_filter = make_coarse_key_filter(
        forecasts.select("game_id").union(results.select("game_id"))
    )
    retractions = _compute_tally_deltas(
        store.read("forecasts", game_filter),
        store.read("results", game_filter),
        sign=-1,
    )
    upsert_inputs()
    additions = _compute_tally_deltas(
        store.read("forecasts", game_filter), store.read("results", game_filter), sign=1
    )
    combined_df = (
        store.read("pick_tallies").unionByName(retractions).unionByName(additions)
    )
    updated_tallies = aggregate(
        combined_df, _TALLY_KEY, {name: f"sum({name})" for name in _TALLY_AGGREGATES}
    )
    store.write("pick_tallies", updated_tallies.filter("forecasts > 0"))


def _refresh_derived_table(
    store: TableStore,
    table: str,
    change_set: ChangeSet,
    affected_keys: DataFrame,
    transform: Callable,
    inputs_fingerprint: str,
) -> DataFrame | None:
    """Replace the rows matching ``affected_keys`` and return those keys, or rebuild a stale table and return ``None``."""
    lineage_key = f"{table}_built_from"
    if store.notes.get(lineage_key) != [change_set.base, inputs_fingerprint]:
        store.write_in_place(
            table, transform(store.read(GAMES_TABLE)), split_by="season"
        )
        affected_keys = None
    elif change_set.seasons:
        affected_keys = materialize(affected_keys)
        affected_games = make_key_filter(affected_keys.select(*LEAGUE_SEASON))(
            filter_seasons(store.read(GAMES_TABLE), change_set.seasons)
        )
        recomputed_df = transform(affected_games).join(
            broadcast_if_small(affected_keys), affected_keys.columns, "left_semi"
        )
        replace_rows(store, table, recomputed_df, affected_keys.columns, affected_keys)
    store.notes[lineage_key] = [store.fingerprint(GAMES_TABLE), inputs_fingerprint]
    return affected_keys


def _compute_tally_deltas(
    forecasts: DataFrame, results: DataFrame, sign: int
) -> DataFrame:
    # Stored forecasts are partitioned by the season in which they were issued; picks count towards the game's season.
    graded_picks = picks.grade_forecasts(forecasts.drop("season"), results)
    return aggregate(
        graded_picks,
        _TALLY_KEY,
        {name: f"{sign} * {expr}" for name, expr in _TALLY_AGGREGATES.items()},
    )


def _upsert_games(store: TableStore, records: DataFrame) -> ChangeSet:
    tracked_columns = (*LEAGUE_SEASON, "home_team", "away_team")
    return upsert(
        store,
        GAMES_TABLE,
        _to_game_rows(records),
        ["game_id"],
        _GAME_PRECEDENCE,
        tracked_columns,
    )


def _to_game_rows(records: DataFrame) -> DataFrame:
    return games.get_valid_records(records).selectExpr(
        *games.GAME_COLUMNS, "scraped_at", "crawled"
    )
