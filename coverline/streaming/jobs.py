"""Streaming jobs. Each processes the available input and returns the stored table, or keeps running with ``follow``.

A job restarted with the same ``output`` resumes from its checkpoint. Each micro-batch reads at most ``max_files`` files.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from coverline.functions.sql import with_columns
from coverline.operators import games, maintenance, pages
from coverline.operators.maintenance import GAMES_TABLE
from coverline.operators.relational import repartition_if_small
from coverline.schema import GAME_FIELDS
from coverline.sources import game_files
from coverline.sources.store import TableStore
from coverline.sources.tables import read_table
from coverline.sources.text_files import from_splits, read_text_lines
from coverline.streaming.feeds import (
    MAX_BYTES,
    MAX_FILES,
    create_stream_reader,
    get_files_per_batch,
    run_batches,
    read_table_stream,
)
from coverline.workspace import materialize, create_scratch_folder, stored

DEFAULT_NUM_BATCHES = 3


def stream_games_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    max_files: int = MAX_FILES,
    follow: bool = False,
) -> DataFrame:
    """Upsert scrapes into ``games`` in any arrival order, and quarantine invalid ones in ``rejected_records``."""
    store = TableStore(spark, output)

    def process_batch(records: DataFrame) -> None:
        store.quarantine(
            "rejected_records", games.rejected_records(records), append=True
        )
        maintenance.upsert_scrapes(store, records)

    scrapes = read_table_stream(
        store, data_dir, "scraped_games", batches, max_files, follow
    )
    run_batches("scrapes", scrapes, store, process_batch, follow)
    return store.read(GAMES_TABLE).selectExpr(*games.GAME_COLUMNS)


def stream_team_averages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    max_files: int = MAX_FILES,
    follow: bool = False,
) -> DataFrame:
    """Update ``team_averages`` as scrapes arrive. A correction retracts the earlier record's contribution."""
    store = TableStore(spark, output)

    def process_batch(records: DataFrame) -> None:
        maintenance.refresh_team_averages(
            store, maintenance.upsert_scrapes(store, records)
        )

    scrapes = read_table_stream(
        store, data_dir, "scraped_games", batches, max_files, follow
    )
    run_batches("team_averages", scrapes, store, process_batch, follow)
    return store.read("team_averages")


def stream_page_extraction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    max_files: int = MAX_FILES,
    follow: bool = False,
) -> DataFrame:
    """Upsert each game's latest parseable box score into ``page_games`` during a crawl, and quarantine invalid pages."""
    store = TableStore(spark, output)

    def process_batch(fetches: DataFrame) -> None:
        maintenance.upsert_fetches(
            store,
            materialize(
                pages.validate_fetches(repartition_if_small(fetches, "page_id"))
            ),
        )

    box_scores = read_table_stream(
        store, data_dir, "crawled_pages", batches, max_files, follow
    ).filter("game_id IS NOT NULL")
    run_batches("pages", box_scores, store, process_batch, follow)
    return store.read("page_games").selectExpr(
        "game_id", "page_id", "league_id", *GAME_FIELDS
    )


def stream_hit_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    max_files: int = MAX_FILES,
    follow: bool = False,
) -> DataFrame:
    """Update each forecaster's hit rate by season as forecasts and results arrive, in either order."""
    store = TableStore(spark, output)
    forecasts = read_table_stream(
        store, data_dir, "forecasts", batches, max_files, follow
    )
    records = read_table_stream(
        store, data_dir, "scraped_games", batches, max_files, follow
    )
    events = forecasts.unionByName(
        maintenance.extract_results(records), allowMissingColumns=True
    )

    def process_batch(batch: DataFrame) -> None:
        maintenance.update_pick_tallies(
            store,
            batch.filter("forecast_id IS NOT NULL").selectExpr(*forecasts.columns),
            batch.filter("record_id IS NOT NULL").selectExpr(
                *maintenance.RESULT_COLUMNS
            ),
        )

    run_batches("hit_rates", events, store, process_batch, follow)
    return store.read("pick_tallies").selectExpr(
        "forecaster_id",
        "season",
        "picks",
        "graded",
        "picks - graded AS pending",
        "hits",
        "try_divide(hits, graded) AS hit_rate",
    )


def stream_game_folder(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    default_league: int = 0,
    max_files: int | None = None,
    max_bytes: int = MAX_BYTES,
    follow: bool = False,
    names: DataFrame | None = None,
) -> DataFrame:
    """Upsert each CSV export that lands in ``folder`` into ``games`` exactly once, and count each game's occurrences.

    Exports can be any size. Quarantined lines identify their export by path, or by its ``file_name`` in ``names``.
    Most exports are tiny and every batch requires a merge, so batches are sized by ``max_bytes`` unless ``max_files`` is set.
    """
    store = TableStore(spark, output)

    def process_batch(batch: DataFrame) -> None:
        lines = stored(
            game_files.validate_lines(
                game_files.identified(from_splits(batch), default_league)
            )
        )
        store.quarantine(
            "rejected_lines", game_files.rejected_lines(lines, names), append=True
        )
        maintenance.upsert_export_lines(store, lines)
        maintenance.update_sighting_counts(store, lines)

    run_batches(
        "exports",
        read_text_lines(create_stream_reader(spark, max_files, max_bytes), folder),
        store,
        process_batch,
        follow,
    )
    games_with_counts = store.read(GAMES_TABLE).join(
        store.read("sightings"), [*game_files.GAME_KEY, "season"]
    )
    result_columns = ("played", "home_score", "away_score", "vegasline")
    return games_with_counts.selectExpr(
        *game_files.GAME_KEY, *result_columns, "file_id", "line_no", "sightings"
    )


def stream_game_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    max_files: int | None = None,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Unpack the archived CSV exports to a directory and ingest the new ones with ``stream_game_folder``.

    The files are split into ``batches`` micro-batches, or more if the average batch would exceed ``max_bytes``.
    """
    files = read_table(spark, data_dir, "game_files")
    output = output or create_scratch_folder(spark)
    game_files.unpack_game_files(files, f"{output}/exports")
    num_files, total_bytes = files.selectExpr(
        "count(*)", "nvl(sum(octet_length(file_text)), 0)"
    ).first()
    files_per_batch = get_files_per_batch(
        num_files, max(batches, math.ceil(total_bytes / max_bytes)), max_files
    )
    games_with_counts = stream_game_folder(
        spark, f"{output}/exports", output, max_files=files_per_batch, names=files
    )
    return with_columns(games_with_counts, {"line_no": "int(line_no)"})
