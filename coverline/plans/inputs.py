"""Shared job inputs: loaders for a data folder's cleaned tables, and the default dates and weeks.

A job's output folder can be used as a data folder, so games are cleaned once and reused across analyses.
If a folder contains both a published table and a raw one, their rows are combined.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coverline.models.stored import MODELS_TABLE
from coverline.models.study import (
    TrainingHistory,
    BacktestDataset,
    select_modelling_columns,
    build_training_examples,
)
from coverline.operators.calendar import with_weeks
from coverline.operators.games import deduplicate_records, filter_played_before
from coverline.operators.maintenance import GAMES_TABLE, preview_merged_games
from coverline.operators.picks import get_latest_forecasts
from coverline.operators.relational import repartition_if_small
from coverline.schema import TABLE_SCHEMAS
from coverline.sources.store import TableStore
from coverline.sources.tables import has_table, read_table, create_small_table
from coverline.workspace import stored

# Backtests train on games before BACKTEST_START. PICKS_START is the start of the season being picked.
BACKTEST_START = dt.date(2015, 8, 1)
PICKS_START = dt.date(2016, 8, 1)

# The earliest weeks in which team form is reliable enough to grade a backtest and to issue picks.
FIRST_BACKTEST_WEEK = 5
FIRST_PICK_WEEK = 4


def load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one cleaned row per game from the published games, the raw scrapes or both."""
    store = TableStore(spark, data_dir)
    if not store.has(GAMES_TABLE):
        return deduplicate_records(read_table(spark, data_dir, "scraped_games"))
    return (
        preview_merged_games(store, data_dir)
        if has_table(spark, data_dir, "scraped_games")
        else store.read(GAMES_TABLE)
    )


def load_models(spark: SparkSession, *folders: str, required: bool = True) -> DataFrame:
    """Load the raw and published home win models in ``folders``. Different models must not share a ``model_id``."""
    tables = [
        store.read(MODELS_TABLE)
        for store in (TableStore(spark, folder) for folder in folders)
        if store.has(MODELS_TABLE)
    ]
    tables += [
        read_table(spark, folder, MODELS_TABLE)
        for folder in folders
        if has_table(spark, folder, MODELS_TABLE)
    ]
    if len(tables) == 1:
        return tables[0]
    if required and not tables:
        raise FileNotFoundError(f"no {MODELS_TABLE} in {', '.join(folders)}")
    models = functools.reduce(
        DataFrame.unionByName,
        tables,
        create_small_table(spark, [], TABLE_SCHEMAS[MODELS_TABLE]),
    ).distinct()
    if not models.groupBy("model_id").count().filter("count > 1").isEmpty():
        raise ValueError(
            f"different {MODELS_TABLE} in {', '.join(folders)} have the same model_id"
        )
    return models


def load_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manual week overrides, or an empty table if the data folder has none."""
    if has_table(spark, data_dir, "week_overrides"):
        return read_table(spark, data_dir, "week_overrides")
    return create_small_table(spark, [], TABLE_SCHEMAS["week_overrides"])


def load_games_with_weeks(
    spark: SparkSession,
    data_dir: str,
    statistics: Sequence[str],
    extra_columns: Sequence[str] = (),
    games: DataFrame | None = None,
) -> DataFrame:
    """Load all games with their week, home line and both sides' statistics, as the input for computing team form.

    Assigning weeks requires each season's first date, so the games are read twice. They are stored first so that
    cleaning and column selection run only once. Pass cleaned ``games`` to use them instead of the folder's own.
    """
    game_stats = stored(
        select_modelling_columns(
            load_games(spark, data_dir) if games is None else games,
            statistics,
            extra_columns,
        )
    )
    return with_weeks(game_stats, load_overrides(spark, data_dir))


def load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest forecast for each forecaster and game."""
    return get_latest_forecasts(read_table(spark, data_dir, "forecasts"))


def load_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all page fetches of the stored crawl, repartitioning small inputs so that parsing uses every core."""
    return repartition_if_small(read_table(spark, data_dir, "crawled_pages"), "page_id")


def load_history(
    spark: SparkSession, data_dir: str, features: Sequence[str], cutoff: dt.date
) -> TrainingHistory:
    """Load the training history before ``cutoff``, for jobs that only fit models."""
    examples = build_training_examples(
        filter_played_before(load_games(spark, data_dir), cutoff), features
    )
    return TrainingHistory(stored(examples), features, cutoff)


def load_backtest_dataset(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str],
    cutoff: dt.date,
    holdout_fraction: float = 0.2,
) -> BacktestDataset:
    """Load the training history before ``cutoff`` and the matchups from that date on, for jobs that fit and predict."""
    return BacktestDataset(
        load_games(spark, data_dir),
        load_overrides(spark, data_dir),
        features,
        cutoff,
        holdout_fraction,
    )
