"""Exploratory data analysis jobs run before modelling. Each returns a DataFrame ready for plotting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coverline.functions.sql import with_columns
from coverline.models.study import build_training_examples
from coverline.operators import distributions, profile, sides
from coverline.operators.games import (
    filter_played_before,
    with_cover,
    with_market,
    with_result,
)
from coverline.plans.inputs import PICKS_START, load_games
from coverline.schema import FEATURES, GAME_FIELDS, VOL8
from coverline.sources.store import TableStore
from coverline.sources.tables import read_table
from coverline.workspace import stored

MAIN_VARIABLES = ("margin", *VOL8)
ALL_VARIABLES = (
    *MAIN_VARIABLES,
    "fourth_diff",
    "pens_diff",
    "rush_yards_diff",
    "p_yards_diff",
)


def profile_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    variables: Sequence[str] = ("margin", *FEATURES),
    category: str = "turn_diff",
    target: str = "home_win",
    facets: Sequence[str] = ("season", "favoured"),
    cutoff: dt.date = PICKS_START,
) -> DataFrame:
    """Profile the historical games in one job, with a breakdown for each combination of facet values.

    Accepts any game field, side statistic, feature or label as a column, plus ``favoured`` (home, away or none).
    Publishes ``summary``, ``histograms``, ``correlations``, ``densities`` (by facets and target class) and
    ``category_means`` (the target mean by facets and category). Returns ``summary``.
    """
    history_df = sides.with_side_statistics(
        filter_played_before(load_games(spark, data_dir), cutoff)
    )
    enriched_df = with_cover(
        with_result(with_market(sides.with_differentials(history_df, FEATURES)))
    )
    favoured = {
        "favoured": "CASE WHEN home_line < 0 THEN 'home' WHEN home_line > 0 THEN 'away' ELSE 'none' END"
    }
    df = stored(
        with_columns(enriched_df, favoured).select(
            *_deduplicate_columns(*facets, target, category, *variables)
        )
    )

    group_columns = _deduplicate_columns(*facets, target)
    long_df = distributions.unpivot_columns(df, variables, group_columns)
    store = TableStore(spark, output)
    store.write(
        "summary", distributions.summarize_by_group(df, variables, target, facets)
    )
    store.write("histograms", distributions.compute_histograms(df, variables))
    store.write("correlations", profile.compute_correlation_matrix(df, variables))
    store.write(
        "densities",
        distributions.kernel_density(
            long_df, "value", [*group_columns, "variable"], 50, ["variable"]
        ),
    )
    store.write(
        "category_means",
        profile.group_means(
            df.na.drop(subset=category), _deduplicate_columns(*facets, category), target
        ),
    )
    store.commit()
    return store.read("summary")


def column_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, distinct count and missing count of each raw field, lowest cardinality first."""
    return profile.compute_exact_cardinality(
        read_table(spark, data_dir, "scraped_games"), GAME_FIELDS
    )


def column_levels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw field to within about 1%, for tables too large to count exactly."""
    return profile.estimate_cardinality(
        read_table(spark, data_dir, "scraped_games"), GAME_FIELDS
    )


def category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home win rate by season and turnover differential, with a 95% confidence interval."""
    means_df = profile.group_means(
        _load_turnover_examples(spark, data_dir), ["season", "turn_diff"], "home_win"
    )
    return means_df.withColumnRenamed("mean", "win_rate")


def category_means_bootstrap(
    spark: SparkSession, data_dir: str, *, resamples: int = 1000
) -> DataFrame:
    """Compute the mean margin by turnover differential, with a 95% bootstrap confidence interval."""
    means_df = profile.bootstrap_means(
        _load_turnover_examples(spark, data_dir), ["turn_diff"], "margin", resamples
    )
    return means_df.withColumnRenamed("mean", "mean_margin")


def feature_histograms(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = PICKS_START, bins: int = 10
) -> DataFrame:
    """Compute histograms of the margin and main features for games played before the cutoff."""
    return distributions.compute_histograms(
        _load_training_examples(spark, data_dir, cutoff), MAIN_VARIABLES, bins
    )


def shape_moments(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = PICKS_START
) -> DataFrame:
    """Compute skewness and excess kurtosis of the margin and main features. Both are near 0 for normal data."""
    return distributions.shape(
        _load_training_examples(spark, data_dir, cutoff), MAIN_VARIABLES
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = PICKS_START
) -> DataFrame:
    """Compute the correlation of each pair of training variables, using games where both are non-null."""
    return profile.compute_correlation_matrix(
        _load_training_examples(spark, data_dir, cutoff), ALL_VARIABLES
    )


def margin_correlation_ranks(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = PICKS_START
) -> DataFrame:
    """Rank the training variables by strength of correlation with the margin, weakest first."""
    return profile.rank_by_correlation(
        _load_training_examples(spark, data_dir, cutoff), ALL_VARIABLES, "margin"
    )


def yards_density(
    spark: SparkSession, data_dir: str, *, points: int = 100
) -> DataFrame:
    """Compute kernel density estimates of total yards by side (home or away) and whether that side won."""
    statistics = ["total_yards", "score", "points_allowed"]
    played_df = sides.with_side_statistics(
        load_games(spark, data_dir).filter("played"), statistics
    )
    outcomes_df = with_columns(
        sides.stack_sides(played_df, [], statistics),
        {"won": "int(score > points_allowed)"},
    )
    densities_df = distributions.kernel_density(
        outcomes_df, "total_yards", ["side", "won"], points
    )
    return densities_df.withColumnRenamed("value", "yards")


def pair_grid(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = PICKS_START, bins: int = 10
) -> DataFrame:
    """Compute 2D histograms for a scatter-plot matrix of the main variables, excluding possession."""
    variables = [name for name in MAIN_VARIABLES if name != "poss_diff"]
    return distributions.compute_pairwise_histograms(
        _load_training_examples(spark, data_dir, cutoff), variables, bins
    )


def normal_probability_fit(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = PICKS_START
) -> DataFrame:
    """Fit a line to each main variable's normal Q-Q plot and report the goodness of fit."""
    return distributions.fit_normal_qq(
        _load_training_examples(spark, data_dir, cutoff), MAIN_VARIABLES
    )


def normal_quantiles_approx(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = PICKS_START
) -> DataFrame:
    """Approximate 99 normal Q-Q points per main variable, using a quantile sketch to avoid a sort."""
    return distributions.approximate_qq_points(
        _load_training_examples(spark, data_dir, cutoff), MAIN_VARIABLES
    )


def _deduplicate_columns(*columns: str) -> list[str]:
    return list(dict.fromkeys(columns))


def _load_training_examples(
    spark: SparkSession, data_dir: str, cutoff: dt.date
) -> DataFrame:
    return build_training_examples(
        filter_played_before(load_games(spark, data_dir), cutoff), FEATURES
    )


def _load_turnover_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    examples_df = build_training_examples(
        load_games(spark, data_dir), ["turn_diff"]
    ).filter("turn_diff IS NOT NULL")
    return with_columns(examples_df, {"turn_diff": "bigint(turn_diff)"})
