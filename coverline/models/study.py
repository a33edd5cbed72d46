"""Time-based split at a cutoff date into training history and matchups to predict.

Models are trained on each game's own box score but predict from season-to-date form. Holdout accuracy
therefore measures how well a box score explains a result, not how well the model forecasts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from coverline.functions.sql import literal
from coverline.models.passes import repartition_deterministically
from coverline.models.scaling import Scaler
from coverline.models.stages import Stage
from coverline.operators import form, metrics
from coverline.operators.calendar import filter_from_week, with_weeks
from coverline.operators.games import (
    filter_games_from,
    filter_played_before,
    filter_seasons_from,
    with_market,
    with_result,
)
from coverline.operators.sides import (
    side_columns,
    with_differentials,
    with_side_statistics,
)
from coverline.operators.splits import with_holdout
from coverline.schema import LEAGUE_SEASON, get_required_statistics
from coverline.workspace import materialize, stored

LABELS = ("margin", "result_line", "home_win")


def select_modelling_columns(
    games: DataFrame, statistics: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the identifiers, dates, teams, scores, home line and side statistics needed for modelling."""
    side_cols = side_columns(list(dict.fromkeys(["team", "score", *statistics])))
    game_stats = with_market(with_side_statistics(games, statistics))
    return game_stats.selectExpr(
        "game_id",
        *LEAGUE_SEASON,
        "game_date",
        "played",
        "home_line",
        *extra_cols,
        *side_cols,
    )


def build_training_examples(games: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build labelled examples from played games, with features from each game's own box score."""
    game_stats = with_side_statistics(
        games.filter("played"), get_required_statistics(features)
    )
    return _build_examples(game_stats, features)


class TrainingHistory:
    """Training examples before a cutoff, with a fitted scaler and a deterministic train/test split."""

    def __init__(
        self,
        examples: DataFrame,
        features: Sequence[str],
        cutoff: dt.date,
        holdout_fraction: float = 0.2,
    ):
        self.features = tuple(features)
        self.examples = examples
        self.unscaled = with_holdout(
            filter_played_before(examples, cutoff), ["game_id"], holdout_fraction
        )
        self.scaler = Scaler.fit(self.unscaled, features)
        self.games = self.scaler.rows
        self.scaled = self.scaler.transform(self.unscaled)

    @property
    def train(self) -> DataFrame:
        """The scaled training set."""
        return self.scaled.filter("NOT held_out")

    @property
    def test(self) -> DataFrame:
        """The scaled holdout set."""
        return self.scaled.filter("held_out")

    def sharded(self, examples: DataFrame, limit_shards: bool = False) -> DataFrame:
        """Repartition a subset of the examples deterministically, so that randomized learners are reproducible."""
        return repartition_deterministically(
            examples, "game_id", self.games, limit_shards
        )

    def holdout_accuracy(self, model: Stage, threshold: float = 0.5) -> float | None:
        """Compute accuracy on the holdout set, classifying predictions above the threshold as home wins."""
        predicted_label = f"int(prediction > {literal(threshold)})"
        return metrics.evaluate_aggregate(
            model.transform(self.test), metrics.accuracy("home_win", predicted_label)
        )

    def has_both_outcomes(self) -> bool:
        """Return whether both ``home_win`` classes are present, which is required to fit a classifier."""
        return bool(
            self.unscaled.selectExpr("min(home_win) < max(home_win)").first()[0]
        )


class BacktestDataset(TrainingHistory):
    """A :class:`TrainingHistory` plus the games to predict, both built from a single scan of the games.

    The scan's output is partitioned by season, so fitting skips later seasons and the matchups skip earlier ones.
    """

    def __init__(
        self,
        games: DataFrame,
        overrides: DataFrame,
        features: Sequence[str],
        cutoff: dt.date,
        holdout_fraction: float = 0.2,
        predict_from: dt.date | None = None,
    ):
        self._measured = stored(
            select_modelling_columns(games, get_required_statistics(features)),
            split_by=["season"],
        )
        self._overrides = overrides
        self._predict_from = predict_from or cutoff
        super().__init__(
            _build_examples(self._measured.filter("played"), features),
            features,
            cutoff,
            holdout_fraction,
        )

    def unscaled_matchups(
        self, first_week: int, last_week: int | None = None
    ) -> DataFrame:
        """Return the games to predict in a week range where both teams have form, with their form features."""
        games = (
            self._later_seasons
            if last_week is None
            else self._later_seasons.filter(f"week <= {last_week}")
        )
        matchups = filter_games_from(
            form.matchups(games, self.features), self._predict_from
        )
        return filter_from_week(matchups, first_week).filter(form.BOTH_HAVE_FORM)

    def matchups(self, first_week: int, last_week: int | None = None) -> DataFrame:
        """Return :meth:`unscaled_matchups` transformed by the scaler fitted on the training history."""
        return self.scaler.transform(self.unscaled_matchups(first_week, last_week))

    def latest_matchups(self) -> DataFrame:
        """Return the scaled matchups for the latest week of each league season to predict, with or without form."""
        latest = form.build_latest_matchups(self._later_seasons, self.features)
        return self.scaler.transform(filter_games_from(latest, self._predict_from))

    @cached_property
    def _later_seasons(self) -> DataFrame:
        return materialize(
            with_weeks(
                filter_seasons_from(self._measured, self._predict_from), self._overrides
            )
        )


def _build_examples(game_stats: DataFrame, features: Sequence[str]) -> DataFrame:
    labelled = with_result(with_differentials(game_stats, features))
    return labelled.selectExpr(
        "game_id", *LEAGUE_SEASON, "game_date", "played", *features, *LABELS
    )
