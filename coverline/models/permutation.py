"""Permutation importance (Breiman, 2001) and recursive feature elimination for models without weights.

A feature's importance is the drop in a fitted model's score when the feature's values are permuted across rows.
Rows are ordered randomly and their values are permuted by circular shifts. This takes a single equi-join on
unique positions, which is reused for every feature and model.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from coverline.functions.sql import aggregate, array, with_columns, literal, quote
from coverline.models.stages import Stage
from coverline.operators.splits import with_random_position
from coverline.workspace import stored


class PermutedExamples:
    """Examples, each paired with the features of ``repeats`` other random examples, up to all of the others.

    The row order is determined by the seed and the ``key``, which defaults to all columns.
    """

    def __init__(
        self,
        examples: DataFrame,
        features: Sequence[str],
        key: Sequence[str] = (),
        repeats: int = 5,
        seed: int = 42,
    ):
        indexed = stored(with_random_position(examples, key or examples.columns, seed))
        self.rows = indexed.count()
        candidate_shifts = range(1, max(self.rows, 2))
        shifts = random.Random(seed).sample(
            candidate_shifts, min(repeats, len(candidate_shifts))
        )
        target_positions = array(
            f"(position + {shift}) % {max(self.rows, 1)}" for shift in shifts
        )
        feature_struct = f"struct({', '.join(map(quote, features))})"
        shifted = indexed.selectExpr(
            f"explode({target_positions}) AS position", f"{feature_struct} AS _donor"
        )
        self._pairs = stored(indexed.join(shifted, "position").drop("position"))

    def importances(
        self, model: Stage, features: Sequence[str], metric: str
    ) -> tuple[float | None, dict[str, float]]:
        """Return the model's baseline score and the permutation importance of each feature.

        ``metric`` is an aggregate expression where higher is better. All features are evaluated in one scan,
        without refitting the model.
        """
        variants = self._pairs.selectExpr(
            "*", f"explode({array(map(literal, [None, *features]))}) AS _shuffled"
        )
        permuted = {
            name: f"IF(_shuffled = {literal(name)}, _donor.{quote(name)}, {quote(name)})"
            for name in features
        }
        predictions = model.transform(with_columns(variants, permuted).drop("_donor"))
        scores = dict(
            aggregate(predictions, ["_shuffled"], {"score": metric}).collect()
        )
        baseline = scores.get(None)
        if baseline is None:
            return None, dict.fromkeys(features, 0.0)
        # Scale by (n - 1) / n: a uniform permutation leaves a value in place with probability 1 / n; shifts never do.
        return baseline, {
            name: (baseline - scores[name]) * (self.rows - 1) / self.rows
            for name in features
        }


class EliminationRound(NamedTuple):
    """A model fitted on the remaining features, with its score, feature importances and the feature dropped next."""

    model: Stage
    score: float | None
    importances: dict[str, float]
    dropped: str | None


def eliminate(
    fit: Callable[[Sequence[str]], Stage],
    examples: PermutedExamples,
    features: Sequence[str],
    keep: int,
    metric: str,
) -> list[EliminationRound]:
    """Fit, drop the least important feature and refit until ``keep`` remain. On a tie, drop the first feature."""
    if not 0 < keep <= len(features):
        raise ValueError(f"between 1 and {len(features)} features can be kept")
    remaining, rounds = list(features), []
    for count in range(len(features), keep - 1, -1):
        model = fit(remaining)
        baseline, importances = examples.importances(model, remaining, metric)
        rounds.append(
            EliminationRound(
                model,
                baseline,
                importances,
                min(remaining, key=importances.get) if count > keep else None,
            )
        )
        remaining = [name for name in remaining if name != rounds[-1].dropped]
    return rounds
