"""Learning curves: training and test scores at increasing training set sizes, over random splits or folds."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from coverline.functions.numbers import uniform
from coverline.functions.sql import aggregate, with_columns, literal, quote
from coverline.models import bayes, classifiers, linear
from coverline.models.moments import Moments, compute_subset_moments
from coverline.models.passes import select_as_doubles, aggregate_blocks
from coverline.models.stages import Stage
from coverline.session import run_concurrently
from coverline.sources.tables import create_small_table
from coverline.workspace import cached

TRAIN_FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)


@dataclass(frozen=True)
class LearningCurveSplits:
    """Train/test splits, each with a test set and nested training subsets.

    Test sets are sampled independently or, if ``folded``, form disjoint folds that cover all rows.
    """

    splits: int
    shares: tuple[float, ...] = TRAIN_FRACTIONS
    test_share: float = 0.2
    key: str = "game_id"
    seed: int = 0
    folded: bool = False

    @classmethod
    def over_folds(cls, num_folds: int, **options) -> LearningCurveSplits:
        """Create k-fold splits, using each fold as the test set once."""
        return cls(num_folds, test_share=1 / num_folds, folded=True, **options)

    def place(self, split: int) -> str:
        """Return the SQL expression for a row's uniform draw (0 to 1) in a split. The highest draws form the test set."""
        if self.folded:
            return f"({uniform([quote(self.key)], self.seed)} + {literal(split / self.splits)}) % 1"
        return uniform([literal(split), quote(self.key)], self.seed)

    def limits(self) -> np.ndarray:
        """Return the threshold for each training subset. A row is included if its draw is below the threshold."""
        return np.array(self.shares) * (1 - self.test_share)

    def with_draw(self, df: DataFrame) -> DataFrame:
        """Add the ``_draw`` column, from which :meth:`subsets` derives a row's assignment in every split."""
        return with_columns(df, {"_draw": uniform([quote(self.key)], self.seed)})

    def subsets(self, draws: np.ndarray) -> np.ndarray:
        """Return a boolean mask of shape (rows, splits, subsets): the training subsets in order, then the test set."""
        fold_offsets = np.arange(self.splits) / self.splits
        split_draws = (
            (draws[:, None] + fold_offsets) % 1
            if self.folded
            else _splitmix64_uniforms(draws, self.splits)
        )[:, :, None]
        return np.concatenate(
            [split_draws < self.limits(), split_draws >= 1 - self.test_share], axis=2
        )


def lasso_curve(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    alpha: float,
    cv: LearningCurveSplits,
) -> DataFrame:
    """Compute the R-squared learning curve for lasso. All fits and scores use moments from a single pass."""
    draws_df = cv.with_draw(examples)
    moments = compute_subset_moments(
        draws_df,
        [*features, label],
        "_draw",
        lambda draws: _flatten_subsets(cv.subsets(draws)),
    )
    if moments is None:
        return _summarize_curve(examples.sparkSession, cv, 0.0, np.nan, np.nan)
    by_split = [stat.reshape(cv.splits, -1, *stat.shape[1:]) for stat in moments]
    train = Moments(*(stat[:, :-1] for stat in by_split))
    test = Moments(*(stat[:, -1:] for stat in by_split))
    coefficients = linear.fit_lasso(train, alpha)
    train_scores, test_scores = (
        linear.r_squared_from_moments(subset, coefficients) for subset in (train, test)
    )
    return _summarize_curve(
        examples.sparkSession, cv, train.rows, train_scores, test_scores
    )


def svm_curve(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    cost: float,
    cv: LearningCurveSplits,
) -> DataFrame:
    """Compute the accuracy learning curve for a linear SVM. All models are trained together and share each pass."""
    num_models = cv.splits * len(cv.shares)
    num_coefficients = len(features) + 1

    def get_train_mask(block: np.ndarray) -> np.ndarray:
        return _flatten_subsets(cv.subsets(block[:, -1])[:, :, :-1])

    with cached(
        select_as_doubles(cv.with_draw(examples), [*features, label, "_draw"])
    ) as cached_df:
        costs = np.full(num_models, cost)
        active_mask = np.ones((num_models, num_coefficients), dtype=bool)
        coefficients, _ = classifiers.minimize(
            cached_df,
            classifiers.squared_hinge_loss,
            costs,
            active_mask,
            members=get_train_mask,
        )
        return _accuracy_curve(
            cached_df,
            cv,
            lambda block: classifiers.signed_inputs(block, num_coefficients)
            @ coefficients.T
            > 0,
        )


def naive_bayes_curve(
    examples: DataFrame, features: Sequence[str], label: str, cv: LearningCurveSplits
) -> DataFrame:
    """Compute the accuracy learning curve for Gaussian naive Bayes on scaled features.

    One pass fits all models and a second pass scores them.
    """

    def expand_quadratic(block: np.ndarray) -> np.ndarray:
        return np.hstack([np.ones((len(block), 1)), block[:, :-2], block[:, :-2] ** 2])

    def compute_class_sums(block: np.ndarray) -> tuple:
        train_mask = _flatten_subsets(cv.subsets(block[:, -1])[:, :, :-1])
        return (
            np.stack(
                [
                    (train_mask.T & (block[:, -2] == value)) @ expand_quadratic(block)
                    for value in (0, 1)
                ],
                axis=1,
            ),
        )

    def is_correct(block: np.ndarray) -> np.ndarray:
        log_odds = expand_quadratic(block) @ (coefficients[:, 1] - coefficients[:, 0]).T
        return np.where(np.isnan(log_odds), np.nan, (log_odds > 0) == block[:, -2:-1])

    with cached(
        select_as_doubles(cv.with_draw(examples), [*features, label, "_draw"])
    ) as cached_df:
        (sums,) = aggregate_blocks(cached_df, compute_class_sums) or (
            np.zeros((1, 2, 1 + 2 * len(features))),
        )
        counts = np.maximum(sums[..., :1], 1)
        means, mean_squares = np.split(sums[..., 1:] / counts, 2, axis=-1)
        variances = bayes.smoothed_variances(
            sums[..., 0], means, np.maximum(mean_squares - means**2, 0)
        )
        intercepts = (
            np.log(counts)
            - (means**2 / variances + np.log(variances)).sum(axis=-1, keepdims=True) / 2
        )
        coefficients = np.concatenate(
            [intercepts, means / variances, -0.5 / variances], axis=-1
        )
        return _accuracy_curve(cached_df, cv, is_correct)


def learning_curve(
    examples: DataFrame,
    fit_fn: Callable[[DataFrame], Stage | None],
    score_expr: str,
    cv: LearningCurveSplits,
) -> DataFrame:
    """Compute the learning curve for any learner. Requires one distributed fit per split and training fraction.

    ``fit_fn`` may be a Spark ML estimator's ``fit``. ``score_expr`` is an aggregate expression over the model's output.
    """

    def evaluate(trial: tuple[int, float]) -> tuple:
        split, train_threshold = trial
        draws_df = with_columns(cached_df, {"_draw": cv.place(split)})
        test_threshold = literal(1 - cv.test_share)
        subset_expr = f"CASE WHEN _draw < {literal(train_threshold)} THEN 'train' WHEN _draw >= {test_threshold} THEN 'test' END"
        split_df = with_columns(draws_df, {"_side": subset_expr}).filter(
            "_side IS NOT NULL"
        )
        train_df = split_df.filter("_side = 'train'")
        model = None if train_df.isEmpty() else fit_fn(train_df)
        if model is None:
            return 0, None, None
        scores_df = aggregate(
            model.transform(split_df),
            ["_side"],
            {"rows": "count(*)", "score": score_expr},
        )
        by_subset = {
            subset: (count, score) for subset, count, score in scores_df.collect()
        }
        return *by_subset.get("train", (0, None)), by_subset.get("test", (0, None))[1]

    with cached(examples) as cached_df:
        results = run_concurrently(
            cached_df.sparkSession,
            evaluate,
            itertools.product(range(cv.splits), cv.limits()),
        )
    return _summarize_curve(
        examples.sparkSession,
        cv,
        *np.array(results, dtype=float).T.reshape(3, cv.splits, -1),
    )


def _accuracy_curve(
    df: DataFrame,
    cv: LearningCurveSplits,
    is_correct: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Score all models in one pass. ``is_correct`` maps a block to a (rows, models) mask of correct predictions."""

    def count_correct(block: np.ndarray) -> tuple:
        masks = cv.subsets(block[:, -1])
        train_mask = masks[:, :, :-1]
        test_mask = masks[:, :, -1:]
        correct = is_correct(block).reshape(train_mask.shape)
        return tuple(
            mask.sum(axis=0)
            for mask in (
                train_mask,
                train_mask * correct,
                test_mask,
                test_mask * correct,
            )
        )

    train_sizes, train_correct, test_sizes, test_correct = aggregate_blocks(
        df, count_correct
    ) or np.zeros(4)
    with np.errstate(invalid="ignore"):
        return _summarize_curve(
            df.sparkSession,
            cv,
            train_sizes,
            train_correct / train_sizes,
            test_correct / test_sizes,
        )


def _summarize_curve(
    spark: SparkSession,
    cv: LearningCurveSplits,
    train_sizes: np.ndarray,
    train_scores: np.ndarray,
    test_scores: np.ndarray,
) -> DataFrame:
    """Aggregate scores of shape (splits, fractions) into a mean and population standard deviation per fraction."""
    rows = np.stack(
        np.broadcast_arrays(cv.shares, train_sizes, train_scores, test_scores), axis=-1
    ).reshape(-1, 4)
    scores_df = create_small_table(
        spark,
        rows.tolist(),
        "train_share double, rows double, train double, test double",
    )
    agg_exprs = {"splits": str(cv.splits), "train_games": "avg(rows)"}
    for subset in ("train", "test"):
        agg_exprs |= {
            f"{subset}_mean": f"avg({subset})",
            f"{subset}_sd": f"stddev_pop({subset})",
        }
    return aggregate(scores_df, ["train_share"], agg_exprs)


def _splitmix64_uniforms(draws: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` independent uniform values per draw, using the draw as a SplitMix64 seed."""
    seeds = (draws * 2.0**53).astype(np.uint64)
    state = seeds[:, None] + np.arange(1, count + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((state ^ (state >> np.uint64(31))) >> np.uint64(11)) / 2.0**53


def _flatten_subsets(masks: np.ndarray) -> np.ndarray:
    return masks.reshape(len(masks), -1)
