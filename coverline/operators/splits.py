"""Deterministic random splits. Assignment depends on the row key and seed, never on row order or file layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coverline.functions.numbers import uniform
from coverline.functions.sql import with_columns, literal, quote
from coverline.operators.relational import get_shuffle_partitions, with_prefix_sum

_BUCKETS_PER_TASK = 16


def with_holdout(
    df: DataFrame, key: Sequence[str], test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a ``held_out`` flag that is true with probability ``test_fraction``."""
    return with_columns(
        df,
        {"held_out": f"{uniform([*map(quote, key)], seed)} < {literal(test_fraction)}"},
    )


def with_shuffle_splits(
    df: DataFrame,
    key: Sequence[str],
    num_splits: int,
    test_fraction: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Replicate every row for each ``split_no``, with an independent ``held_out`` flag per split."""
    replicated_df = df.selectExpr(
        f"explode(sequence(1, {num_splits})) AS split_no", "*"
    )
    return with_holdout(replicated_df, ["split_no", *key], test_fraction, seed)


def with_folds(
    df: DataFrame, key: Sequence[str], num_folds: int = 5, seed: int = 7
) -> DataFrame:
    """Add ``fold``, drawn uniformly from 1 to ``num_folds``, without a shuffle."""
    return with_columns(
        df,
        {"fold": f"int(1 + floor({num_folds} * {uniform([*map(quote, key)], seed)}))"},
    )


def with_random_position(
    df: DataFrame,
    key: Sequence[str],
    seed: int,
    by: Sequence[str] = (),
    fraction: float = 1.0,
) -> DataFrame:
    """Add ``position``, a random 0-based rank within each group, computed over range buckets of a random value.

    A ``fraction`` below 1 keeps roughly that leading fraction of the order and drops the rest before the shuffle.
    """
    random_expr = uniform([*map(quote, (*by, *key))], seed)
    bucket_expr = f"floor(_draw * {literal(_BUCKETS_PER_TASK * get_shuffle_partitions(df) / fraction)})"
    sampled_df = with_columns(
        with_columns(df, {"_draw": random_expr}).filter(f"_draw < {literal(fraction)}"),
        {"_bucket": bucket_expr},
    )
    ranked_df = with_prefix_sum(sampled_df, by, "_bucket", ["_draw", *key], weight="1L")
    return ranked_df.selectExpr(*map(quote, df.columns), "preceding AS position")


def with_stratified_folds(
    df: DataFrame,
    key: Sequence[str],
    stratify_col: str,
    num_folds: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Add ``fold`` so that fold sizes differ by at most one row for each value of ``stratify_col``.

    Each stratum's rows are assigned round-robin by rank, computed over range buckets of a random value.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df)
    random_expr = uniform([*map(quote, key)], seed)
    # Wrap the stratum in a struct to make the join null-safe.
    temp_columns = {
        "_stratum": f"struct({quote(stratify_col)})",
        "_draw": random_expr,
        "_bucket": f"floor({num_buckets} * {random_expr})",
    }
    ranked_df = with_prefix_sum(
        with_columns(df, temp_columns),
        ["_stratum"],
        "_bucket",
        ["_draw", *key],
        weight="1",
    )
    return ranked_df.selectExpr(
        *map(quote, df.columns), f"int(1 + preceding % {num_folds}) AS fold"
    )
