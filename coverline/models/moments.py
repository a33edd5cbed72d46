"""Sufficient statistics for least-squares models: counts, means and centred cross-products."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from coverline.models.passes import select_as_doubles, aggregate_blocks


class Moments(NamedTuple):
    """Row count, column means and scatter matrix for one dataset, or for several stacked along leading axes."""

    rows: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, num_cols: int) -> Moments:
        """Return the moments of an empty dataset."""
        return cls(np.zeros(()), np.zeros(num_cols), np.zeros((num_cols, num_cols)))

    @classmethod
    def pooled(cls, partials: Iterable[Moments]) -> Moments:
        """Merge the moments of disjoint sets of rows."""
        return cls(*functools.reduce(_merge_moments, partials))

    def mapped(self, matrix: np.ndarray, offset: np.ndarray | float = 0.0) -> Moments:
        """Return the moments after the affine transformation ``row @ matrix + offset``."""
        return Moments(
            self.rows, self.mean @ matrix + offset, matrix.T @ self.scatter @ matrix
        )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns`` in one pass. The columns must not contain nulls."""
    stats = aggregate_blocks(
        select_as_doubles(df, columns), _compute_block_moments, _merge_moments
    )
    return Moments(*stats) if stats else Moments.empty(len(columns))


def compute_pairwise_moments(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> Moments:
    """Compute stacked moments for each column pair in one pass, using the rows where both values are non-null."""
    columns = sorted({name for pair in pairs for name in pair})
    pair_indices = [[columns.index(name) for name in pair] for pair in pairs]

    def summarize_block(block: np.ndarray) -> tuple:
        not_null = ~np.isnan(block.T)
        complete_cases = (
            block.T[[i, j]].compress(not_null[i] & not_null[j], axis=1).T
            for i, j in pair_indices
        )
        return tuple(
            map(
                np.stack,
                zip(
                    *(
                        _compute_block_moments(rows) if len(rows) else Moments.empty(2)
                        for rows in complete_cases
                    )
                ),
            )
        )

    stats = aggregate_blocks(
        select_as_doubles(df, columns), summarize_block, _merge_moments
    )
    return Moments(*(stats or summarize_block(np.empty((0, len(columns))))))


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> dict[int, Moments]:
    """Compute moments grouped by a low-cardinality integer or boolean column, such as a fold or season."""

    def summarize_block(block: np.ndarray) -> dict:
        return {
            int(key): _compute_block_moments(block[block[:, 0] == key, 1:])
            for key in np.unique(block[:, 0])
        }

    def merge_by_key(left: dict, right: dict) -> dict:
        return (
            left
            | right
            | {
                key: _merge_moments(left[key], right[key])
                for key in left.keys() & right.keys()
            }
        )

    stats = (
        aggregate_blocks(
            select_as_doubles(df, [group_col, *columns]), summarize_block, merge_by_key
        )
        or {}
    )
    return {key: Moments(*stats[key]) for key in sorted(stats)}


def compute_moments_by_fold(
    df: DataFrame, columns: Sequence[str], num_folds: int
) -> list[Moments]:
    """Compute moments for each ``fold`` from 1 to ``num_folds``, including empty folds."""
    moments_by_fold = compute_moments_by_group(df, columns, "fold")
    return [
        moments_by_fold.get(fold, Moments.empty(len(columns)))
        for fold in range(1, num_folds + 1)
    ]


def compute_subset_moments(
    df: DataFrame,
    columns: Sequence[str],
    draw_col: str,
    mask_fn: Callable[[np.ndarray], np.ndarray],
) -> Moments | None:
    """Compute stacked moments for overlapping subsets in one pass. Return ``None`` if ``df`` is empty.

    ``mask_fn`` maps a block's ``draw_col`` values to a boolean membership mask of shape (rows, subsets).
    """

    def summarize_block(block: np.ndarray) -> tuple:
        membership = mask_fn(block[:, 0]).T.astype(float)
        block_mean = block[:, 1:].mean(axis=0)
        centred = block[:, 1:] - block_mean
        counts = membership.sum(axis=1)
        mean_offsets = membership @ centred / np.maximum(counts, 1)[:, None]
        cross_products = np.tensordot(membership, _outer_product(centred), axes=1)
        return (
            counts,
            block_mean + mean_offsets,
            cross_products - counts[:, None, None] * _outer_product(mean_offsets),
        )

    stats = aggregate_blocks(
        select_as_doubles(df, [draw_col, *columns]), summarize_block, _merge_moments
    )
    return Moments(*stats) if stats else None


def _compute_block_moments(block: np.ndarray) -> tuple:
    # Subtract the first row so that the scatter of a constant column is exactly 0.
    offsets = block - block[0]
    mean_offset = offsets.mean(axis=0)
    centred = offsets - mean_offset
    return np.asarray(float(len(block))), block[0] + mean_offset, centred.T @ centred


def _merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge moments with the Chan, Golub and LeVeque pairwise update, which is numerically stable for large means."""
    (left_count, left_mean, left_scatter), (right_count, right_mean, right_scatter) = (
        left,
        right,
    )
    count = np.asarray(left_count + right_count)
    right_weight = np.asarray(right_count / np.maximum(count, 1))
    delta = right_mean - left_mean
    between_scatter = np.asarray(left_count * right_weight)[
        ..., None, None
    ] * _outer_product(delta)
    return (
        count,
        left_mean + right_weight[..., None] * delta,
        left_scatter + right_scatter + between_scatter,
    )


def _outer_product(vectors: np.ndarray) -> np.ndarray:
    return vectors[..., :, None] * vectors[..., None, :]
