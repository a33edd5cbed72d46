"""An inverted index of precomputed scores, searched with block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

from coverline.llm.words import sizes_to_offsets, concat_ranges

BLOCK_POSTINGS = 32


@dataclass(frozen=True)
class ImpactIndex:
    """Per-term posting lists sorted by item, with impact scores and the maximum impact of each block."""

    terms: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    term_maxima: np.ndarray
    block_bounds: np.ndarray
    block_last_items: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = BLOCK_POSTINGS,
    ) -> ImpactIndex:
        """Build an index from postings in any order. At least one posting is required."""
        order = np.lexsort((items, terms))
        items, impacts = items[order], impacts[order]
        vocab, lengths = np.unique(terms, return_counts=True)
        offsets = sizes_to_offsets(lengths)
        n_blocks = -(-lengths // block_size)
        starts = np.repeat(offsets[:-1], n_blocks) + block_size * concat_ranges(
            np.zeros_like(n_blocks), n_blocks
        )
        last_items = items[np.append(starts[1:], len(items)) - 1]
        term_maxima = np.maximum.reduceat(impacts, offsets[:-1])
        block_maxima = np.maximum.reduceat(impacts, starts)
        return cls(
            vocab,
            offsets,
            items,
            impacts,
            term_maxima,
            sizes_to_offsets(n_blocks),
            last_items,
            block_maxima,
        )

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``terms`` of the terms found in the index, and their posting list ids."""
        list_ids = np.searchsorted(self.terms[:-1], terms)
        matched_idx = np.flatnonzero(self.terms[list_ids] == terms)
        return matched_idx, list_ids[matched_idx]

    def search(
        self, list_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield (item, score) for each item whose total impact on the given lists is at least ``threshold`` (> 0)."""
        cursors = [_PostingCursor(self, list_id) for list_id in list_ids]
        while True:
            cursors = sorted(
                (cursor for cursor in cursors if cursor.item < math.inf),
                key=attrgetter("item"),
            )
            pivot = _find_pivot(cursors, threshold)
            if pivot is None:
                return
            leading = [cursor for cursor in cursors if cursor.item <= pivot]
            maxima, last_items = zip(*(cursor.block_at(pivot) for cursor in leading))
            if sum(maxima) < threshold:
                # No item can meet the threshold until one of these blocks ends or the next cursor's item is reached.
                next_item = (
                    cursors[len(leading)].item
                    if len(leading) < len(cursors)
                    else math.inf
                )
                target = min(min(last_items) + 1, next_item)
            elif leading[0].item < pivot:
                target = pivot
            else:
                score = sum(cursor.impacts[cursor.at] for cursor in leading)
                if score >= threshold:
                    yield pivot, score
                target = pivot + 1
            for cursor in leading:
                cursor.advance(target)


class _PostingCursor:
    """A cursor over one posting list. ``item`` is infinity once the list is exhausted."""

    __slots__ = (
        "at",
        "block",
        "blocks_end",
        "end",
        "impacts",
        "item",
        "items",
        "last_items",
        "maxima",
        "maximum",
    )

    def __init__(self, index: ImpactIndex, list_id: int):
        self.items = index.items.data
        self.impacts = index.impacts.data
        self.last_items = index.block_last_items.data
        self.maxima = index.block_maxima.data
        self.at, self.end = index.bounds[list_id : list_id + 2].tolist()
        self.block, self.blocks_end = index.block_bounds[list_id : list_id + 2].tolist()
        self.item = self.items[self.at]
        self.maximum = float(index.term_maxima[list_id])

    def advance(self, target: float) -> None:
        self.at = bisect_left(self.items, target, self.at, self.end)
        self.item = self.items[self.at] if self.at < self.end else math.inf

    def block_at(self, item: int) -> tuple[float, float]:
        """Seek to the block that would hold ``item`` without reading postings. Return its max impact and last item."""
        self.block = bisect_left(self.last_items, item, self.block, self.blocks_end)
        if self.block == self.blocks_end:
            return 0.0, math.inf
        return self.maxima[self.block], self.last_items[self.block]


def _find_pivot(cursors: list[_PostingCursor], threshold: float) -> int | None:
    """Return the item of the first cursor at which the cumulative score upper bound reaches the threshold, or None."""
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.maximum
        if upper_bound >= threshold:
            return cursor.item
    return None
