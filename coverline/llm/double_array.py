"""A double-array trie (Aoe, 1989) with vectorized construction and traversal.

State ``s`` transitions on label ``c`` to slot ``base[s] + c`` if ``check`` at that slot equals ``s``. Symbols are
positive integers, consumed as a fixed number of hexadecimal digits. This limits each state to 16 outgoing edges and the
arrays to eight slots per edge, regardless of alphabet size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from coverline.llm.words import sizes_to_offsets

DEAD, ROOT = 0, 1

_BITS = 4
_RADIX = 1 << _BITS


class DoubleArrayTrie(NamedTuple):
    """A trie stored as ``base`` and ``check`` arrays, with ``digits`` hexadecimal digits per symbol."""

    base: np.ndarray
    check: np.ndarray
    digits: int

    @classmethod
    def of(cls, paths: np.ndarray) -> DoubleArrayTrie:
        """Build a trie from a matrix with one symbol sequence per row, right-padded with zeros."""
        n_digits = -(-int(paths.max(initial=1)).bit_length() // _BITS)
        parents, labels = _build_edges(paths, n_digits)
        first_edges = np.flatnonzero(np.diff(parents, prepend=DEAD))
        fanouts = np.diff(first_edges, append=len(parents))
        slots = np.concatenate(
            [
                [DEAD, ROOT],
                _assign_slots(
                    labels - np.repeat(labels[first_edges], fanouts), fanouts
                ),
            ]
        )
        base = np.zeros(slots.max() + _RADIX, np.int32)
        check = np.full(slots.max() + _RADIX, -1, np.int32)
        base[slots[parents]] = slots[ROOT + 1 :] - labels
        check[slots[ROOT + 1 :]] = slots[parents]
        return cls(base, check, n_digits)

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol, or ``DEAD`` if there is no transition or the symbol is 0."""
        for labels in _split_digits(symbols, self.digits):
            slots = self.base.take(states) + labels
            states = np.where(self.check.take(slots) == states, slots, DEAD)
        return states

    def paths_to(self, states: np.ndarray, max_length: int) -> np.ndarray:
        """Return the symbol sequence leading to each non-``DEAD`` state as a matrix row, left-padded with zeros."""
        paths = np.zeros((len(states), max_length), np.int64)
        rows = np.arange(len(states))
        for column in paths.T[::-1]:
            rows = rows[states != ROOT]
            states = states[states != ROOT]
            for digit_idx in range(self.digits):
                parents = self.check[states]
                column[rows] += (states - self.base[parents]) << _BITS * digit_idx
                states = parents
        return paths


def _split_digits(symbols: np.ndarray, n_digits: int) -> Iterator[np.ndarray]:
    return (
        symbols >> _BITS * digit_idx & _RADIX - 1
        for digit_idx in reversed(range(n_digits))
    )


def _build_edges(paths: np.ndarray, n_digits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent and label of every non-root node, in breadth-first order so that siblings are adjacent."""
    rows = np.arange(len(paths))
    nodes = np.full(len(paths), ROOT)
    levels, n_nodes = [], ROOT + 1
    for column in paths.T:
        has_symbol = column[rows] > 0
        rows, nodes = rows[has_symbol], nodes[has_symbol]
        for labels in _split_digits(column[rows], n_digits):
            edges, edge_indices = np.unique(
                nodes * _RADIX + labels, return_inverse=True
            )
            nodes = n_nodes + edge_indices
            n_nodes = n_nodes + len(edges)
            levels.append(edges)
    return np.divmod(np.concatenate(levels), _RADIX)


def _assign_slots(sibling_offsets: np.ndarray, fanouts: np.ndarray) -> np.ndarray:
    """Assign each edge a unique slot at the given offset from its first sibling's slot.

    The sibling groups of branching nodes are laid out consecutively, and edges of single-child nodes fill the gaps.
    """
    is_branching = fanouts > 1
    group_offsets = _RADIX + sizes_to_offsets(
        sibling_offsets[sizes_to_offsets(fanouts)[1:] - 1][is_branching] + 1
    )
    has_siblings = np.repeat(is_branching, fanouts)
    slots = sibling_offsets.copy()
    slots[has_siblings] += np.repeat(group_offsets[:-1], fanouts[is_branching])
    is_free = np.arange(max(group_offsets[-1], _RADIX + len(slots))) >= _RADIX
    is_free[slots[has_siblings]] = False
    slots[~has_siblings] = np.flatnonzero(is_free)[: np.count_nonzero(~has_siblings)]
    return slots
