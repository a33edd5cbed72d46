"""Best-fit decreasing on a length histogram (Ding et al., 2024, "Fewer Truncations Improve Language Modeling").

Chunks are packed longest first, each into the window with the smallest remaining capacity that fits it. Chunks of equal
length are interchangeable, as are windows of equal capacity, so both are processed as ranges. This is equivalent to
placing chunks individually, but the plan size is bounded by the window size alone: each length splits at most two window
ranges, and all but one of its steps at least halve a range's capacity. Any corpus therefore needs fewer than
``3 * window * log2(2 * window)`` steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PlacementStep(NamedTuple):
    """Placement of a rank range of equal-``length`` chunks, ``each`` per window, starting at ``first_window``."""

    length: int
    first_rank: int
    n_pieces: int
    first_window: int
    each: int
    filled: int


def best_fit_decreasing(
    histogram: Mapping[int, int], window: int
) -> Iterator[PlacementStep]:
    """Yield the steps that pack ``histogram[length]`` chunks of each length. Window ids are consecutive from 0."""
    open_windows = OpenWindows(window)
    open_windows.put(window, range(sum(histogram.values())))
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            capacity, window_ids = open_windows.take_tightest(length)
            per_window = min(capacity // length, count - n_placed)
            n_windows = min(len(window_ids), (count - n_placed) // per_window)
            yield PlacementStep(
                length,
                n_placed,
                n_windows * per_window,
                window_ids.start,
                per_window,
                window - capacity,
            )
            open_windows.put(capacity - per_window * length, window_ids[:n_windows])
            open_windows.put(capacity, window_ids[n_windows:])
            n_placed += n_windows * per_window


class OpenWindows:
    """Window id ranges keyed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def put(self, capacity: int, window_ids: range) -> None:
        """Add a range of windows with the given remaining capacity."""
        if window_ids and capacity:
            self._runs[capacity].append(window_ids)
            self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop ``(capacity, window_ids)`` for a range with the smallest remaining capacity of at least ``length``."""
        if not 0 < length <= self._most_room[1]:
            raise ValueError(f"no window takes a piece of length {length}")
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._leaves
        window_ids = self._runs[capacity].pop()
        self._update(capacity)
        return capacity, window_ids

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most_room[node] = capacity if self._runs[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])
