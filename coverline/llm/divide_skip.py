"""T-occurrence search within one tile of a set-similarity join, using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from coverline.llm.words import sizes_to_offsets, concat_ranges

# Cost of a probe relative to a heap operation. It is low because all probes of a query run as one vectorized search.
_PROBE_COST = 0.001


class InvertedIndex:
    """Maps each token to a posting list of ascending record ids, with all lists stored in one sorted array."""

    def __init__(self, tokens: np.ndarray, record_ids: np.ndarray, n_records: int):
        self.stride = n_records
        self.postings = np.append(
            np.sort(tokens * n_records + record_ids), np.iinfo(np.int64).max
        )

    def spans(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each token's posting list."""
        starts = np.searchsorted(self.postings, tokens * self.stride)
        return (
            starts,
            np.searchsorted(self.postings, (tokens + 1) * self.stride) - starts,
        )

    def read(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated posting lists of ``tokens`` and their lengths."""
        starts, lengths = self.spans(tokens)
        return self.postings[concat_ranges(starts, lengths)] % self.stride, lengths

    def probe(self, tokens: np.ndarray, record_ids: np.ndarray) -> np.ndarray:
        """Count how many of the tokens' posting lists contain each record, using binary search."""
        keys = tokens[:, None] * self.stride + record_ids
        return (self.postings[np.searchsorted(self.postings, keys)] == keys).sum(axis=0)


def divide_skip(
    index: InvertedIndex, tokens: np.ndarray, threshold: int, eligible: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eligible records that appear in at least ``threshold`` of the tokens' posting lists, with counts.

    The lists are divided into long and short ones. A record can only reach the threshold if it appears in at least
    ``threshold - n_long`` short lists, so those are merged and only the resulting candidates are probed in the long ones.
    """
    lengths = index.spans(tokens)[1]
    longest_first = tokens[np.argsort(-lengths)]
    n_long = min(
        threshold - 1, int(threshold / (_PROBE_COST * math.log2(lengths.max() + 1) + 1))
    )
    record_ids, sizes = index.read(longest_first[n_long:])
    mask = eligible[record_ids]
    offsets = sizes_to_offsets(mask)[sizes_to_offsets(sizes)].tolist()
    postings = record_ids[mask].tolist()
    short_lists = [
        postings[start:end] for start, end in zip(offsets, offsets[1:]) if start < end
    ]
    candidates, counts = (
        np.array(list(merge_skip(short_lists, threshold - n_long)), np.int64)
        .reshape(-1, 2)
        .T
    )
    counts = counts + index.probe(longest_first[:n_long], candidates)
    return candidates[counts >= threshold], counts[counts >= threshold]


def merge_skip(
    posting_lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for values in at least ``threshold`` lists. Lists must be ascending and non-empty."""
    heap = [(values[0], list_idx, 0) for list_idx, values in enumerate(posting_lists)]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            yield value, len(popped)
            target = value + 1
        else:
            # Fewer than ``threshold`` lists have values below the new heap minimum, so they can all skip ahead to it.
            popped += [heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_idx, position in popped:
            values = posting_lists[list_idx]
            position = bisect_left(values, target, position)
            if position < len(values):
                heapq.heappush(heap, (values[position], list_idx, position))


def search_tile(tile: pa.Table, jaccard_percent: int) -> pa.Table:
    """Find similar pairs between two blocks of a cell, or within one block, and return one row per matched node.

    Each row holds the smallest node in its connected component within the tile and the total weight of the node's
    neighbours. A pair that appears in multiple cells is counted only in the cell of its rarest shared shingle. Nodes
    with the same ``camp`` value are not compared.
    """
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    nodes, sizes, weights = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "weight")
    )
    blocks = tile["block"].to_numpy()
    exclusion_groups = tile["camp"].to_numpy()
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    tokens = (
        tile["shingles"]
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    n_shared, n_rare = (
        tile[name].value_lengths().to_numpy() for name in ("shingles", "cells")
    )
    token_offsets = sizes_to_offsets(n_shared)
    rare_offsets = sizes_to_offsets(n_rare)
    in_cell = tile["cells"].flatten().to_numpy() == cell

    record_ids = np.arange(len(nodes))
    is_indexed = blocks == low
    token_records = np.repeat(record_ids, n_shared)
    index = InvertedIndex(
        tokens[is_indexed[token_records]],
        token_records[is_indexed[token_records]],
        len(nodes),
    )
    roots = record_ids.copy()
    n_links = np.zeros(len(nodes), np.int64)
    for query in np.flatnonzero(blocks == high):
        min_overlaps = -(
            -jaccard_percent * (sizes[query] + sizes) // (100 + jaccard_percent)
        )
        eligible = (is_indexed if low < high else record_ids < query) & (
            exclusion_groups != exclusion_groups[query]
        )
        eligible &= np.minimum(n_shared, n_shared[query]) >= min_overlaps
        query_tokens = tokens[token_offsets[query] : token_offsets[query + 1]]
        if eligible.any():
            query_in_cell = np.append(
                in_cell[rare_offsets[query] : rare_offsets[query + 1]], False
            )
            eligible &= query_in_cell[
                _find_first_list_indices(index, query_tokens[: n_rare[query]])
            ]
        if eligible.any():
            candidates, overlaps = divide_skip(
                index, query_tokens, int(min_overlaps[eligible].min()), eligible
            )
            neighbours = candidates[overlaps >= min_overlaps[candidates]]
            n_links[neighbours] += weights[query]
            n_links[query] += weights[neighbours].sum()
            merged_roots = np.append(roots[neighbours], roots[query])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _find_first_list_indices(index: InvertedIndex, tokens: np.ndarray) -> np.ndarray:
    """Return the index in ``tokens`` of the first token each record contains, or ``len(tokens)`` if it has none."""
    record_ids, lengths = index.read(tokens)
    first_indices = np.full(index.stride, len(tokens))
    np.minimum.at(first_indices, record_ids, np.repeat(np.arange(len(tokens)), lengths))
    return first_indices
