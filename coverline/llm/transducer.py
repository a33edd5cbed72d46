"""Compute text statistics with a table-driven finite-state transducer over UTF-8 bytes.

The state tracks whether the last character is part of a word, or how many continuation bytes are still expected. Two
tables map each (state, byte) pair to the next state and the emitted events: word start, word end, completed code point,
uppercase letter and symbol. Word spans are deduplicated in a hash table that compares their bytes, so hash collisions
cannot merge different words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverline.llm.words import sizes_to_offsets, to_byte_buffer, combine, concat_ranges

SPACES = b" \t\n\x0b\x0c\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

MEASURES = ("n_words", "n_distinct_words", "n_code_points", "n_capitals", "n_symbols")

_GAP, _WORD, _LACKS_ONE, _LACKS_TWO, _LACKS_THREE = range(5)
_WORD_START, _WORD_END, _CODE_POINT, _CAPITAL, _SYMBOL = (1 << bit for bit in range(5))

# This byte never occurs in valid UTF-8, so it is a safe end-of-text sentinel.
_END_OF_TEXT = 0xFF
_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)


def _transition(state: int, byte: int) -> tuple[int, int]:
    """Return the next state and the bitmask of emitted events."""
    if byte == _END_OF_TEXT or byte in SPACES:
        return _GAP, _WORD_END * (state != _GAP) | _CODE_POINT * (byte != _END_OF_TEXT)
    events = _WORD_START * (state == _GAP)
    if byte >= 0xC0:
        return _LACKS_ONE + (byte >= 0xE0) + (byte >= 0xF0), events
    if byte >= 0x80 and state > _LACKS_ONE:
        return state - 1, events
    return _WORD, events | _CODE_POINT | _CAPITAL * (byte in CAPITALS) | _SYMBOL * (
        byte in SYMBOLS
    )


_NEXT, _EVENTS = np.array(
    [
        [_transition(state, byte) for byte in range(256)]
        for state in range(_LACKS_THREE + 1)
    ],
    np.uint8,
).transpose(2, 0, 1)


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute ``MEASURES`` for each text. Texts must be non-null and valid UTF-8."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()), bytes([_END_OF_TEXT]), b""
    )
    content, offsets = to_byte_buffer(terminated)
    events = _run_transducer(content)

    def count(event: int) -> np.ndarray:
        return np.add.reduceat(events & event, offsets[:-1], dtype=np.int64) // event

    starts, ends = (
        np.flatnonzero(events & event != 0) for event in (_WORD_START, _WORD_END)
    )
    n_words = np.diff(np.searchsorted(starts, offsets))
    spans = ByteSpans(content, starts, ends - starts)
    counts = [
        n_words,
        count_distinct(spans, spans.hashes(), n_words),
        *map(count, (_CODE_POINT, _CAPITAL, _SYMBOL)),
    ]
    return pa.StructArray.from_arrays(counts, MEASURES)


def _run_transducer(content: np.ndarray) -> np.ndarray:
    """Return the event bitmask for each byte.

    A character's leading byte determines the next state regardless of the current one. All leading bytes are therefore
    processed in one vectorized pass, with further passes for the continuation bytes.
    """
    states = np.append(np.uint8(_GAP), _NEXT[_GAP].take(content))
    pending = np.flatnonzero(states > _WORD)
    while len(pending):
        states[pending + 1] = _NEXT[states[pending], content[pending]]
        pending = pending[states[pending + 1] > _WORD] + 1
    return _EVENTS.take(states[:-1].astype(np.uint16) << 8 | content)


class ByteSpans:
    """Non-empty byte ranges, stored as 8-byte chunks so they can be hashed and compared as 64-bit integers."""

    def __init__(self, content: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        padded = np.append(content, np.zeros(_CHUNK_BYTES, np.uint8))
        sliding_view = np.ndarray(len(content), "<u8", padded, strides=1)
        self.lengths = lengths
        self.n_chunks = -(-lengths // _CHUNK_BYTES)
        self.first_chunks = sizes_to_offsets(self.n_chunks)[:-1]
        chunk_offsets = _CHUNK_BYTES * concat_ranges(
            np.zeros_like(starts), self.n_chunks
        )
        self.remaining = np.repeat(lengths, self.n_chunks) - chunk_offsets
        masks = _CHUNK_MASKS[np.minimum(self.remaining, _CHUNK_BYTES)]
        self.chunks = (
            sliding_view[np.repeat(starts, self.n_chunks) + chunk_offsets] & masks
        )

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each span."""
        chunk_hashes = combine(self.chunks, self.remaining.view(np.uint64))
        return (np.add.reduceat(chunk_hashes, self.first_chunks) >> np.uint64(32)).view(
            np.int64
        )

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of spans, given by index, contains identical bytes."""
        is_equal = self.lengths[left] == self.lengths[right]
        sizes = self.n_chunks[left[is_equal]]
        lhs, rhs = (
            self.chunks[concat_ranges(self.first_chunks[side[is_equal]], sizes)]
            for side in (left, right)
        )
        is_equal[is_equal] = np.logical_and.reduceat(
            lhs == rhs, sizes_to_offsets(sizes)[:-1]
        )
        return is_equal


def count_distinct(
    spans: ByteSpans, hashes: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Count the distinct spans in each consecutive group. Counts are exact even when hashes collide.

    Each group has an open-addressing table of twice its size, with vectorized linear probing. In each round, one span
    claims each probed empty slot, spans equal to their slot's occupant are resolved, and the rest probe the next slot.
    """
    table_offsets = sizes_to_offsets(2 * group_sizes)
    base_offsets = np.repeat(table_offsets[:-1], group_sizes)
    capacities = np.repeat(2 * group_sizes, group_sizes)
    table = np.full(table_offsets[-1], -1)
    pending = np.arange(len(hashes))
    probe_offsets = hashes * capacities >> 32
    while len(pending):
        slots = base_offsets[pending] + probe_offsets
        is_empty = table[slots] < 0
        table[slots[is_empty]] = pending[is_empty]
        occupants = table[slots]
        is_collision = occupants != pending
        is_collision[is_collision] = ~spans.equal(
            pending[is_collision], occupants[is_collision]
        )
        pending = pending[is_collision]
        probe_offsets = (probe_offsets[is_collision] + 1) % capacities[pending]
    return np.diff(sizes_to_offsets(table >= 0)[table_offsets])
