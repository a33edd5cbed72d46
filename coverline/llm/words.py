"""Vectorized tokenization and n-gram hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd multipliers of the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)


@dataclass(frozen=True)
class HashedTokens:
    """A ragged array of 64-bit token hashes. Text ``i`` maps to ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of hashes in each text."""
        return np.diff(self.bounds)

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map indices into ``values`` to text indices and positions within those texts."""
        text_indices = np.searchsorted(self.bounds, indices, "right") - 1
        return text_indices, indices - self.bounds[text_indices]

    def windows(self, window_size: int, merge_fn=None) -> HashedTokens:
        """Hash each sliding window within a text, or reduce it with ``merge_fn``, which must be idempotent."""
        values, span = self.values, 1
        while span < window_size:
            step = min(span, window_size - span)
            values = (merge_fn or combine)(values[:-step], values[step:])
            span += step
        counts = np.maximum(self.sizes - window_size + 1, 0)
        return HashedTokens(
            values[concat_ranges(self.bounds[:-1], counts)], sizes_to_offsets(counts)
        )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow binary or string array. ``offsets`` are measured in elements of ``data``, not bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    flat_tokens = tokens.flatten()
    non_empty = pc.binary_length(flat_tokens).to_numpy() > 0
    return to_list_array(
        flat_tokens.filter(non_empty),
        sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


def hash_words(texts: pa.Array) -> HashedTokens:
    """Split each text into words and hash them."""
    words = split_words(texts)
    encoded = words.flatten().dictionary_encode()
    return HashedTokens(
        hash_values(encoded.dictionary)[encoded.indices.to_numpy()],
        words.offsets.to_numpy().astype(np.int64),
    )


def hash_terms(texts: pa.Array) -> HashedTokens:
    """Split each text into lowercase alphanumeric terms and hash them.

    In scripts that are written without spaces, every character is a term.
    """
    words = split_words(texts)
    encoded = words.flatten().dictionary_encode()
    casefolded = pc.replace_substring(pc.utf8_lower(encoded.dictionary), "ß", "ss")
    normalized = pc.replace_substring_regex(casefolded, r"[^\pL\pM\pN]+", " ")
    terms = hash_words(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
    word_ids = encoded.indices.to_numpy()
    counts = terms.sizes[word_ids]
    return HashedTokens(
        terms.values[concat_ranges(terms.bounds[word_ids], counts)],
        sizes_to_offsets(counts)[words.offsets.to_numpy()],
    )


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    mixed = left * _SPREAD + right
    mixed ^= mixed >> np.uint64(31)
    mixed *= _SCRAMBLE
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
