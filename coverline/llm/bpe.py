"""Vectorized byte-level BPE that applies merges to a whole block of the corpus at once.

Each task pre-tokenizes its texts into pieces and deduplicates them. An inverted index maps every mergeable token pair
to its positions. Merges are applied in rank order, each to all of its positions in one step, and only the pairs
adjacent to a merge are reindexed. The result is identical to encoding each piece separately.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from coverline.llm.tables import map_batches, make_batch_udf, to_valid_utf8
from coverline.llm.words import to_list_array, sizes_to_offsets, concat_ranges

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
BLOCK_BYTES = 8 * 2**20

_NONE = -1
_TEXTS_PER_CHUNK = 64


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes in rank order and a lookup table of mergeable token pairs."""

    tokens: pa.Array
    byte_tokens: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    pattern: str
    newer_letters: str

    @classmethod
    def of(cls, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Build a vocabulary from tokens in rank order. The tokens must include all 256 single bytes."""
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merges = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        pairs, merged = np.array([*merges, (np.iinfo(np.int64).max, _NONE)]).T
        byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        token_array = pa.array(tokens, pa.binary())
        return cls(
            token_array,
            byte_tokens,
            pairs.copy(),
            merged.astype(np.int32),
            pattern,
            _get_newer_unicode_ranges(),
        )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary from a file of ``base64 rank`` lines (default: ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``)."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        lines = (
            line.split() for line in file.read_bytes().splitlines() if line.strip()
        )
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if tokens_by_rank.keys() != set(range(len(tokens_by_rank))):
            raise ValueError(f"the ranks in {file} do not count from 0 without gaps")
        return cls.of(
            [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))], pattern
        )

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id, which is also its merge rank, or -1 if the pair is not mergeable."""
        pair_keys = left.astype(np.int64) << 32 | right
        positions = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[positions] == pair_keys, self.merged[positions], _NONE
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(
            to_list_array(
                self.tokens.take(pc.if_else(is_known, flat_ids, None)), offsets
            ),
            b"",
        )
        return pc.if_else(ids.is_valid(), decoded, None)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the full text of each row without a shuffle, returning ``doc_id`` and the token ``ids``.

    Merges are applied once per ``block_bytes`` of text, which bounds memory without affecting the result. Null and
    empty texts produce no tokens, and special tokens are treated as ordinary text. Overlapping identical pairs merge
    left to right. Rows with null or duplicate ids are encoded normally, other columns are ignored, and empty input
    produces empty output.

    ``round_trip`` adds ``decoded`` as :func:`with_decoded` would, but without a second Python worker per task.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _group_into_blocks(batches, block_bytes):
            for ids, batch in zip(_encode_block(block, vocabulary), block):
                decoded = {"decoded": vocabulary.decode(ids)} if round_trip else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids, **decoded}
                )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{to_valid_utf8()} AS text")
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return map_batches(texts, encode_blocks, schema)


def with_decoded(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from ``ids`` (null for a null list or a null or unknown id)."""
    return encoded.withColumn(
        "decoded",
        make_batch_udf(encoded.sparkSession, vocabulary.decode, "binary")("ids"),
    )


class _MergeReplay:
    """BPE merge state: a linked list of tokens per piece, and an index from merge rank to left-token positions."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary):
        sentinel = len(tokens)
        self.vocabulary = vocabulary
        self.tokens = np.append(tokens, np.int32(_NONE))
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self.after = np.minimum(positions + 1, sentinel)
        self.before = positions - 1
        self.after[offsets[1:] - 1] = self.before[offsets[:-1]] = sentinel
        self.due = np.full(sentinel + 1, _NONE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.pending: list[int] = []
        for chunk in np.array_split(positions, 8):
            self._enter(chunk)

    def run(self) -> np.ndarray:
        """Apply all merges and return the tokens, with -1 at positions removed by a merge."""
        while self.pending:
            rank = heapq.heappop(self.pending)
            candidates = np.concatenate(self.index.pop(rank))
            valid_positions = candidates[self.due[candidates] == rank]
            if len(valid_positions):
                self._merge(self._without_overlaps(np.sort(valid_positions)), rank)
        return self.tokens[:-1]

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs such as ``aaaa``, keeping every other pair from the left."""
        overlaps_next = self.after[positions[:-1]] == positions[1:]
        if not overlaps_next.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps_next), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _merge(self, positions: np.ndarray, token: int) -> None:
        removed = self.after[positions]
        self.tokens[positions] = token
        self.tokens[removed] = self.due[removed] = _NONE
        self.after[positions] = successors = self.after[removed]
        self.before[successors] = positions
        predecessors = self.before[positions]
        self._enter(
            np.concatenate(
                [
                    positions,
                    predecessors[:1],
                    predecessors[1:][predecessors[1:] != positions[:-1]],
                ]
            )
        )

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions``. Updating ``due`` lazily invalidates their stale entries."""
        self.due[positions] = ranks = self.vocabulary.merge_of(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(ranks != np.append(_NONE, ranks[:-1])).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self.index:
                heapq.heappush(self.pending, rank)
            self.index.setdefault(rank, []).append(positions[start:end])


def _encode_block(
    block: Sequence[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    """Yield the token ids for each batch, encoding the block's distinct pieces in a single merge pass."""
    distinct_pieces, batches = _deduplicate_pieces(
        block, _select_split_pattern(block, vocabulary)
    )
    # Arrow's allocator retains freed pages, which the NumPy arrays in the merge pass cannot reuse.
    pa.default_memory_pool().release_unused()
    tokens, offsets = _encode_pieces(distinct_pieces, vocabulary)
    for piece_ids, text_offsets in batches:
        sizes = offsets[piece_ids + 1] - offsets[piece_ids]
        yield to_list_array(
            tokens[concat_ranges(offsets[piece_ids], sizes)],
            sizes_to_offsets(sizes)[text_offsets],
        )


@functools.cache
def _get_newer_unicode_ranges() -> str:
    """Return the letter and digit ranges that ``regex`` supports but tiktoken's older Unicode tables lack."""
    char_class = r"[\p{L}\p{N}]"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    matches = regex.findall(char_class, all_chars)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoder = tiktoken.Encoding(
        "letters", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    missing = sorted(
        map(
            ord,
            set(matches).difference(
                encoder.decode(encoder.encode_ordinary("".join(matches)))
            ),
        )
    )
    runs = (
        np.split(missing, np.flatnonzero(np.diff(missing) > 1) + 1) if missing else []
    )
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


def _select_split_pattern(
    block: Sequence[pa.RecordBatch], vocabulary: Vocabulary
) -> str:
    """Return the split pattern, using the slower tiktoken-compatible character classes only if the block needs them."""
    excluded = f"[{vocabulary.newer_letters}]"
    if excluded == "[]" or not any(
        pc.any(pc.match_substring_regex(batch["text"], excluded)).as_py()
        for batch in block
    ):
        return vocabulary.pattern
    return "(?V1)" + regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{excluded}]", vocabulary.pattern
    )


def _deduplicate_pieces(
    block: Sequence[pa.RecordBatch], pattern: str
) -> tuple[pa.Array, list[tuple]]:
    """Dictionary-encode the pieces, returning the dictionary and each batch's piece ids and text offsets."""
    split = regex.compile(pattern).findall
    pieces = [_pretokenize(batch["text"], split) for batch in block]
    encoded = pa.concat_arrays(
        [chunk.flatten() for chunk in pieces]
    ).dictionary_encode()
    piece_ids = np.split(
        encoded.indices.to_numpy(),
        sizes_to_offsets([len(chunk.values) for chunk in pieces])[1:-1],
    )
    return encoded.dictionary, [
        (ids, chunk.offsets.to_numpy().copy()) for ids, chunk in zip(piece_ids, pieces)
    ]


def _pretokenize(texts: pa.Array, split: Callable[[str], list[str]]) -> pa.ListArray:
    """Split texts into pieces, working in small chunks because Python strings use ten times the memory."""
    chunks = (
        texts[start : start + _TEXTS_PER_CHUNK]
        for start in range(0, max(len(texts), 1), _TEXTS_PER_CHUNK)
    )
    return pa.concat_arrays(
        [
            pa.array(map(split, chunk.to_pylist()), pa.list_(pa.binary()))
            for chunk in chunks
        ]
    )


def _encode_pieces(
    pieces: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and per-piece offsets. Pieces already in the vocabulary skip merging."""
    vocab_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(_NONE).to_numpy()
    lengths = pc.binary_length(pieces).to_numpy()
    piece_bytes = np.frombuffer(
        pc.binary_join(to_list_array(pieces, [0, len(pieces)]), b"")[0].as_py(),
        np.uint8,
    )
    sizes = np.where(vocab_ids == _NONE, lengths, 1)
    offsets = sizes_to_offsets(sizes)
    tokens = vocabulary.byte_tokens[
        piece_bytes[concat_ranges(sizes_to_offsets(lengths)[:-1], sizes)]
    ]
    tokens[offsets[:-1][vocab_ids != _NONE]] = vocab_ids[vocab_ids != _NONE]
    tokens = _MergeReplay(tokens, offsets, vocabulary).run()
    valid_positions = np.flatnonzero(tokens != _NONE)
    return tokens[valid_positions], np.searchsorted(valid_positions, offsets)


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += batch.nbytes
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block
