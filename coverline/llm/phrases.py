"""Count frequent phrases per language exactly, using a broadcast double-array trie. Document text is never shuffled.

1. Count phrases by hash bucket (Park, Chen and Yu, 1995). A bucket's count is an upper bound for each phrase in it.
2. Generate *candidates*: phrases in a frequent bucket whose (n-1)-word prefix and suffix are also candidates. By the
   Apriori principle, every frequent phrase is a candidate.
3. Build a trie of the candidates. For each batch of texts, traverse it from all word positions at once, one word per
   level. Count the visited states with ``bincount``, then sum the per-task counts in Spark.

The trie size is capped. If the candidates do not fit, those in the most frequent buckets are kept. The overflow is
filtered with a bitmap of the frequent buckets and aggregated by language and phrase. The result is the same.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverline.functions.sql import aggregate
from coverline.llm.double_array import DEAD, ROOT, DoubleArrayTrie
from coverline.llm.tables import map_batches, to_valid_utf8
from coverline.llm.tallies import PACKED_COUNTS_SCHEMA, PartitionedCounter
from coverline.llm.words import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    to_byte_buffer,
    combine,
    hash_values,
    split_words,
)
from coverline.operators.relational import get_shuffle_partitions
from coverline.workspace import stored

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
MAX_TRIE_PHRASES = 2_000_000

_NORMALIZATION_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS, b"\n" * len(PHRASE_DELIMITERS)
).lower()
_TEXT_BYTES_PER_BUCKET = 8
_FEWEST_BUCKET_BITS, _MOST_BUCKET_BITS = 19, 32
# Candidates longer than this count as multiple entries towards the trie size limit.
_PHRASE_BYTES = 40
_CANDIDATE_BUFFER_SIZE = 64
# The bitmap is capped at 32 MB. Spark builds it in fixed-size chunks.
_MOST_BITMAP_BITS, _BITMAP_PART = 28, 2**15
_NAMES_AT_ONCE = 250_000
_TEXT_BYTES_PER_REDUCER = 64 * 2**20
_PHRASE_KEY = ["lang", "phrase"]
_PHRASE_COUNTS_SCHEMA = "lang string, phrase string, n bigint"
_PARTIAL_COUNTS_SCHEMA = (
    f"{PACKED_COUNTS_SCHEMA}, lang string, n bigint, adder int, parcel binary"
)


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    trie_phrases: int = MAX_TRIE_PHRASES,
) -> DataFrame:
    """Return ``lang``, ``phrase`` and the count ``n`` for phrases occurring at least ``min_count`` times in a language.

    A phrase is 1 to ``max_words`` space-separated words with ASCII letters lowercased. Overlapping occurrences count.
    Each language with at least one word also gets an empty-phrase row holding its total word count. ``trie_phrases``
    limits the broadcast size and does not affect the result.

    Texts are not truncated. A null text is treated as empty, a null ``lang`` as ``und``, and duplicate rows are all
    counted. Other columns are ignored, and empty input produces empty output.
    """
    if min(min_count, max_words, trie_phrases) < 1:
        raise ValueError(
            "the least count, the most words and the size of the trie must be positive"
        )
    texts = docs.selectExpr(
        "make_valid_utf8(coalesce(string(lang), 'und')) AS lang",
        f"{to_valid_utf8()} AS text",
    )
    text_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    bucket_bits = min(
        max((text_bytes // _TEXT_BYTES_PER_BUCKET).bit_length(), _FEWEST_BUCKET_BITS),
        _MOST_BUCKET_BITS,
    )

    frequent_buckets = stored(
        _find_frequent_buckets(texts, bucket_bits, min_count, max_words)
    )
    n_frequent = frequent_buckets.count()
    # Leave headroom, since a bucket may hold multiple candidates or long ones.
    top_buckets = (
        _select_top_buckets(frequent_buckets, trie_phrases // 2)
        if n_frequent > trie_phrases
        else frequent_buckets
    )
    candidates = stored(
        _generate_candidates(
            texts,
            top_buckets.select("key").toArrow()["key"].to_numpy(),
            bucket_bits,
            max_words,
        )
    )
    size_expr = f"1 + (octet_length(lang) + octet_length(phrase)) DIV {_PHRASE_BYTES}"
    required_size = candidates.selectExpr(f"sum({size_expr})").first()[0] or 0
    if required_size > trie_phrases:
        candidates = candidates.where(f"{size_expr} = 1").limit(trie_phrases)
    overflow = (
        _OverflowRouter.of(frequent_buckets, bucket_bits, text_bytes)
        if max(n_frequent, required_size) > trie_phrases
        else None
    )
    return _count(texts, candidates.toArrow(), overflow, min_count, max_words)


@dataclass(frozen=True)
class _WordPositions:
    """A tokenized batch. ``words`` and ``langs`` index into ``names``; ``room`` counts words to the next delimiter."""

    names: pa.Array
    langs: np.ndarray
    words: np.ndarray
    room: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _WordPositions:
        data, byte_offsets = to_byte_buffer(batch["text"])
        normalized = to_binary_array(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            byte_offsets,
            pa.string(),
        )
        segments = pc.split_pattern(normalized, "\n")
        segment_words = split_words(segments.flatten())
        word_offsets = segment_words.offsets.to_numpy()
        langs = batch["lang"].cast(pa.string()).dictionary_encode()
        words = segment_words.flatten().dictionary_encode()
        return cls(
            pa.concat_arrays([langs.dictionary, words.dictionary]),
            np.repeat(
                langs.indices.to_numpy(),
                np.diff(word_offsets[segments.offsets.to_numpy()]),
            ),
            len(langs.dictionary) + words.indices.to_numpy(),
            np.repeat(word_offsets[1:], np.diff(word_offsets))
            - np.arange(word_offsets[-1]),
        )

    def spelled(self, at: np.ndarray, n_words: int) -> pa.Table:
        """Decode the phrases of ``n_words`` words starting at positions ``at`` into ``lang`` and ``phrase`` columns."""
        words = (self.names.take(self.words[at + offset]) for offset in range(n_words))
        return pa.table(
            {
                "lang": self.names.take(self.langs[at]),
                "phrase": pc.binary_join_element_wise(*words, " "),
            }
        )


def _hashes_to_buckets(hashes: np.ndarray, bucket_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bucket_bits)).astype(np.uint32)


def _find_frequent_buckets(
    texts: DataFrame, bucket_bits: int, min_count: int, max_words: int
) -> DataFrame:
    """Return ``key`` and ``n`` for the hash buckets with a count of at least ``min_count``."""
    counter = PartitionedCounter.of(1 << bucket_bits, get_shuffle_partitions(texts))

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in map(_WordPositions.of, batches):
            vocab_hashes = hash_values(tokens.names)
            word_hashes = vocab_hashes[tokens.words]
            hashes = vocab_hashes[tokens.langs]
            buckets = []
            for level in range(max_words):
                hashes = combine(
                    hashes[: len(word_hashes[level:])], word_hashes[level:]
                )
                buckets.append(
                    _hashes_to_buckets(hashes, bucket_bits)[
                        tokens.room[: len(hashes)] > level
                    ]
                )
            yield pa.record_batch(
                counter.pack(*np.unique(np.concatenate(buckets), return_counts=True))
            )

    return counter.totals(
        map_batches(texts, count_buckets, PACKED_COUNTS_SCHEMA), min_count
    )


def _select_top_buckets(buckets: DataFrame, max_buckets: int) -> DataFrame:
    """Return up to ``max_buckets`` buckets with the highest counts, dropping ties that would exceed the limit."""
    cumulative = (
        buckets.groupBy("n")
        .count()
        .selectExpr("n", "sum(count) OVER (ORDER BY n DESC) AS buckets")
    )
    threshold = (
        cumulative.where(f"buckets > {max_buckets}")
        .selectExpr("nvl(max(n), 0)")
        .first()[0]
    )
    return buckets.where(f"n > {threshold}")


def _generate_candidates(
    texts: DataFrame, bucket_keys: np.ndarray, bucket_bits: int, max_words: int
) -> DataFrame:
    """Return the distinct candidates as ``lang`` and ``phrase``.

    Each map task tracks the candidates it has seen by 64-bit hash, and sends one list per reducer for deduplication.
    """
    broadcast_keys = texts.sparkSession.sparkContext.broadcast(
        bucket_keys.astype(np.uint32)
    )
    n_partitions = get_shuffle_partitions(texts)

    def find_new_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        bucket_index = pd.Index(broadcast_keys.value)
        seen_hashes = np.zeros(len(broadcast_keys.value), np.uint64)
        for tokens in map(_WordPositions.of, batches):
            vocab_hashes = hash_values(tokens.names)
            starts = np.arange(len(tokens.words))
            hashes = vocab_hashes[tokens.langs]
            for level in range(max_words):
                hashes = combine(hashes, vocab_hashes[tokens.words[starts + level]])
                buckets = bucket_index.get_indexer(
                    _hashes_to_buckets(hashes, bucket_bits)
                )
                starts = starts[buckets >= 0]
                hashes = hashes[buckets >= 0]
                buckets = buckets[buckets >= 0]
                unseen = np.flatnonzero(seen_hashes[buckets] != hashes)
                seen_hashes[buckets[unseen]] = hashes[unseen]
                unseen = unseen[np.unique(hashes[unseen], return_index=True)[1]]
                yield tokens.spelled(starts[unseen], level + 1).append_column(
                    "task", [buckets[unseen] % n_partitions]
                )
                can_extend = (np.diff(starts, append=-1) == 1) & (
                    tokens.room[starts] > level + 1
                )
                starts = starts[can_extend]
                hashes = hashes[can_extend]

    def pack_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in itertools.batched(
            find_new_candidates(batches), _CANDIDATE_BUFFER_SIZE
        ):
            buffered = pa.concat_tables(tables).sort_by("task").combine_chunks()
            partition_ids, sizes = np.unique(buffered["task"], return_counts=True)
            list_columns = (
                to_list_array(buffered[name].combine_chunks(), sizes_to_offsets(sizes))
                for name in _PHRASE_KEY
            )
            yield pa.record_batch(
                [partition_ids.astype(np.int32), *list_columns], ["task", *_PHRASE_KEY]
            )

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deduplicated = []
        for batch in batches:
            incoming = pa.table({name: batch[name].flatten() for name in _PHRASE_KEY})
            deduplicated = [
                pa.concat_tables([*deduplicated, incoming])
                .group_by(_PHRASE_KEY, use_threads=False)
                .aggregate([])
            ]
        return (batch for table in deduplicated for batch in table.to_batches())

    packed_candidates = map_batches(
        texts, pack_candidates, "task int, lang array<string>, phrase array<string>"
    )
    return map_batches(
        packed_candidates.repartitionById(n_partitions, "task"),
        deduplicate,
        "lang string, phrase string",
    )


def _trie(candidates: pa.Table, max_words: int) -> tuple[pa.Array, DoubleArrayTrie]:
    """Build the vocabulary (symbols from 1, most frequent first) and a trie of each candidate's language and words."""
    words = pc.split_pattern(candidates["phrase"].combine_chunks(), " ")
    encoded = pa.concat_arrays(
        [candidates["lang"].combine_chunks(), words.flatten()]
    ).dictionary_encode()
    frequency_order = np.argsort(-np.bincount(encoded.indices.to_numpy()))
    symbols = (1 + np.argsort(frequency_order).astype(np.int32))[
        encoded.indices.to_numpy()
    ]
    paths = np.zeros((len(words), 1 + max_words), np.int32)
    paths[:, 0] = symbols[: len(words)]
    paths[:, 1:][np.arange(max_words) < words.value_lengths().to_numpy()[:, None]] = (
        symbols[len(words) :]
    )
    return encoded.dictionary.take(frequency_order).cast(
        pa.string()
    ), DoubleArrayTrie.of(paths)


@dataclass(frozen=True)
class _OverflowRouter:
    """Routes candidates that do not fit in the trie: a bitmap filters them, and ``adders`` reducers sum their counts.

    Adjacent buckets may share a bit, so the filter can pass rare phrases but never rejects a frequent one.
    """

    bitmap: np.ndarray
    bits: int
    adders: int

    @classmethod
    def of(
        cls, frequent_buckets: DataFrame, bucket_bits: int, text_bytes: int
    ) -> _OverflowRouter:
        bits = min(bucket_bits, _MOST_BITMAP_BITS)
        position_expr = f"shiftright(key, {bucket_bits - bits})"
        bit_positions = frequent_buckets.selectExpr(
            f"{position_expr} DIV {_BITMAP_PART} AS part",
            f"{position_expr} % {_BITMAP_PART} AS place",
        )
        bitmap = np.zeros(
            (max(1, 2**bits // _BITMAP_PART), _BITMAP_PART // 8), np.uint8
        )
        for chunk_id, chunk in aggregate(
            bit_positions, ["part"], {"marks": "bitmap_construct_agg(place)"}
        ).collect():
            bitmap[chunk_id] = np.frombuffer(chunk, np.uint8)
        parallelism = frequent_buckets.sparkSession.sparkContext.defaultParallelism
        return cls(
            bitmap.ravel(),
            bits,
            max(parallelism, text_bytes // _TEXT_BYTES_PER_REDUCER),
        )

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may belong to frequent phrases."""
        bit_positions = _hashes_to_buckets(hashes, self.bits)
        return (self.bitmap[bit_positions >> 3] >> (bit_positions & 7) & 1).astype(bool)


def _sum_counts(counts: Iterable[pa.Table], by: list[str]) -> pa.Table:
    totals = (
        pa.concat_tables(counts)
        .group_by(by, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return totals.select([*by, "n_sum"]).rename_columns([*by, "n"])


def _serialize_partial_counts(counts: Iterable[pa.Table]) -> dict[str, list]:
    """Serialize counts as one compressed Parquet payload (``parcel``) per reducer (``adder``) to cut shuffle size."""
    totals = _sum_counts(counts, ["adder", *_PHRASE_KEY]).sort_by("adder")
    reducer_ids, sizes = np.unique(totals["adder"], return_counts=True)
    write_options = {
        "use_dictionary": ["lang", "n"],
        "column_encoding": {"phrase": "DELTA_LENGTH_BYTE_ARRAY"},
    }
    payloads = []
    for start, size in zip(sizes_to_offsets(sizes), sizes):
        reducer_counts = totals.slice(start, size).drop_columns("adder")
        sink = pa.BufferOutputStream()
        pq.write_table(
            reducer_counts,
            sink,
            compression="zstd",
            write_statistics=False,
            store_schema=False,
            **write_options,
        )
        payloads.append(sink.getvalue().to_pybytes())
    return {"adder": reducer_ids.tolist(), "parcel": payloads}


def _merge_partial_counts(
    payloads: DataFrame, n_reducers: int, min_count: int
) -> DataFrame:
    """Merge serialized counts, returning ``lang``, ``phrase`` and ``n`` where the total is at least ``min_count``."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n_pending = [], 0
        for payload in itertools.chain.from_iterable(
            batch["parcel"] for batch in batches
        ):
            counts.append(pq.ParquetFile(payload.as_buffer()).read(use_threads=False))
            n_pending += len(counts[-1])
            if n_pending > max(_NAMES_AT_ONCE, len(counts[0])):
                counts = [_sum_counts(counts, _PHRASE_KEY)]
                n_pending = 0
        if counts:
            totals = _sum_counts(counts, _PHRASE_KEY)
            yield from totals.filter(
                pc.greater_equal(totals["n"], min_count)
            ).to_batches()

    return map_batches(
        payloads.select("adder", "parcel").repartitionById(n_reducers, "adder"),
        merge_partition,
        _PHRASE_COUNTS_SCHEMA,
    )


def _count(
    texts: DataFrame,
    candidates: pa.Table,
    overflow: _OverflowRouter | None,
    min_count: int,
    max_words: int,
) -> DataFrame:
    """Count the candidates by trie traversal, and aggregate any ``overflow`` phrases by language and phrase."""
    vocabulary, driver_trie = _trie(candidates, max_words)
    sc = texts.sparkSession.sparkContext
    broadcast_trie, broadcast_overflow = sc.broadcast(
        (vocabulary, *driver_trie)
    ), overflow and sc.broadcast(vars(overflow))
    counter = PartitionedCounter.of(
        len(driver_trie.base), get_shuffle_partitions(texts)
    )
    schema = to_arrow_schema(StructType.fromDDL(_PARTIAL_COUNTS_SCHEMA))

    def build_batch(**columns) -> pa.RecordBatch:
        """Build a batch of packed state counts, word counts or overflow payloads. Missing columns are null."""
        nulls = [None] * max(map(len, columns.values()))
        return pa.record_batch(
            [pa.array(columns.get(field.name, nulls), field.type) for field in schema],
            schema,
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = broadcast_trie.value[0]
        trie = DoubleArrayTrie(*broadcast_trie.value[1:])
        vocab_index = pd.Index(vocab.to_numpy(zero_copy_only=False), object)
        state_counts = np.zeros(len(trie.base), np.int64)
        router = broadcast_overflow and _OverflowRouter(**broadcast_overflow.value)
        overflow_buffer = []
        for tokens in map(_WordPositions.of, batches):
            symbols = 1 + vocab_index.get_indexer(
                pd.Index(tokens.names.to_numpy(zero_copy_only=False), object)
            )
            words_per_lang = np.bincount(tokens.langs)
            yield build_batch(
                lang=tokens.names[: len(words_per_lang)], n=words_per_lang
            )
            starts = np.arange(len(tokens.words))
            states = trie.advance(
                np.full(len(words_per_lang), ROOT), symbols[: len(words_per_lang)]
            )[tokens.langs]
            if router:
                vocab_hashes = hash_values(tokens.names)
                hashes = vocab_hashes[tokens.langs]
            for level in range(max_words):
                states = trie.advance(states, symbols[tokens.words[starts + level]])
                state_counts += np.bincount(states, minlength=len(state_counts))
                is_active = states != DEAD
                if router:
                    hashes[starts] = combine(
                        hashes[starts], vocab_hashes[tokens.words[starts + level]]
                    )
                    maybe_frequent = router.admits(hashes[starts])
                    overflow_starts = starts[maybe_frequent & ~is_active]
                    overflow_counts = tokens.spelled(
                        overflow_starts, level + 1
                    ).append_column("n", [np.ones(len(overflow_starts), np.int64)])
                    overflow_buffer.append(
                        overflow_counts.append_column(
                            "adder",
                            [
                                _hashes_to_buckets(hashes[overflow_starts], 32)
                                % router.adders
                            ],
                        )
                    )
                    starts = starts[maybe_frequent]
                    states = states[maybe_frequent]
                    is_active = np.diff(starts, append=-1) == 1
                can_extend = is_active & (tokens.room[starts] > level + 1)
                starts = starts[can_extend]
                states = states[can_extend]
            if sum(map(len, overflow_buffer)) >= _NAMES_AT_ONCE:
                yield build_batch(**_serialize_partial_counts(overflow_buffer))
                overflow_buffer = []
        if any(map(len, overflow_buffer)):
            yield build_batch(**_serialize_partial_counts(overflow_buffer))
        visited_states = ROOT + np.flatnonzero(state_counts[ROOT:])
        yield build_batch(**counter.pack(visited_states, state_counts[visited_states]))

    def decode_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = broadcast_trie.value[0]
        trie = DoubleArrayTrie(*broadcast_trie.value[1:])
        for batch in batches:
            paths = trie.paths_to(batch["key"].to_numpy(), 1 + max_words)
            decoded = to_list_array(
                vocab.take(paths[paths > 0] - 1),
                sizes_to_offsets((paths > 0).sum(axis=1)),
            )
            phrases = pc.binary_join(pc.list_slice(decoded, 1), " ")
            yield pa.record_batch(
                {
                    "lang": pc.list_element(decoded, 0),
                    "phrase": phrases,
                    "n": batch["n"],
                }
            )

    partial_counts = stored(map_batches(texts, count_partition, _PARTIAL_COUNTS_SCHEMA))
    state_totals = stored(
        counter.totals(partial_counts.where("block IS NOT NULL"), min_count)
    )
    word_totals = aggregate(
        partial_counts.where("n > 0"), ["lang"], {"n": "sum(n)"}
    ).selectExpr("lang", "'' AS phrase", "n")
    counts = map_batches(state_totals, decode_states, _PHRASE_COUNTS_SCHEMA).union(
        word_totals
    )
    if overflow:
        counts = counts.union(
            stored(
                _merge_partial_counts(
                    partial_counts.where("adder IS NOT NULL"),
                    overflow.adders,
                    min_count,
                )
            )
        )
    return stored(counts)
