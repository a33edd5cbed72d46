"""Test packing plans against sequential best-fit decreasing and packed token IDs against the tokenizer."""

import itertools
import math
import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coverline.llm import jobs
from coverline.llm.best_fit import best_fit_decreasing
from coverline.llm.packing import pack_documents, assign_to_sequences
from coverline.llm.token_ids import DEFAULT_TOKENIZER, CachingEncoder, pack_ids
from tests.llm.support import EDGE_CASE_TEXTS, prose, table, add_conflicting_columns
from tests.support.tables import assert_same_rows, read_rows, collect_rows


@cache
def encoders(name=DEFAULT_TOKENIZER):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(tokenizer_json)


def encode_text(text, name=DEFAULT_TOKENIZER):
    return encoders(name)[0].encode(text or "", add_special_tokens=False).ids


def pack_sequentially(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def get_validated_sequence_lengths(chunks):
    """Assert that sequence IDs and offsets are contiguous, then return the sorted token counts per sequence."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@given(
    st.sampled_from([1, 7, 16, 100]).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_plan_matches_sequential_packing(case):
    capacity, lengths = case[0], case[1] * 3
    chunks = [
        {
            "length": step.length,
            "sequence_id": step.first_window + i // step.each,
            "offset": step.filled + i % step.each * step.length,
        }
        for step in best_fit_decreasing(Counter(lengths), capacity)
        for i in range(step.n_pieces)
    ]
    assert get_validated_sequence_lengths(chunks) == pack_sequentially(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_trillions_of_chunks():
    counts = np.random.default_rng(0).integers(1, 10**12, 4096) // np.arange(1, 4097)
    steps = list(best_fit_decreasing(dict(enumerate(counts.tolist(), start=1)), 4096))
    assert sum(step.n_pieces for step in steps) == counts.sum() and len(
        steps
    ) < 3 * 4096 * math.log2(2 * 4096)


@pytest.mark.parametrize(
    "name, by_word", [(DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aSJéÀßÿ×.,!' \n1̌\xa0İΣ", "<|endoftext|>"])).map(
            "".join
        )
        | st.text()
    )
)
def test_caching_encoder_matches_tokenizer(name, by_word, texts):
    encoder = encoders(name)[1]
    assert encoder.by_word == by_word
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        pack_ids(encode_text(text, name)) for text in texts
    ]


def test_packs_every_token_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        "a " * 63,
        *(prose(i, i) for i in range(40)),
        prose("long", 20_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id"), (3, "x")]
    docs = add_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "1 AS ids", "2 AS length", "3 AS first"
    )
    sequences = collect_rows(pack_documents(docs, window=32, pad_id=7))
    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert ids[sequence["n_tokens"] :] == [7] * (32 - sequence["n_tokens"])
        for chunk in sequence["pieces"]:
            actual[
                chunk["doc_id"],
                chunk["start"],
                *ids[chunk["offset"] :][: chunk["length"]],
            ] += 1
    expected = Counter(
        (doc_id, 32 * i, *ids)
        for doc_id, text in rows
        for i, ids in enumerate(itertools.batched([*encode_text(text), 2], 32))
    )
    assert actual == expected
    chunks = [
        sequence | chunk for sequence in sequences for chunk in sequence["pieces"]
    ]
    assert get_validated_sequence_lengths(chunks) == pack_sequentially(
        [chunk["length"] for chunk in chunks], 32
    )


def test_assignment_of_skewed_lengths_is_independent_of_partitioning(spark):
    chunks = add_conflicting_columns(
        spark.range(3000).selectExpr(
            "id", "IF(id % 3 = 0, 5, 1 + id % 64) AS length", "0 AS offset"
        )
    )
    first, second = (
        collect_rows(assign_to_sequences(chunks.repartition(n_partitions), 64))
        for n_partitions in (1, 5)
    )
    assert_same_rows(first, second)
    assert get_validated_sequence_lengths(first) == pack_sequentially(
        [chunk["length"] for chunk in first], 64
    )
    with pytest.raises(ValueError, match="length of 1 to 63"):
        assign_to_sequences(chunks, 63)


def test_sample_manifest_is_complete_and_densely_packed(spark, sample_dir):
    chunks = collect_rows(jobs.packing_manifest(spark, sample_dir))
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        chunks_by_doc[chunk["doc_id"]].append(
            (chunk["start"], chunk["length"], chunk["ids_crc32"], chunk["doc_tokens"])
        )
    for doc in read_rows(sample_dir, "documents"):
        ids = [*encode_text(doc["text"]), 2]
        token_chunks = enumerate(itertools.batched(ids, 4096))
        expected = [
            (4096 * i, len(tokens), zlib.crc32(pack_ids(tokens)), len(ids))
            for i, tokens in token_chunks
        ]
        assert chunks_by_doc[doc["doc_id"]] == expected
    sequence_lengths = get_validated_sequence_lengths(chunks)
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.99 * 4096 * len(
        sequence_lengths
    )
