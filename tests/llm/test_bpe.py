"""Test BPE encoding against tiktoken and check that encode/decode round trips are lossless."""

import hashlib
import random
import struct

import pytest
import tiktoken

from coverline.llm import bpe, jobs
from coverline.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_docs_with_ids,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_rows, collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def known(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "known", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_merges_apply_by_rank_then_left_to_right(spark):
    small_vocabulary = bpe.Vocabulary.of(
        [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"aa", b"aaaa"]
    )
    actual = collect_by_doc_id(
        bpe.encode(
            create_docs_with_ids(spark, ["abc", "aaa", "aaaaaaa", "aab"]),
            small_vocabulary,
        )
    )
    assert [actual[doc_id]["ids"] for doc_id in range(4)] == [
        [97, 256],
        [258, 97],
        [259, 258, 97],
        [97, 257],
    ]


@pytest.mark.parametrize("block_bytes", [1, bpe.BLOCK_BYTES])
def test_edge_cases_match_tiktoken_and_round_trip(
    spark, vocabulary, known, block_bytes
):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x1c\x85  '.=-0129aeéß中😀́²Ⅷ",
        "  ",
        "'s",
        "'LL",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
        *(known.decode(rng.choices(range(50_256), k=50)) for _ in range(300)),
        *(char * length for char in "a=0 \n" for length in (2, 3, 7, 64, 1001)),
        prose(0, 500_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "same id"), (1, "same id")]
    encoded = bpe.encode(
        add_conflicting_columns(table(spark, rows)), vocabulary, block_bytes
    )
    expected = [
        {
            "doc_id": doc_id,
            "ids": known.encode_ordinary(text or ""),
            "decoded": (text or "").encode(),
        }
        for doc_id, text in rows
    ]
    assert_same_rows(bpe.with_decoded(encoded, vocabulary), expected)


def test_pretokenization_of_recent_unicode_characters_matches_tiktoken(
    spark, vocabulary, known
):
    code_points = [*range(0x500, 0x2000), *range(0x10000, 0x40000, 41)]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert bpe.encode(
        create_docs_with_ids(spark, [text]), vocabulary
    ).first().ids == known.encode_ordinary(text)


def test_handles_block_with_only_empty_texts(spark, vocabulary):
    decoded = bpe.with_decoded(
        bpe.encode(create_docs_with_ids(spark, [None]), vocabulary), vocabulary
    )
    assert collect_rows(decoded) == [{"doc_id": 0, "ids": [], "decoded": b""}]


def test_round_trip_uses_single_python_operator(spark, vocabulary):
    docs = create_docs_with_ids(
        spark, [*EDGE_CASE_TEXTS, *(prose(seed, 20) for seed in range(400))]
    )
    round_tripped = bpe.encode(docs, vocabulary, round_trip=True)
    assert (
        "EvalPython"
        not in round_tripped._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        round_tripped,
        collect_rows(bpe.with_decoded(bpe.encode(docs, vocabulary), vocabulary)),
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    encoded = create_small_table(
        spark,
        enumerate([[64], None, [64, None], [-1], [50_256]]),
        "doc_id int, ids array<int>",
    )
    actual = collect_by_doc_id(bpe.with_decoded(encoded, vocabulary))
    assert [actual[doc_id]["decoded"] for doc_id in range(5)] == [
        b"a",
        None,
        None,
        None,
        None,
    ]


def test_sample_digests_match_reference(spark, sample_dir, known):
    def build_expected_row(doc):
        ids = known.encode_ordinary(doc["text"])
        return {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }

    assert_same_rows(
        jobs.token_round_trip(spark, sample_dir),
        list(map(build_expected_row, read_rows(sample_dir, "documents"))),
    )
