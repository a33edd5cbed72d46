"""Test the double-array trie against naive prefix matching, and collocations against brute-force phrase counts."""

import itertools
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coverline.llm import jobs, phrases
from coverline.llm.collocations import find_collocations, rank_phrases
from coverline.llm.double_array import DEAD, ROOT, DoubleArrayTrie
from coverline.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    run_reference_sql,
    add_conflicting_columns,
)
from tests.support.tables import assert_same_rows

DOCS_SCHEMA = "text string, lang string"
SYMBOLS = (1, 2, 15, 16, 17, 4096)


def count_all_phrases(docs):
    counts = Counter()
    for text, lang in docs:
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = re.findall("[^ \t]+", segment)
            for start, length in itertools.product(range(len(words)), range(5)):
                if start + length <= len(words):
                    counts[
                        "und" if lang is None else lang,
                        tuple(words[start : start + length]),
                    ] += 1
    return counts


def rank_collocations(counts, min_count, top_k):
    def is_subphrase(words, longer):
        return (
            len(words) < len(longer)
            and f" {' '.join(words)} " in f" {' '.join(longer)} "
        )

    rows = []
    for lang in {lang for lang, _ in counts}:
        frequent = {
            words: count
            for (phrase_lang, words), count in counts.items()
            if phrase_lang == lang and len(words) > 1 and count >= min_count
        }
        candidates = []
        for words, count in frequent.items():
            if not any(
                100 * n >= 80 * count and is_subphrase(words, longer)
                for longer, n in frequent.items()
            ):
                split_counts = [
                    (counts[lang, words[:split]], counts[lang, words[split:]])
                    for split in range(1, len(words))
                ]
                left, right = min(
                    split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
                )
                score = 2_000_000 * count // (left + right)
                candidates.append(
                    {
                        "lang": lang,
                        "phrase": " ".join(words),
                        "a": count,
                        "l": left,
                        "r": right,
                        "score": score,
                    }
                )
        candidates.sort(
            key=lambda row: (-row["score"], -row["a"], row["phrase"].encode())
        )
        rows += [
            row | {"rank": rank, "n": counts[lang, ()]}
            for rank, row in enumerate(candidates[:top_k], start=1)
        ]
    return rows


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    fragments = [
        "New York",
        "new  york\tcity",
        "É",
        "é",
        "😀",
        "～",
        "a\0",
        "en",
        "x" * 90,
        *"abcd.,;:!?\n\x0b\r",
    ]
    docs = [
        (" ".join(rng.choices(fragments, k=60)), rng.choice(["en", "", "und", None]))
        for _ in range(100)
    ]
    return [
        *docs,
        *docs[:5],
        *((text, "odd") for text in EDGE_CASE_TEXTS),
        ("la " * 9, "song"),
        ("rare words", "tiny"),
        (prose(0, 60_000, 20_000) + " at the end." * 4, "long"),
    ]


@given(
    st.lists(st.lists(st.sampled_from(SYMBOLS), min_size=1, max_size=3), max_size=40)
)
def test_trie_accepts_exactly_the_prefixes_of_its_paths(paths):
    trie = DoubleArrayTrie.of(
        np.array([path + [0] * (3 - len(path)) for path in paths], int).reshape(-1, 3)
    )
    alphabet = [symbol for symbol in (0, *SYMBOLS) if symbol < 16**trie.digits]
    queries = np.array(list(itertools.product(alphabet, repeat=3)))
    states = np.full(len(queries), ROOT)
    for depth in (1, 2, 3):
        states = trie.advance(states, queries[:, depth - 1])
        prefixes = [path[:depth] for path in paths]
        assert (states != DEAD).tolist() == [
            query[:depth] in prefixes for query in queries.tolist()
        ]
        assert np.array_equal(
            trie.paths_to(states[states != DEAD], 3)[:, -depth:],
            queries[states != DEAD, :depth],
        )


def test_trie_stays_dense_with_large_alphabet():
    trie = DoubleArrayTrie.of(
        np.random.default_rng(0).zipf(1.2, (50_000, 3)) % 1_000_000 + 1
    )
    assert np.mean(trie.check >= 0) > 0.9


@pytest.mark.parametrize("trie_phrases", [phrases.MAX_TRIE_PHRASES, 300, 1])
def test_counts_are_exact_for_any_trie_capacity(
    spark, corpus, monkeypatch, trie_phrases
):
    # With so few buckets, hash collisions make most rare phrases candidates too, and only the trie can rule them out.
    monkeypatch.setattr(phrases, "_FEWEST_BUCKET_BITS", 10)
    trie_sizes, build_trie = [], phrases._trie
    monkeypatch.setattr(
        phrases,
        "_trie",
        lambda candidates, max_words: trie_sizes.append(len(candidates))
        or build_trie(candidates, max_words),
    )
    expected = [
        {"lang": lang, "phrase": " ".join(words), "n": n}
        for (lang, words), n in count_all_phrases(corpus).items()
        if n >= 4 or not words
    ]
    docs = create_small_table(spark, corpus, DOCS_SCHEMA).repartition(3)
    assert_same_rows(phrases.find_frequent_phrases(docs, 4, 4, trie_phrases), expected)
    assert (
        len(expected) < trie_sizes[0] <= trie_phrases
        if trie_phrases > 300
        else trie_sizes[0] <= trie_phrases
    )


def test_rare_phrases_are_not_materialized_when_trie_is_full(spark, monkeypatch):
    written_dfs, original_stored = [], phrases.stored
    monkeypatch.setattr(
        phrases,
        "stored",
        lambda df: written_dfs.append(original_stored(df)) or written_dfs[-1],
    )
    # Synthetic data: 200,000 phrases that occur once, plus a few frequent ones.
    docs = [
        (" ".join(f"w{doc}x{word}" for word in range(500)) + " in new york city", "en")
        for doc in range(100)
    ]
    counts = phrases.find_frequent_phrases(
        create_small_table(spark, docs, DOCS_SCHEMA).repartition(2),
        30,
        4,
        trie_phrases=4,
    )
    expected = [
        {"lang": "en", "phrase": " ".join(key[1]), "n": n}
        for key, n in count_all_phrases(docs).items()
        if n >= 30
    ]
    assert_same_rows(counts, expected)
    assert (
        sum(
            Path.from_uri(file).stat().st_size
            for df in written_dfs
            for file in df.inputFiles()
        )
        < 50_000
    )


def test_counts_are_exact_with_bitmap_collisions_and_many_batches(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(phrases, "_MOST_BITMAP_BITS", 16)
    monkeypatch.setattr(phrases, "_NAMES_AT_ONCE", 10)
    counts = count_all_phrases(corpus).items()
    expected = [
        {"lang": lang, "phrase": " ".join(words), "n": n}
        for (lang, words), n in counts
        if n >= 4 or not words
    ]
    assert_same_rows(
        phrases.find_frequent_phrases(
            create_small_table(spark, corpus, DOCS_SCHEMA).repartition(3), 4, 4, 300
        ),
        expected,
    )


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_match_brute_force_reference(spark, corpus, top):
    docs = (
        add_conflicting_columns(create_small_table(spark, corpus, DOCS_SCHEMA))
        .selectExpr("*", "1 AS phrase", "2 AS n")
        .repartition(3)
    )
    assert_same_rows(
        find_collocations(docs, min_count=4, top=top),
        rank_collocations(count_all_phrases(corpus), 4, top),
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_leftmost_split(spark):
    scale = 10**18
    counts = {
        "": 9 * scale,
        "a": 5 * scale,
        "b": 6 * scale,
        "c": 5 * scale + 1,
        "a b": 2 * scale,
        "b c": 2 * scale,
    }
    counts |= {"a b c": 16 * scale // 10, "c a": 3 * scale - 1}
    counts_df = create_small_table(
        spark,
        [("en", *entry) for entry in counts.items()],
        "lang string, phrase string, n bigint",
    )
    expected = rank_collocations(
        {("en", tuple(phrase.split())): n for phrase, n in counts.items()}, 1, 9
    )
    assert [(row["phrase"], row["l"]) for row in expected] == [
        ("c a", 5 * scale + 1),
        ("a b c", 5 * scale),
    ]
    assert_same_rows(rank_phrases(counts_df, 9), expected)


def test_sample_collocations_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.top_collocations(spark, sample_dir),
        run_reference_sql(sample_dir, "top_collocations"),
    )
