"""Test the Jaccard similarity join and its helpers against brute-force pairwise comparison."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coverline.llm import jobs, linking
from coverline.llm.components import connected_components
from coverline.llm.divide_skip import InvertedIndex, divide_skip, merge_skip
from coverline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from coverline.operators import relational
from coverline.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_with_ids,
    prose,
    run_reference_sql,
    table,
    add_conflicting_columns,
    words,
)
from tests.support.tables import assert_same_rows, select_columns, collect_rows


def find_near_duplicates_brute_force(texts, shingle_size, threshold_percent):
    tokenized = [
        words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    component_ids, link_counts = list(range(len(texts))), Counter()
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_percent * len(shingle_sets[a] | shingle_sets[b]):
            link_counts.update((a, b))
            min_root, max_root = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_root if root == max_root else root for root in component_ids
            ]
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingle_sets[i]),
            "component_id": root,
            "n_links": link_counts[i],
        }
        for i, root in enumerate(component_ids)
    ]


def generate_near_duplicates(seed, length, count, edits):
    """Yield synthetic near-duplicates by substituting shared or copy-specific words and truncating some copies."""
    rng = random.Random(seed)
    for i in range(count):
        tokens = prose(seed, length).split()
        for _ in range(rng.randrange(edits + 1)):
            tokens[rng.randrange(length)] = rng.choice(
                ["swap", "SWAP", f"own{seed}x{i}"]
            )
        yield " ".join(
            tokens[: length - rng.choice([0, 0, rng.randrange(length // 4)])]
        )


@given(st.lists(st.sets(st.integers(0, 25), min_size=1), max_size=9), st.integers(1, 6))
def test_merge_skip_matches_counter(posting_lists, threshold):
    counts = Counter(itertools.chain(*posting_lists))
    actual = list(
        merge_skip([sorted(postings) for postings in posting_lists], threshold)
    )
    assert actual == sorted(item for item in counts.items() if item[1] >= threshold)


@pytest.mark.parametrize("threshold", [1, 290, 310, 600])
def test_divide_skip_finds_all_eligible_records_meeting_threshold(threshold):
    rng = np.random.default_rng(threshold)
    incidence = rng.random((600, 80)) < rng.random((600, 1))
    eligible = rng.random(80) < 0.8
    record_ids, counts = divide_skip(
        InvertedIndex(*np.nonzero(incidence), 80), np.arange(600), threshold, eligible
    )
    assert (
        record_ids.tolist()
        == np.flatnonzero(eligible & (incidence.sum(axis=0) >= threshold)).tolist()
    )
    assert counts.tolist() == incidence.sum(axis=0)[record_ids].tolist()


@pytest.mark.parametrize(
    "width, percent, count_links", [(4, 85, True), (2, 50, True), (4, 85, False)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, count_links
):
    chain_words = prose("chain", 400).split()
    unique_words = [f"t{i}" for i in range(103)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "One two",
            "one\tTWO",
            "two one",
            "École",
            "école",
            "one two three four",
            "one two three",
        ),
        *(" ".join(unique_words[:length]) for length in (103, 88, 74)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(
            f"{prose(length, length)} serial{number}"
            for length in (6, 60)
            for number in (1, 2, 3, 3)
        ),
        *generate_near_duplicates(1, 120, 90, edits=4),
        *generate_near_duplicates(2, 30, 40, edits=1),
        *generate_near_duplicates(3, 40_000, 3, edits=100),
        *(prose(seed, 60, vocabulary=3) for seed in range(30)),
    ]
    random.Random(0).shuffle(texts)
    actual = find_near_duplicates(
        create_docs_with_ids(spark, texts),
        width,
        percent,
        block_shingles=3000,
        count_links=count_links,
    )
    assert (
        actual.columns
        == ["doc_id", "n_shingles", "component_id"] + ["n_links"] * count_links
    )
    assert_same_rows(
        actual,
        select_columns(
            find_near_duplicates_brute_force(texts, width, percent), actual.columns
        ),
    )


def test_merges_components_across_distant_blocks(spark):
    texts = list(generate_near_duplicates(7, 100, 150, edits=6))
    actual = find_near_duplicates(
        create_docs_with_ids(spark, texts), 4, 85, block_shingles=200, count_links=False
    )
    assert_same_rows(
        actual,
        select_columns(
            find_near_duplicates_brute_force(texts, 4, 85),
            ["doc_id", "n_shingles", "component_id"],
        ),
    )


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    first = prose(1, 100)
    second = prose(2, 100)
    third = prose(3, 100)
    expected = [
        (1, first),
        (3, second),
        (3, "shorter"),
        (None, third),
        (5, None),
        (6, None),
        (6, None),
    ]
    duplicates = [
        (1, first),
        (2, first + " more"),
        (2, first + " more"),
        (None, first),
        (None, third),
    ]
    docs = add_conflicting_columns(table(spark, expected + duplicates))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(deduplicated)
    ) == Counter(expected)


def test_preserves_links_for_duplicate_and_null_ids(spark):
    short_text = prose(1, 50)
    long_text = prose(2, 100)
    other_text = prose(3, 100)
    rows = [
        (1, short_text),
        (1, long_text),
        (2, short_text),
        (None, long_text + " more"),
        (None, other_text),
        (None, other_text),
    ]
    actual = find_near_duplicates(table(spark, rows)).collect()
    expected = [
        (1, 46, 1, 1),
        (1, 96, 1, 1),
        (2, 46, 1, 1),
        (None, 97, 1, 1),
        *[(None, 96, None, 1)] * 2,
    ]
    assert Counter(actual) == Counter(expected)


def test_groups_templated_docs_without_enumerating_pairs(spark):
    templated_docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{prose(0, 40)} ', id DIV 2) AS text"
    )
    groups = (
        find_near_duplicates(templated_docs).groupBy("component_id", "n_links").count()
    )
    assert collect_rows(groups) == [
        {"component_id": 0, "n_links": 19_999, "count": 20_000}
    ]


def test_counts_clique_links_without_tile_search(spark, monkeypatch):
    def fail_on_search(tile, percent):
        raise AssertionError("a clique was searched")

    monkeypatch.setattr(linking, "search_tile", fail_on_search)
    original = prose(0, 300).split()
    edits = itertools.combinations(range(0, 300, 5), 2)
    texts = [
        " ".join(
            "swap" if i in edit_positions else word for i, word in enumerate(original)
        )
        for edit_positions in edits
    ]
    groups = (
        find_near_duplicates(create_docs_with_ids(spark, texts))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert collect_rows(groups) == [
        {"component_id": 0, "n_links": len(texts) - 1, "count": len(texts)}
    ]


def test_prunes_variants_just_below_threshold_before_tiling(spark, monkeypatch):
    def make_variant(seed):
        edit_positions = random.Random(seed).sample(range(5, 195, 5), 4)
        return " ".join(
            f"own{seed}" if i in edit_positions else f"w{i}" for i in range(200)
        )

    tile_row_counts, build_tiles = [], linking._tiles
    monkeypatch.setattr(
        linking,
        "_tiles",
        lambda *args: tile_row_counts.append(build_tiles(*args).count())
        or build_tiles(*args),
    )
    actual = find_near_duplicates(
        create_docs_with_ids(spark, map(make_variant, range(2000))), 4, 85
    )
    assert actual.filter("n_links > 0").isEmpty() and tile_row_counts == [0]


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(16)]
        + [(99, leaf) for leaf in range(50, 60)]
        + [(70, 70)]
    )
    roots = dict(
        connected_components(
            create_small_table(spark, edges, "a bigint, b bigint"), "a", "b"
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 17), 0) | dict.fromkeys(
        [*range(51, 60), 99], 50
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.near_duplicate_groups(spark, sample_dir),
        run_reference_sql(sample_dir, "near_duplicate_groups"),
    )
