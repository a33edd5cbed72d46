"""Test the byte transducer against string methods and the filter audit against a brute-force reference."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coverline.llm import jobs
from coverline.llm.filter_audit import audit_filters
from coverline.llm.transducer import ByteSpans, count_distinct, measure_texts
from coverline.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    run_reference_sql,
    add_conflicting_columns,
    words,
)
from tests.support.tables import assert_same_rows, collect_rows

DOCS = "doc_id bigint, text string, source string"
LABELS = "doc_id bigint, quality int, toxic int"


def measured(text):
    return {
        "n_words": len(words(text)),
        "n_distinct_words": len(set(words(text))),
        "n_code_points": len(text),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_symbols": len(re.findall("[#$%&*|]", text)),
    }


def audit_filter_permutations(docs, labels):
    docs_by_source = defaultdict(list)
    for doc_id, text, source in docs:
        n_words, n_distinct, n_code_points, n_capitals, n_symbols = measured(
            text or ""
        ).values()
        same_text_ids = [
            other_id
            for other_id, other_text, _ in docs
            if (other_text or "") == (text or "") and None not in (other_id, doc_id)
        ]
        failure_flags = [
            n_words < 200,
            2 * n_distinct < n_words,
            50 * n_capitals > n_code_points,
            n_symbols,
        ]
        failed_filters = set(
            itertools.compress(
                "ABCDE",
                [*failure_flags, any(other_id < doc_id for other_id in same_text_ids)],
            )
        )
        doc_labels = [
            label for label in labels if label[0] == doc_id and doc_id is not None
        ]
        docs_by_source[source or ""].append(
            (
                failed_filters,
                any(label[1] == 1 for label in doc_labels),
                any(label[2] == 1 for label in doc_labels),
            )
        )

    rows, shapley_totals = [], Counter()
    for (part, part_docs), order in itertools.product(
        docs_by_source.items(), itertools.permutations("ABCDE")
    ):
        remaining = part_docs
        for step, filter_id in enumerate(order, start=1):
            removed, remaining = [doc for doc in remaining if filter_id in doc[0]], [
                doc for doc in remaining if filter_id not in doc[0]
            ]
            shapley_totals[part, filter_id] += len(removed)
            rows.append(
                {
                    "part": part,
                    "filter_order": "".join(order),
                    "step": step,
                    "kept": len(remaining),
                    "removed": len(removed),
                    "redundant": sum(filter_id in doc[0] for doc in part_docs)
                    - len(removed),
                    "unique_fails": sum(doc[0] == {filter_id} for doc in part_docs),
                    "good_lost": sum(doc[1] for doc in removed),
                    "toxic_lost": sum(doc[2] for doc in removed),
                }
            )
    return [
        row
        | {"shapley": shapley_totals[row["part"], row["filter_order"][row["step"] - 1]]}
        for row in rows
    ]


@given(
    st.lists(st.text("aaab \n\0Z#é語😀\x1c\x85", max_size=60) | st.text(), max_size=5)
)
def test_transducer_metrics_match_string_methods(texts):
    assert measure_texts(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).to_pylist() == list(map(measured, texts))


def test_count_distinct_handles_hash_collisions():
    groups = [
        [b"a", b"a\0", b"a", b"12345678", b"123456789", b"12345678x", b"123456789"],
        [],
        [b"a", b"b", b"a"],
    ]
    lengths = np.array([len(word) for group in groups for word in group])
    spans = ByteSpans(
        np.frombuffer(b"".join(itertools.chain(*groups)), np.uint8),
        lengths.cumsum() - lengths,
        lengths,
    )
    assert count_distinct(
        spans, np.full(10, 2**32 - 1), np.array([7, 0, 3])
    ).tolist() == [5, 0, 2]


def test_audit_matches_brute_force_for_all_filter_orders(spark):
    rng = random.Random(0)
    unique_text = " ".join(f"w{i}" for i in range(100))
    boundary_texts = [
        prose(1, 199),
        prose(1, 200),
        f"{unique_text} {unique_text}",
        f"{unique_text} {unique_text} w1",
        "A" + "é" * 49,
        "A" + "é" * 48,
    ]
    mixed_texts = [
        apply_case(prose(seed, length, vocabulary)) + suffix
        for seed, (length, vocabulary, apply_case, suffix) in enumerate(
            itertools.product((30, 300), (5, 5000), (str.lower, str.title), ("", " |"))
        )
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *mixed_texts,
        *rng.choices(mixed_texts, k=30),
        prose("long", 200_000),
    ]
    docs = [
        (doc_id, text, rng.choice(["web", "web", "news", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    docs += [
        docs[9],
        docs[9],
        (None, mixed_texts[0], "web"),
        (None, "first", "lone"),
        (500, "first", "lone"),
    ]
    labels = [
        (rng.choice([*range(60), None]), *rng.choices([0, 1, None], k=2))
        for _ in range(90)
    ]
    docs_df = add_conflicting_columns(create_small_table(spark, docs, DOCS)).selectExpr(
        "*", "1 AS part", "2 AS failed", "3 AS measures"
    )
    actual = audit_filters(
        docs_df.repartition(3),
        add_conflicting_columns(create_small_table(spark, labels, LABELS)),
    )
    assert_same_rows(actual, audit_filter_permutations(docs, labels))


def test_supports_custom_filters_and_grouping_column(spark):
    rows = [(1, "a A", "en"), (2, "b", "en"), (3, "c c", "en")]
    docs = create_small_table(spark, rows, "doc_id int, text string, lang string")
    labels = create_small_table(spark, [], LABELS)
    actual = collect_rows(
        audit_filters(
            docs, labels, {"L": "n_words > 1", "U": "n_capitals > 0"}, part="lang"
        )
    )
    removed = {
        (row["filter_order"], row["step"]): (row["removed"], row["shapley"])
        for row in actual
    }
    assert removed == {
        ("LU", 1): (2, 3),
        ("LU", 2): (0, 1),
        ("UL", 1): (1, 1),
        ("UL", 2): (1, 3),
    }
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(docs, labels, {"long": "n_words > 1"})


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.filter_interactions(spark, sample_dir),
        run_reference_sql(sample_dir, "filter_interactions"),
    )
