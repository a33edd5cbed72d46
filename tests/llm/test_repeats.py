"""Test repeated passage removal against a brute-force n-gram count."""

import itertools
from collections import Counter

import pytest

from coverline.llm import jobs
from coverline.llm.repeats import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    run_reference_sql,
    table,
    add_conflicting_columns,
    words,
)
from tests.support.tables import assert_same_rows


def find_repeats_brute_force(rows, width):
    tokenized_docs = [words(text) for _, text in rows]
    ngram_counts = Counter(
        tuple(tokens[i : i + width])
        for tokens in tokenized_docs
        for i in range(len(tokens) - width + 1)
    )
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        repeat_starts = [
            i
            for i in range(len(tokens) - width + 1)
            if ngram_counts[tuple(tokens[i : i + width])] > 1
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(width)
        }
        removed_spans = [
            list(span)
            for is_removed, span in itertools.groupby(
                range(len(tokens)), removed_positions.__contains__
            )
            if is_removed
        ]
        yield {
            "doc_id": doc_id,
            "n_words": len(tokens),
            "n_removed": len(removed_positions),
            "kept_text": " ".join(
                word for i, word in enumerate(tokens) if i not in removed_positions
            ),
            "removed": [i for span in removed_spans for i in span],
        }


@pytest.mark.parametrize("width", [2, 7, 35])
def test_remove_repeats_matches_brute_force(spark, width):
    passage = prose("passage", width)
    short_passage = prose("short", width - 1)
    long_doc_words = prose("long", 60_000).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{prose(seed, 40)}\n{shared}\t{prose(-seed, 40)}"
            for seed, shared in enumerate([passage, short_passage] * 2, 1)
        ),
        passage,
        passage.upper(),
        " ".join([prose("twice", 50), "between", prose("twice", 50)]),
        *(
            " ".join([word] * length)
            for word, length in (
                ("once", width),
                ("twice", width + 1),
                ("ab cd ef", 200),
            )
        ),
        *(
            " ".join(long_doc_words[start:end])
            for start, end in (
                (0, 60_000),
                (10, 90),
                (50, 130),
                (130, 180),
                (59_000, 60_000),
            )
        ),
        *(prose(seed, 80, vocabulary=3) for seed in range(12)),
    ]
    rows = [
        *enumerate(texts),
        (None, prose("a", 50)),
        (None, passage),
        (0, prose("b", 50)),
        *[(1, prose("c", 50))] * 2,
    ]
    result_df = remove_repeats(
        add_conflicting_columns(table(spark, rows)), width
    ).selectExpr(
        "* EXCEPT (removed)",
        "flatten(transform(removed, span -> sequence(span.start, span.end - 1))) AS removed",
    )
    assert_same_rows(result_df, list(find_repeats_brute_force(rows, width)))


def test_repeated_passages_job_matches_reference_sql_on_sample(spark, sample_dir):
    assert_same_rows(
        jobs.repeated_passages(spark, sample_dir),
        run_reference_sql(sample_dir, "repeated_passages"),
    )
