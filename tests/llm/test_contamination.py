"""Tests for benchmark contamination detection, using brute-force scoring and a synthetic benchmark."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from coverline.llm import jobs
from coverline.llm.contamination import (
    SearchConfig,
    drop_contaminated,
    split_items,
    with_leaks,
)
from coverline.llm.wand import ImpactIndex
from coverline.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_docs_with_ids,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("block", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [0.01, 1.5, 3.0, 50.0])
def test_block_max_wand_matches_brute_force(block, threshold):
    rng = np.random.default_rng(block)
    impacts = rng.random((30, 400)) ** 4 * (
        rng.random((30, 400)) < rng.random((30, 1)) + 0.02
    )
    index = ImpactIndex.of(*np.nonzero(impacts), impacts[impacts > 0], block)
    scores = impacts[:20].sum(axis=0)
    expected = {
        item_id: score for item_id, score in enumerate(scores) if score >= threshold
    }
    assert dict(index.search(range(20), threshold)) == pytest.approx(expected)


@pytest.mark.parametrize("width, vocabulary", [(1, 60), (2, 7)])
def test_scores_match_brute_force_bm25(spark, width, vocabulary):
    def extract_ngrams(text):
        return list(zip(*(text.split()[i:] for i in range(width))))

    items = [prose(i, 5 + i, vocabulary) for i in range(25)]
    texts = [prose(-i, 9 * i, vocabulary) for i in range(1, 15)]
    term_counts = [Counter(extract_ngrams(item)) for item in items]
    doc_freq = Counter(term for item in term_counts for term in item)
    avg_length = np.mean([item.total() for item in term_counts])

    def score_passage(passage, item):
        norm = 1.2 * (0.25 + 0.75 * item.total() / avg_length)
        impacts = {
            term: math.log(26 / (doc_freq[term] + 0.5)) * tf * 2.2 / (tf + norm)
            for term, tf in item.items()
        }
        return (
            sum(impacts.get(term, 0) for term in set(passage))
            / sum(impacts.values())
            / min(1, 10 / item.total())
        )

    config = SearchConfig(
        width, 24, 10, min_score=0.61, min_overlap=0.0, min_words=0, part_phrases=200
    )
    benchmark = create_small_table(
        spark, [(i, item, None) for i, item in enumerate(items)], ITEMS_SCHEMA
    )
    actual = collect_by_doc_id(
        with_leaks(create_docs_with_ids(spark, texts), benchmark, config)
    )
    for doc_id, ngrams in enumerate(map(extract_ngrams, texts)):
        best_scores = [
            max(
                score_passage(ngrams[start : start + 24], item)
                for start in range(0, len(ngrams), 14)
            )
            for item in term_counts
        ]
        expected = {
            item_id: score for item_id, score in enumerate(best_scores) if score >= 0.61
        }
        assert {
            leak["item_id"]: leak["score"] for leak in actual[doc_id]["leaks"]
        } == pytest.approx(expected)
    assert 20 < sum(len(row["leaks"]) for row in actual.values()) < 300


def test_verifies_question_and_answer_overlap(spark):
    question = prose("question", 30)
    answer = prose("answer", 10)
    long_question = prose("long", 900)
    question_words = question.split()
    rows = [
        *[(1, question + "?", answer)] * 2,
        (None, long_question, None),
        (3, None, None),
        (4, "a", "b"),
    ]
    cases = {
        f"{question.upper()}!!\n{answer}": [(1, 1.0, 1.0, 40)],
        question: [(1, 1.0, 0.0, 30)],
        answer: [(1, 0.0, 1.0, 10)],
        " ".join(
            "edit" if i % 10 == 4 else word for i, word in enumerate(question_words)
        ): [(1, 0.9, 0.0, 9)],
        " ".join(question_words[:15]): [(1, 0.5, 0.0, 15)],
        long_question: [(None, 1.0, None, 900)],
        " ".join(question_words[:12]): [],
        " ".join(question_words[::-1]): [],
    }
    texts = [
        f"{prose(i, 70 + 20_000 * (i == 0))} {text} {prose(-1 - i, 50)}"
        for i, text in enumerate(cases)
    ]
    actual = collect_by_doc_id(
        with_leaks(
            add_conflicting_columns(create_docs_with_ids(spark, texts)),
            create_small_table(spark, rows, ITEMS_SCHEMA),
        )
    )
    fields = ("item_id", "question_overlap", "answer_overlap", "longest_run")
    leaks = [
        [tuple(leak[name] for name in fields) for leak in actual[doc_id]["leaks"]]
        for doc_id in range(len(cases))
    ]
    assert leaks == list(cases.values())


def test_short_and_cjk_items_match_only_when_quoted(spark):
    rows = [
        (1, "Define entropy", None),
        (2, "What is it?", ""),
        (3, "中国的首都是哪里？", "北京"),
        (4, "Mitosis", None),
    ]
    cases = {
        f"{prose(0, 200)} Define entropy {prose(1, 9)}": [1],
        "Task: DEFINE  ENTROPY.": [1],
        "and so we define entropy as": [],
        'He said "what is it" and left': [2],
        "and what is it that you want": [],
        "今天的考试题目中国的首都是哪里？北京是正确答案": [3],
        "中国的首都很大": [],
        "Answers\nmitosis\n": [4],
        "Mitosis takes an hour": [],
    }
    actual = collect_by_doc_id(
        with_leaks(
            create_docs_with_ids(spark, cases),
            create_small_table(spark, rows, ITEMS_SCHEMA),
        )
    )
    assert [
        [leak["item_id"] for leak in actual[doc_id]["leaks"]]
        for doc_id in range(len(cases))
    ] == list(cases.values())


def test_thresholds_are_inclusive(spark):
    item_words = prose("item", 40).split()
    texts = [
        " ".join(item_words[:13]),
        " ".join(item_words[:12]),
        " x ".join(
            map(" ".join, (item_words[:10], item_words[12:21], item_words[23:32]))
        ),
    ]
    texts.append(texts[-1].rpartition(" ")[0])
    actual = collect_by_doc_id(
        with_leaks(
            create_docs_with_ids(spark, texts),
            create_small_table(spark, [(1, " ".join(item_words), None)], ITEMS_SCHEMA),
        )
    )
    assert [len(actual[doc_id]["leaks"]) for doc_id in range(4)] == [1, 0, 1, 0]


def test_drop_contaminated_handles_edge_cases_and_passage_boundaries(spark):
    item = prose("item", 9)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (1, "clean"),
        (1, "clean"),
    ]
    docs = add_conflicting_columns(
        table(
            spark,
            [
                *clean_rows,
                (None, item),
                *((1, f"{prose(offset, offset)} {item}") for offset in range(260)),
            ],
        )
    )
    decontaminated = drop_contaminated(
        docs, create_small_table(spark, [(1, item, "")], ITEMS_SCHEMA)
    )
    assert_same_rows(decontaminated, add_conflicting_columns(table(spark, clean_rows)))
    assert (
        drop_contaminated(docs, create_small_table(spark, [], ITEMS_SCHEMA)).count()
        == docs.count()
    )


def test_splits_item_text_into_question_and_answer(spark):
    cases = {
        "A b. Why? C. D.": ("A b. Why?", "C. D."),
        "A. B.\nC d.": ("A. B.", "C d."),
        "A b.": ("A b.", ""),
    }
    actual = split_items(
        create_small_table(spark, enumerate([*cases, None]), "item_id int, text string")
    ).orderBy("item_id")
    assert [row[1:] for row in actual.collect()] == [*cases.values(), (None, None)]


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = {
        str(item["item_id"]): normalize(item["text"])
        for item in read_rows(sample_dir, "benchmark")
    }
    actual = collect_by_doc_id(jobs.benchmark_leaks(spark, sample_dir))
    for doc in read_rows(sample_dir, "documents"):
        text = normalize(doc["text"])
        assert actual[doc["doc_id"]]["item_ids"] == ",".join(
            item_id for item_id, item in items.items() if item in text
        )
