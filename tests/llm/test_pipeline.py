"""End-to-end pipeline tests on a synthetic corpus, plus smoke tests for every job on empty tables."""

import inspect

import pytest

import corpus_pipeline
from coverline.llm import jobs
from coverline.session import run_concurrently
from coverline.sources.tables import create_small_table
from coverline.workspace import stored
from tests.llm.support import EDGE_CASE_TEXTS, prose, add_conflicting_columns
from tests.support.tables import collect_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def write_corpus(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        create_small_table(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_item = prose("item", 30)
    long_text = prose("long", 50_000)
    clean = {i: prose(i, 60) for i in range(100, 500)} | {
        None: prose("no id", 40),
        7: long_text,
    }
    low_quality = {i: prose(i, 60).replace(" ", "### ") for i in range(10, 20)} | dict(
        enumerate(EDGE_CASE_TEXTS, 20)
    )
    # The duplicate with the lowest ID fails the quality filter, so deduplication must keep the next one.
    duplicates = {
        1: prose(1, 200) + " " + "#" * 900,
        2: prose(1, 200),
        3: prose(1, 200) + " more",
        4: prose(1, 200),
    }
    contaminated_or_pii = {
        5: f"{prose(5, 50)} {benchmark_item}",
        6: f"{prose(6, 50)} kim@example.org",
    }
    texts = clean | low_quality | duplicates | contaminated_or_pii
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, None, None)
            for doc_id, text in [*texts.items(), (7, long_text)]
        ],
        labels=[(doc_id, int(doc_id in clean), None) for doc_id in clean | low_quality],
        benchmark=[(1, benchmark_item), (None, None)],
    )

    docs = add_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    expected_dtypes = docs.dtypes
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{1, *low_quality}, {3, 4}, {5}, set()]
    ):
        docs, remaining_ids = (
            stored(stage(spark, docs, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert (
            docs.dtypes == expected_dtypes
            and {row["doc_id"] for row in collect_rows(docs)} == remaining_ids
        )
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    tokenized_rows = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    expected = clean | {2: duplicates[2], 6: f"{prose(6, 50)} [EMAIL]"}
    assert (
        len(tokenized_rows) == len(expected)
        and {row["doc_id"]: row["text"] for row in tokenized_rows} == expected
    )
    assert all(row["n_tokens"] == len(row["ids"]) > 0 for row in tokenized_rows)


def test_run_resumes_from_interrupted_stage(spark, tmp_path, monkeypatch):
    calls = []

    def flaky_stage(spark, docs, data_dir):
        calls.append(docs.first().text)
        if len(calls) == 2:
            raise InterruptedError
        return docs.selectExpr("doc_id", "text || '+' AS text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    data_dir = write_corpus(spark, tmp_path, documents=[(1, "a", None, None, None)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    assert corpus_pipeline.run(
        spark, data_dir, f"{data_dir}/out"
    ).first().text == "a++" and calls == ["a", "a+", "a+"]


@pytest.mark.parametrize("rows", [0, 1])
def test_all_jobs_handle_empty_tables_and_null_values(spark, tmp_path, rows):
    tables = {
        name: [(1, *[None] * schema.count(","))] * rows
        for name, schema in SCHEMAS.items()
    }
    data_dir = write_corpus(spark, tmp_path, **tables)
    public_functions = [
        job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_")
    ]
    all_jobs = [job for job in public_functions if job.__module__ == jobs.__name__] + [
        corpus_pipeline.run
    ]
    row_counts = run_concurrently(
        spark, lambda job: len(job(spark, data_dir).collect()), all_jobs
    )
    expected_overrides = {
        "filter_interactions": 600 * rows,
        "top_collocations": 0,
        "run": 0,
    }
    assert len(row_counts) == 14 and row_counts == [
        expected_overrides.get(job.__name__, rows) for job in all_jobs
    ]
