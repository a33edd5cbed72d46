"""Synthetic documents and helpers for the corpus tests, including edge cases that every operator must handle."""

import random
import re

from coverline.llm import plain_sql
from coverline.sources.tables import create_small_table
from tests.support.tables import run_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a\x00b \x1c c d e",
    "😀 İß ǅ é ﻿",
    "y" * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_row",
    "_key",
    "digest",
    "spans",
    "leaks",
    "stratum",
    "n_words",
    "kept",
    "count",
    "stays",
    "odd `name.",
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, length, vocabulary=5000):
    """Generate a text of ``length`` random alphabetic words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(length)
    )


def table(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_small_table(spark, rows, "doc_id bigint, text string").repartition(3)


def create_docs_with_ids(spark, texts):
    return table(spark, list(enumerate(texts)))


def add_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS),
    )


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def run_reference_sql(data_dir, job_name):
    return run_sql(data_dir, plain_sql.get_job_sql(job_name))


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
