"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, sanitise and tokenise.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages but the last preserve
their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverline.functions.sql import with_columns
from coverline.llm import bpe, contamination, near_duplicates, privacy, quality
from coverline.llm.tables import read, read_documents
from coverline.sources.store import TableStore
from coverline.sources.tables import get_table_fingerprint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality documents, using thresholds calibrated on ``labels``.

    Long texts are not truncated, duplicate rows get the same result, and a signal equal to its threshold passes.
    """
    return quality.filter_by_quality(docs, read(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (five-word shingle similarity of at least 80%).

    Long texts are not truncated. Identical rows are duplicates, null ids sort last, and texts with no words are kept.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept.

    Long texts are not truncated, duplicate rows get the same result, and thresholds are inclusive.
    """
    return contamination.drop_contaminated(
        docs, contamination.split_items(read(spark, sf_dir, "benchmark"))
    )


def sanitize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and terms that disclose it, then recompute ``n_chars``. All rows are kept and nulls are preserved.

    Long texts are not truncated, duplicate rows are masked identically, and the disclosure threshold is inclusive.
    """
    return with_columns(privacy.sanitize(docs), {"n_chars": "bigint(length(text))"})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document and return ``doc_id``, the round-trip decoded ``text``, ``n_tokens`` and ``ids``.

    Null text produces no tokens. Long texts are not truncated, and duplicate rows are kept.
    """
    encoded_df = bpe.encode(docs, bpe.Vocabulary.load(), round_trip=True)
    return encoded_df.selectExpr(
        "doc_id", "string(decoded) AS text", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", sanitize),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to Parquet.

    Results are committed to ``output`` by stage name, so an interrupted run resumes at the first incomplete stage.
    """
    store = TableStore(spark, output)
    docs = read_documents(spark, sf_dir)
    inputs = [
        sf_dir,
        *(
            get_table_fingerprint(spark, sf_dir, table)
            for table in ("documents", "labels", "benchmark")
        ),
    ]
    for name, stage in STAGES:
        if store.notes.get(name) != inputs:
            stage(spark, docs, sf_dir).write.parquet(store.new_location(name))
            store.notes[name] = inputs
            store.commit()
        docs = spark.read.parquet(store.location(name))
        inputs = [store.location(name)]
    return docs
