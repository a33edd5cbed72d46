"""Jobs that run each corpus operator on the tables in a data directory and report results per document or page."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coverline.functions.sql import with_columns, each, literal
from coverline.llm import (
    bpe,
    contamination,
    language,
    licenses,
    main_text,
    privacy,
    quality,
    repeats,
    sharding,
)
from coverline.llm.collocations import find_collocations
from coverline.llm.filter_audit import audit_filters
from coverline.llm.near_duplicates import find_near_duplicates
from coverline.llm.packing import split_into_pieces, assign_to_sequences
from coverline.llm.tables import make_batch_udf, read, read_documents
from coverline.llm.token_ids import with_token_ids
from coverline.operators.relational import repartition_if_small
from coverline.workspace import stored


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it passes rules calibrated on ``labels``."""
    quality_df = quality.evaluate_quality(
        read_documents(spark, data_dir), read(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = "array_join(failed_rules, ',') AS failed_rules"
    return quality_df.selectExpr(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Return each document's shingle count, near-duplicate group and link count."""
    return find_near_duplicates(read_documents(spark, data_dir), shingle_words, percent)


def repeated_passages(
    spark: SparkSession, data_dir: str, window_words: int = 35
) -> DataFrame:
    """Remove repeated passages and return each document's removed word count and a hash of the remaining text."""
    deduplicated_df = repeats.remove_repeats(
        read_documents(spark, data_dir), window_words
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% of the documents out of training to measure accuracy.

    Rows with a null ID are never held out.
    """
    docs = with_columns(
        read_documents(spark, data_dir),
        {"held_out": "crc32(binary(string(doc_id))) % 5 <=> 0"},
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, their most restrictive category and the notice spans."""
    spans_expr = each(
        "notices",
        lambda notice: f"concat_ws(':', {notice}.license, {notice}.start, {notice}.end)",
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(notices)) AS n_notices",
        "array_join(sort_array(array_distinct(notices.license)), ',') AS licenses",
        "license_category",
        "array_max(notices.coverage) AS coverage",
        f"array_join({spans_expr}, ',') AS spans",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded bytes."""
    decoded_df = bpe.encode(
        read_documents(spark, data_dir), bpe.Vocabulary.load(ranks), round_trip=True
    )
    return decoded_df.withColumn(
        "ids_sha256", make_batch_udf(spark, _hash_token_ids, "string")("ids")
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, the detected spans and the redacted text."""

    def format_spans(spans: str) -> str:
        span_strings = each(
            spans, lambda span: f"concat_ws(':', {span}.kind, {span}.start, {span}.end)"
        )
        return f"array_join({span_strings}, ',')"

    kinds = [recognizer.kind for recognizer in privacy.DEFAULT_RECOGNIZERS]
    entity_spans = f"filter(spans, span -> span.kind != {literal(privacy.TERM_KIND)})"
    return privacy.find_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = {literal(kind)}))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(entity_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "coalesce(sanitized_text, '') AS sanitized_text",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page in the ``pages`` table."""
    pages = main_text.with_main_text(
        repartition_if_small(read(spark, data_dir, "pages"), "page_id")
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its assignment if one more shard were added."""
    content = "binary(coalesce(text, ''))"
    records = read(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"octet_length({content}) + 1L AS size",
        f"crc32({content}) AS text_crc32",
        "'key' AS law",
    )
    sharded_df = stored(
        sharding.with_shard(records, "doc_id", sharding.equal_weights(shards))
    )
    manifest_df = sharding.with_slot(
        sharded_df, ["doc_id", "size", "text_crc32"], shards
    )
    return sharding.with_shard(
        manifest_df, "doc_id", sharding.equal_weights(shards + 1), "grown_shard"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with ``benchmark`` items and report the item IDs and maximum overlap."""
    items = contamination.split_items(read(spark, data_dir, "benchmark"))
    metrics = ("score", "question_overlap", "answer_overlap")
    return contamination.with_leaks(read_documents(spark, data_dir), items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS item_ids",
        *(f"coalesce(array_max(leaks.{name}), 0D) AS {name}" for name in metrics),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each step removes and how much good text is lost, per source and ordering of the five filters."""
    return audit_filters(
        read_documents(spark, data_dir), read(spark, data_dir, "labels")
    )


def top_collocations(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 30,
    max_words: int = 4,
    top: int = 2000,
) -> DataFrame:
    """Return the highest-scoring collocations per language, with the counts used to score them."""
    return find_collocations(read_documents(spark, data_dir), min_count, max_words, top)


def packing_manifest(
    spark: SparkSession, data_dir: str, window: int = 4096, tokenizer: str | None = None
) -> DataFrame:
    """Return each tokenized document chunk with its token ID checksum and position in the training sequences."""
    chunks = split_into_pieces(
        with_token_ids(read_documents(spark, data_dir), tokenizer), window
    )
    return assign_to_sequences(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        ),
        window,
    )


def _hash_token_ids(ids: pa.Array) -> pa.Array:
    """Return the SHA-256 of each token ID list, serialized as little-endian unsigned 32-bit integers."""
    id_lists = np.split(
        ids.flatten().to_numpy().astype("<u4"),
        np.cumsum(ids.value_lengths().to_numpy()),
    )[:-1]
    return pa.array(
        [hashlib.sha256(token_ids).hexdigest() for token_ids in id_lists], pa.string()
    )
