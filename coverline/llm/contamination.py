"""Detect benchmark contamination in training documents using BM25 retrieval and overlap verification.

Spark builds a BM25 index of the benchmark items. Its terms are *phrases*: word n-grams that ignore case and punctuation
and are a much stronger signal of copying than single words. Every passage of every document is a query, and block-max
WAND retrieves all items that meet the score threshold. Each candidate's question and answer are then checked for word
overlap with the text around the passage.

An item shorter than a phrase is indexed as a single term. Short items can match by chance, so they only count when
quoted: either verbatim or as a standalone sentence.

The index is broadcast in size-bounded partitions, one per scan. With multiple partitions, each scan stores only the
leaks it finds.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from coverline.functions.sql import aggregate, with_columns, literal
from coverline.llm.tables import (
    map_batches,
    pack_rows,
    make_batch_udf,
    to_valid_utf8,
    unpack_rows,
)
from coverline.llm.wand import ImpactIndex
from coverline.llm.words import (
    HashedTokens,
    to_list_array,
    sizes_to_offsets,
    hash_terms,
)
from coverline.operators.relational import broadcast_if_small, lookup_join
from coverline.workspace import stored

_SENTENCE_DELIMITERS = '\n.:!?"“”。：！？'


@dataclass(frozen=True)
class SearchConfig:
    """Settings for retrieving and verifying benchmark items.

    ``phrase_words``     Words per index term (n-gram size); 1 gives standard unigram BM25.
    ``passage_phrases``  Query length in phrases. Adjacent passages overlap by ``overlap_phrases``.
    ``min_score``        Retrieval threshold, as a fraction of an item's score against itself. For longer items that
                         score is scaled to ``overlap_phrases`` phrases, since that many always fit in one passage.
    ``min_overlap``      Minimum fraction of words that must match in the question, the answer or the whole item.
    ``min_words``        Minimum matched words for a question or answer alone to count as a leak. Items with fewer
                         words only count when quoted.
    ``min_run``          Number of consecutive matched words that counts as a leak regardless of item length.
    ``part_phrases``     Size of the index partition a task holds in memory at a time. Does not affect the result.
    """

    phrase_words: int = 3
    passage_phrases: int = 128
    overlap_phrases: int = 32
    k1: float = 1.2
    b: float = 0.75
    min_score: float = 0.15
    min_overlap: float = 0.7
    min_words: int = 8
    min_run: int = 13
    part_phrases: int = 500_000

    def __post_init__(self):
        if (
            self.phrase_words < 1
            or self.min_score <= 0
            or not 0 < 2 * self.overlap_phrases <= self.passage_phrases
        ):
            raise ValueError(
                "a search needs phrases, a positive threshold and passages that overlap by at most half"
            )


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer``, keeping ``item_id``.

    The answer is the text after the last question mark, falling back to the last sentence. A single-sentence item is
    treated as a question with an empty answer.
    """
    prefix_template = r"nullif(regexp_extract(text, r'(?s)^(.*{})\s+\S', 1), '')"
    question_expr = f"coalesce({prefix_template.format('[?]')}, {prefix_template.format('[.!:]')}, text)"
    with_question = benchmark.selectExpr(
        "item_id", "text", f"{question_expr} AS question"
    )
    return with_question.selectExpr(
        "item_id", "question", "substring(text, length(question) + 2) AS answer"
    )


def with_leaks(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add or replace ``leaks``, the benchmark items found anywhere in each row's ``text``, sorted by id.

    ``items`` must have ``item_id``, ``question`` and ``answer``. Each leak holds the item id, its best ``score``, the
    fractions ``question_overlap`` and ``answer_overlap`` (null if that field has no words) and the ``longest_run`` of
    matched words. Thresholds are inclusive.

    Null and empty texts have no leaks, and items without a letter or digit never match. Items are deduplicated, and
    their ids may be null. Each row is searched independently. Empty input produces empty output, and an empty benchmark
    produces no leaks.
    """
    return unpack_rows(
        _detect_leaks(docs, items, config), {"leaks": "sort_array(leaks)"}
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows in which :func:`with_leaks` finds a leak, leaving all columns unchanged."""
    return unpack_rows(_detect_leaks(docs, items, config).where("size(leaks) = 0"))


def _detect_leaks(docs: DataFrame, items: DataFrame, config: SearchConfig) -> DataFrame:
    metric_fields = "score: double, question_overlap: double, answer_overlap: double, longest_run: int"
    leaks_ddl = f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, {metric_fields}>>"
    return_type = to_arrow_type(DataType.fromDDL(leaks_ddl))

    def with_partition_leaks(df: DataFrame, partition: pa.Table) -> DataFrame:
        broadcast_partition = docs.sparkSession.sparkContext.broadcast(partition)
        indexes = []

        def scan(texts: pa.Array) -> pa.Array:
            indexes[:] = indexes or _BenchmarkIndex.by_width(broadcast_partition.value)
            return pa.array(_find_batch_leaks(indexes, config, texts), return_type)

        return df.withColumn(
            "leaks", make_batch_udf(docs.sparkSession, scan, leaks_ddl)("text")
        )

    n_partitions, partitions = _build_index_partitions(items, config)
    texts, empty = (
        pack_rows(docs, f"{to_valid_utf8()} AS text"),
        f"CAST(array() AS {leaks_ddl})",
    )
    if n_partitions <= 1:
        return (
            with_partition_leaks(texts, next(partitions))
            if n_partitions
            else with_columns(texts, {"leaks": empty})
        )
    rows = stored(pack_rows(docs, "monotonically_increasing_id() AS row_no"))
    texts = with_columns(
        rows.selectExpr("row_no", "_row.text"), {"text": to_valid_utf8()}
    )
    leaks = (
        stored(
            with_partition_leaks(texts, p).selectExpr(
                "row_no", "explode(leaks) AS leak"
            )
        )
        for p in partitions
    )
    hits = stored(
        aggregate(
            functools.reduce(DataFrame.union, leaks),
            ["row_no"],
            {"leaks": "collect_list(leak)"},
        )
    )
    return with_columns(
        rows.join(broadcast_if_small(hits), "row_no", "left"),
        {"leaks": f"coalesce(leaks, {empty})"},
    )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """An index of items whose phrases have ``width`` words, plus the rows and phrases needed for verification."""

    width: int
    index: ImpactIndex
    items: pa.Table
    phrases: HashedTokens

    @classmethod
    def by_width(cls, partition: pa.Table) -> list[_BenchmarkIndex]:
        widths = partition["width"].to_numpy()
        return [
            cls.of(int(width), partition.filter(widths == width).combine_chunks())
            for width in np.unique(widths)
        ]

    @classmethod
    def of(cls, width: int, items: pa.Table) -> _BenchmarkIndex:
        postings, phrases = (
            items[name].combine_chunks() for name in ("postings", "phrases")
        )
        terms, impacts = (
            postings.flatten().field(name).to_numpy() for name in ("phrase", "impact")
        )
        item_indices = np.repeat(
            np.arange(len(items)), postings.value_lengths().to_numpy()
        )
        hashed = HashedTokens(
            phrases.flatten().to_numpy(),
            sizes_to_offsets(phrases.value_lengths().to_numpy()),
        )
        return cls(width, ImpactIndex.of(terms, item_indices, impacts), items, hashed)


def _build_index_partitions(
    items: DataFrame, config: SearchConfig
) -> tuple[int, Iterator[pa.Table]]:
    """Build the BM25 index and return the partition count and an iterator over the partitions.

    Each partition holds about ``part_phrases`` phrases. Statistics are computed over the whole benchmark.
    """
    tokenized = stored(
        with_columns(
            _extract_item_phrases(items, config),
            {"item": "monotonically_increasing_id()"},
        )
    )
    n_items, n_phrases = tokenized.selectExpr("count(*)", "sum(size(phrases))").first()
    if not n_items:
        return 0, iter(())
    occurrences = tokenized.selectExpr(
        "item", "size(phrases) AS length", "explode(phrases) AS phrase"
    )
    postings = aggregate(occurrences, occurrences.columns, {"tf": "count(*)"})
    term_stats = lookup_join(
        postings, aggregate(postings, ["phrase"], {"df": "count(*)"}), ["phrase"]
    )
    k1, b = literal(config.k1), literal(config.b)
    saturation = f"tf * ({k1} + 1) / (tf + {k1} * (1 - {b} + {b} * length / {literal(n_phrases / n_items)}))"
    scored = with_columns(
        term_stats,
        {"bm25": f"ln(1 + ({n_items} - df + 0.5D) / (df + 0.5D)) * {saturation}"},
    )
    normalizer = f"sum(bm25) * least(1, {config.overlap_phrases} / max(length))"
    item_scores = aggregate(
        scored,
        ["item"],
        {"scores": "collect_list(struct(phrase, bm25))", "unit": normalizer},
    )
    impacts = "transform(scores, score -> named_struct('phrase', score.phrase, 'impact', score.bm25 / unit))"
    n_partitions = -(-n_phrases // config.part_phrases)
    indexed = item_scores.selectExpr(
        "item",
        f"{impacts} AS postings",
        f"pmod(xxhash64(item), {n_partitions}) AS part",
    )
    indexed = stored(indexed.join(tokenized, "item"), split_by=["part"])
    return n_partitions, (
        indexed.where(f"part = {partition_id}").toArrow()
        for partition_id in range(n_partitions)
    )


def _extract_item_phrases(items: DataFrame, config: SearchConfig) -> DataFrame:
    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = hash_terms(batch["text"])
            widths = np.minimum(terms.sizes, config.phrase_words)
            for width in set(widths.tolist()) - {0}:
                phrases = terms.windows(width)
                columns = {
                    "item_id": batch["item_id"],
                    "short_text": pc.if_else(
                        terms.sizes < config.min_words, batch["text"], None
                    ),
                    "question_words": hash_terms(batch["question"]).sizes,
                    "width": widths,
                    "phrases": to_list_array(
                        phrases.values.view(np.int64), phrases.bounds
                    ),
                }
                yield pa.record_batch(columns).filter(widths == width)

    question = to_valid_utf8("question")
    answer = to_valid_utf8("answer")
    texts = items.selectExpr(
        "item_id", f"{question} AS question", f"{question} || ' ' || {answer} AS text"
    ).distinct()
    fields = (
        "short_text string, question_words bigint, width bigint, phrases array<bigint>"
    )
    return map_batches(
        texts,
        extract_phrases,
        f"item_id {items.schema['item_id'].dataType.simpleString()}, {fields}",
    )


def _find_batch_leaks(
    indexes: list[_BenchmarkIndex], config: SearchConfig, texts: pa.Array
) -> list[list[dict]]:
    terms = hash_terms(texts)
    best_leaks: list[dict] = [{} for _ in range(len(texts))]
    is_quoted = functools.cache(
        lambda item_text, row: _is_quoted(item_text, texts[row].as_py())
    )
    for shard in indexes:
        phrases = terms.windows(shard.width)
        ids, short_texts, question_words = (
            shard.items[name] for name in ("item_id", "short_text", "question_words")
        )
        for row, start, term_ids in _generate_passage_queries(
            phrases, shard.index, config
        ):
            doc_phrases = phrases.values.view(np.int64)[
                phrases.bounds[row] : phrases.bounds[row + 1]
            ]
            for item, score in shard.index.search(term_ids, config.min_score):
                item_phrases = shard.phrases.values[
                    shard.phrases.bounds[item] : shard.phrases.bounds[item + 1]
                ]
                context = doc_phrases[
                    max(0, start - len(item_phrases)) : start
                    + config.passage_phrases
                    + len(item_phrases)
                ]
                quoted = short_texts[item].is_valid and is_quoted(
                    short_texts[item].as_py(), row
                )
                leak = _verify_overlap(
                    np.isin(item_phrases, context),
                    shard.width,
                    question_words[item].as_py(),
                    quoted,
                    config,
                )
                if (
                    leak
                    and round(score, 9)
                    > best_leaks[row].get((shard.width, item), {"score": 0})["score"]
                ):
                    best_leaks[row][shard.width, item] = {
                        "item_id": ids[item].as_py(),
                        "score": round(score, 9),
                        **leak,
                    }
    return [list(leaks.values()) for leaks in best_leaks]


def _is_quoted(item: str, text: str) -> bool:
    """Return whether ``text`` contains ``item`` as a standalone sentence or as a verbatim match.

    Verbatim matches only count for distinctive items, such as a phrase with capitals or punctuation.
    """
    words = re.findall(r"\w+", item.casefold())
    if re.search(
        rf"(?:^|[{_SENTENCE_DELIMITERS}])\W{{0,9}}{r'\W+'.join(words)} ?(?:$|[{_SENTENCE_DELIMITERS}])",
        text.casefold(),
    ):
        return True
    normalized = " ".join(item.split())
    is_distinctive = (
        normalized != " ".join(words)
        if len(words) > 1
        else len(hash_terms(pa.array([item])).values) > 2
    )
    return is_distinctive and normalized in " ".join(text.split())


def _generate_passage_queries(
    phrases: HashedTokens, index: ImpactIndex, config: SearchConfig
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield the row index, start offset and term ids of each candidate passage.

    WAND terminates immediately if the upper bounds of a passage's terms sum to less than the threshold. That check is
    vectorized across all passages here, and passages that fail it are skipped.
    """
    stride = config.passage_phrases - config.overlap_phrases
    n_terms = len(index.terms)
    matches, term_ids = index.find(phrases.values.view(np.int64))
    rows, positions = phrases.locate(matches)
    passage_offsets = sizes_to_offsets(-(-phrases.sizes // stride))
    hits = (passage_offsets[rows] + positions // stride) * n_terms + term_ids
    in_overlap = (positions >= stride) & (positions % stride < config.overlap_phrases)
    passages, term_ids = np.divmod(
        np.unique(np.concatenate([hits, hits[in_overlap] - n_terms])), n_terms
    )
    for passage in np.flatnonzero(
        np.bincount(passages, index.term_maxima[term_ids]) >= config.min_score
    ):
        row = np.searchsorted(passage_offsets, passage, "right") - 1
        start, end = np.searchsorted(passages, [passage, passage + 1])
        yield row, (passage - passage_offsets[row]) * stride, term_ids[
            start:end
        ].tolist()


def _verify_overlap(
    phrase_mask: np.ndarray,
    width: int,
    question_words: int,
    is_quoted: bool,
    config: SearchConfig,
) -> dict | None:
    """Return overlap metrics from an item's matched-phrase mask, or ``None`` if the match is not a leak."""
    word_mask = np.convolve(phrase_mask, np.ones(width)) > 0
    run_bounds = np.flatnonzero(np.diff(phrase_mask, prepend=False, append=False))
    longest_run = int((run_bounds[1::2] - run_bounds[::2]).max()) + width - 1
    masks = {
        "question_overlap": word_mask[:question_words],
        "answer_overlap": word_mask[question_words:],
    }
    meets_threshold = (
        mask.sum() >= max(config.min_words, config.min_overlap * len(mask))
        for mask in (word_mask, *masks.values())
    )
    if not (is_quoted or any(meets_threshold) or longest_run >= config.min_run):
        return None
    overlaps = {
        name: float(mask.mean()) if len(mask) else None for name, mask in masks.items()
    }
    return {**overlaps, "longest_run": longest_run}
