"""An exact Jaccard self-join on word shingles, implemented as a T-occurrence search over inverted lists.

No step introduces false negatives:

1. Two similar sets share many of their smallest hashes. Counting only those prunes most documents.
2. The remaining candidates are reduced to one node per set of shared shingles, sorted by ascending frequency.
3. Two linked nodes share one of their rarest shingles. A node is assigned to the bucket (``cell``) of each of those,
   keyed by the smallest set id in the shingle's posting list, so a duplicate group's many shingles map to few cells.
4. The cells are searched with DivideSkip, in tiles of bounded size (see ``linking``).

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from coverline.functions.sql import aggregate, with_columns
from coverline.llm.linking import find_all_links, find_spanning_links
from coverline.llm.tables import (
    filter_groups,
    map_batches,
    pack_rows,
    to_valid_utf8,
    unpack_rows,
)
from coverline.llm.words import (
    HashedTokens,
    to_list_array,
    sizes_to_offsets,
    hash_words,
)
from coverline.operators.relational import (
    deduplicate_by_key,
    broadcast_if_small,
    lookup_join,
    get_shuffle_partitions,
    with_group_aggregates,
)
from coverline.workspace import stored

BLOCK_SHINGLES = 100_000

_SKETCH_MARGIN_PERCENT = 10
# Rows are keyed by id and text hash. Wrapping the join key in a struct makes the join null-safe.
_KEYS = ("bigint(doc_id) AS doc_id", f"xxhash64({to_valid_utf8()}) AS text_hash")
_IDENTITY = "struct(doc_id, text_hash)"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words after ASCII lowercasing; a shorter
    text is one shingle. Two documents are linked if their Jaccard similarity is at least ``percent`` percent.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts direct neighbours.
    ``block_shingles`` limits task size and does not affect the result. Disabling ``count_links`` omits ``n_links``; the
    groups are the same, but large, sparsely connected ones are much cheaper to compute.

    Texts are not truncated. A text that is null or has no words matches nothing. Every row is a document, even if its
    id is duplicated or null; ``component_id`` is null only if all ids in the group are null. Other columns are ignored,
    and empty input produces empty output.
    """
    groups = _assign_duplicate_groups(
        docs, shingle_words, percent, block_shingles, count_links
    )
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` group, preserving all columns.

    Null ids sort last, and ties are broken by text hash. Rows without words are always kept.
    """
    groups = _assign_duplicate_groups(
        docs, shingle_words, percent, BLOCK_SHINGLES, count_links=False
    ).filter("n_links > 0")
    is_canonical = "doc_id <=> leader.doc_id AND text_hash = leader.text_hash"
    key_stats = aggregate(
        groups,
        ["doc_id", "text_hash"],
        {"stays": f"bool_or({is_canonical})", "n_rows": "count(*)"},
    )
    duplicate_keys = stored(
        key_stats.filter("NOT stays OR n_rows > 1").selectExpr(
            f"{_IDENTITY} AS identity", "stays"
        )
    )
    rows = with_columns(pack_rows(docs, *_KEYS), {"identity": _IDENTITY})
    unique_docs = unpack_rows(
        rows.join(
            broadcast_if_small(duplicate_keys.select("identity")),
            "identity",
            "left_anti",
        )
    )
    if duplicate_keys.filter("stays").isEmpty():
        return unique_docs
    tied_rows = with_columns(
        rows.join(duplicate_keys.filter("stays"), "identity", "left_semi"),
        {"tie": "string(_row)"},
    )
    return unique_docs.unionByName(
        unpack_rows(deduplicate_by_key(tied_rows, ["identity"], ["tie"]))
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    block_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles``, ``n_links`` and ``leader``.

    ``leader`` holds the id and text hash of the group's canonical document.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs at least one word, and the similarity must be 1 to 100 percent"
        )
    texts = with_columns(
        docs.selectExpr(*_KEYS, f"{to_valid_utf8()} AS text"),
        {"row_hash": "xxhash64(doc_id, text_hash)"},
    )
    sketches = stored(
        _build_shingle_sets(
            texts, shingle_words, 100 - percent + _SKETCH_MARGIN_PERCENT
        )
    )
    sort_key = "named_struct('nameless', doc_id IS NULL, 'doc_id', doc_id, 'text_hash', text_hash)"
    exact_groups = aggregate(
        sketches.filter("n_shingles > 0"),
        ["digest"],
        {"first": f"min({sort_key})", "copies": "count(*)"},
    )
    exact_groups = stored(
        with_columns(exact_groups, {"set_id": "monotonically_increasing_id()"})
    )

    candidates = texts.join(
        broadcast_if_small(stored(_find_candidates(sketches, percent))),
        "row_hash",
        "left_semi",
    )
    shingle_sets = _build_shingle_sets(
        candidates.select("text"), shingle_words, 100
    ).dropDuplicates(["digest"])
    shared_shingles = stored(
        _find_shared_shingles(
            stored(shingle_sets.join(exact_groups.drop("first"), "digest")), percent
        )
    )
    linked_sets = _link_similar_sets(
        shared_shingles, percent, block_shingles, count_links
    )
    linked_sets = stored(
        linked_sets.join(exact_groups.select("set_id", "first"), "set_id")
    )
    components = with_group_aggregates(
        linked_sets, ["root"], {"leader": "min(first)"}
    ).select("set_id", "leader", "n_links")
    return lookup_join(
        sketches, exact_groups.join(components, "set_id", "left"), ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        f"coalesce(leader, first, {sort_key}) AS leader",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
    )


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, prefix_percent: int
) -> DataFrame:
    """Replace each text with its shingle set's size, digest and smallest ``prefix_percent`` percent of hashes."""
    key_columns = texts.drop("text").columns

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = _pad_short_texts(
                hash_words(pc.ascii_lower(batch["text"])), shingle_words
            ).windows(shingle_words)
            shingle_sets = [
                _sorted_unique(hashes)
                for hashes in np.split(
                    shingles.values.view(np.int64), shingles.bounds[1:-1]
                )
            ]
            prefixes = [
                hashes[: len(hashes) * prefix_percent // 100 + 1]
                for hashes in shingle_sets
            ]
            columns = {
                **{name: batch[name] for name in key_columns},
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "shingles": to_list_array(
                    np.concatenate(prefixes),
                    sizes_to_offsets([len(prefix) for prefix in prefixes]),
                ),
            }
            yield pa.record_batch(columns)

    key_schema = "".join(f"{name} bigint, " for name in key_columns)
    return map_batches(
        texts,
        shingle_batches,
        f"{key_schema}n_shingles bigint, digest binary, shingles array<bigint>",
    )


def _pad_short_texts(words: HashedTokens, min_length: int) -> HashedTokens:
    """Zero-pad texts that have at least one word but too few to form a shingle."""
    pad_sizes = np.where(words.sizes > 0, np.maximum(min_length - words.sizes, 0), 0)
    return HashedTokens(
        np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0),
        sizes_to_offsets(words.sizes + pad_sizes),
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _find_candidates(sketches: DataFrame, percent: int) -> DataFrame:
    """Return the ``row_hash`` of each document that may have a near-duplicate.

    A match lacks at most ``100 - percent`` percent of a set, so the sketch margin is covered by the pair's smallest
    common hashes. This holds for both sets, and a match is at least ``percent`` percent of the set's size.
    """
    postings = sketches.selectExpr("row_hash", "explode(shingles) AS shingle")
    overlap_counts = aggregate(
        filter_groups(postings, "shingle", "count(*) > 1"),
        ["row_hash"],
        {"n_shared": "count(*)"},
    )
    has_min_overlap = (
        f"100 * 100 * n_shared >= {_SKETCH_MARGIN_PERCENT * percent} * n_shingles"
    )
    return (
        sketches.join(overlap_counts, "row_hash")
        .filter(has_min_overlap)
        .select("row_hash")
    )


def _find_shared_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """For each set with enough overlap, return its shared shingles by ascending frequency and the cells of the rarest.

    A set's ``home`` is the median cell of its shared shingles, which equals the majority cell if there is one.
    """
    postings = shingle_sets.selectExpr("set_id", "explode(shingles) AS shingle")
    shingle_stats = aggregate(
        postings, ["shingle"], {"n_sets": "count(*)", "cell": "min(set_id)"}
    ).filter("n_sets > 1")
    entries = postings.join(stored(shingle_stats), "shingle").repartition(
        get_shuffle_partitions(shingle_sets), "set_id"
    )
    entries_by_set = aggregate(
        entries, ["set_id"], {"entries": "collect_list(struct(n_sets, shingle, cell))"}
    )
    sets_with_sizes = entries_by_set.join(
        shingle_sets.select("set_id", "n_shingles", "copies"), "set_id"
    )
    candidates = with_columns(
        sets_with_sizes,
        {"slack": f"size(entries) - ({percent} * n_shingles + 99) DIV 100"},
    ).filter("slack >= 0")
    return with_columns(candidates, {"entries": "sort_array(entries)"}).selectExpr(
        "set_id",
        "n_shingles",
        "copies",
        "entries.shingle AS shingles",
        "slice(entries.cell, 1, int(slack) + 1) AS cells",
        "sort_array(entries.cell)[int(size(entries) / 2)] AS home",
        "xxhash64(entries.shingle) AS shared_hash",
        "xxhash64(n_shingles, entries.shingle) AS sized_hash",
    )


def _link_similar_sets(
    shingle_sets: DataFrame, percent: int, block_shingles: int, count_links: bool
) -> DataFrame:
    """Return each linked set's component ``root`` and ``n_links``, the number of documents in its neighbouring sets.

    Equal-sized sets that differ only in unshared shingles, such as form letters with serial numbers, are equally
    similar to every other set. They are searched as one node, and are linked to each other if they overlap enough.
    """
    node_keys = ["shared_hash", "sized_hash"]
    first_aggs = {
        name: f"first({name})" for name in ("n_shingles", "shingles", "cells", "home")
    }
    nodes = aggregate(
        shingle_sets,
        node_keys,
        {"node": "min(set_id)", "weight": "sum(copies)", **first_aggs},
    )
    nodes = stored(
        with_columns(
            nodes,
            {
                "mutual": f"100 * size(shingles) >= {percent} * (2 * n_shingles - size(shingles))"
            },
        )
    )

    components = (find_all_links if count_links else find_spanning_links)(
        nodes, percent, block_shingles
    )
    node_results = nodes.select(*node_keys, "node", "weight", "mutual").join(
        components, "node", "left"
    )
    n_links_expr = "coalesce(n_links, 0) + IF(mutual, weight - copies, 0) AS n_links"
    set_results = lookup_join(
        shingle_sets.select(*node_keys, "set_id", "copies"), node_results, node_keys
    )
    return set_results.selectExpr(
        "set_id", "coalesce(root, node) AS root", n_links_expr
    ).filter("n_links > 0")
