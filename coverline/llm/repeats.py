"""Remove long duplicate passages by compacting a de Bruijn graph of the corpus.

A window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, and a text is a walk.

1. Identical windows share an *anchor* (minimizer), the smallest hash among their half-windows. Only runs of windows
   whose anchor occurs more than once are added to the graph, and identical passages are deduplicated into one *walk*.
2. A node is a *junction* unless all its visits have the same incoming edge and the same outgoing edge.
3. Joining the junctions back to the walks splits them into maximal nonbranching *paths*. All occurrences of an edge lie
   on the same path, so compaction takes one join regardless of path length.
4. Each path's words are recovered from its offsets. A path is a duplicate only if their cryptographic digest occurs
   more than once, so 64-bit hash collisions in the earlier steps cannot cause false removals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coverline.functions.sql import aggregate, with_columns
from coverline.llm.tables import fingerprint, filter_groups, map_batches, to_valid_utf8
from coverline.llm.words import (
    to_list_array,
    sizes_to_offsets,
    combine,
    hash_words,
    concat_ranges,
    split_words,
)
from coverline.operators.relational import lookup_join
from coverline.workspace import stored

# The join key includes a text hash so that rows with null or duplicate ids still match their own spans.
_ROW_KEY = ["doc_id", "text_hash"]
_ROW_KEY_SCHEMA = "doc_id bigint, text_hash int"


def remove_repeats(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` and the ``removed`` word ranges for each row.

    A word is removed if it is in a window of ``window_words`` words that also occurs elsewhere, in the same text or
    another. Windows are matched on the original input, and all occurrences are removed, so no tie-break is needed.
    Words are split on ASCII whitespace and rejoined with single spaces. Ranges are zero-based and exclude ``end``.

    Texts are not truncated, and null text is treated as empty. Every row counts as an occurrence, including duplicate
    rows and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    if window_words < 2:
        raise ValueError("a window needs at least two words")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{to_valid_utf8()} AS text")
    texts = with_columns(texts, {"text_hash": "hash(text)"})

    candidate_runs = filter_groups(
        stored(_find_anchor_runs(texts, window_words)), "anchor", "sum(visits) > 1"
    )
    candidate_spans = aggregate(
        candidate_runs, _ROW_KEY, {"spans": "collect_set(struct(start, end))"}
    )
    passages = _extract_passages(lookup_join(texts, candidate_spans, _ROW_KEY))
    passages = stored(with_columns(passages, {"digest": fingerprint("text")}))
    walks = aggregate(
        passages, ["digest"], {"copies": "count(*)", "text": "first(text)"}
    )
    walks = stored(with_columns(walks, {"walk": "monotonically_increasing_id()"}))

    junctions = filter_groups(
        _extract_node_visits(walks, window_words), "node", "min(turn) != max(turn)"
    )
    split_points = aggregate(junctions, ["walk"], {"cuts": "collect_list(place)"})
    paths = stored(
        _split_into_paths(walks.join(split_points, "walk", "left"), window_words)
    )
    duplicate_paths = filter_groups(paths, "path", "sum(copies) > 1")

    repeats = aggregate(
        duplicate_paths, ["walk"], {"spans": "collect_list(struct(start, end))"}
    )
    passage_spans = lookup_join(
        passages.drop("text"),
        repeats.join(walks.select("walk", "digest"), "walk"),
        ["digest"],
    )
    shifted_spans = "transform(spans, span -> named_struct('start', origin + span.start, 'end', origin + span.end))"
    doc_spans = aggregate(
        passage_spans, _ROW_KEY, {"spans": f"flatten(collect_set({shifted_spans}))"}
    )
    return _remove_spans(lookup_join(texts, stored(doc_spans), _ROW_KEY, "left"))


def _find_anchor_runs(texts: DataFrame, window_words: int) -> DataFrame:
    """Return one row per run of windows sharing an anchor, with its word range and the anchor's count in that range."""
    half_window = window_words // 2
    halves_per_window = window_words - half_window + 1

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = hash_words(batch["text"]).windows(half_window)
            anchors = halves.windows(halves_per_window, np.minimum)
            is_boundary = np.ones(len(anchors.values) + 1, bool)
            is_boundary[1:-1] = anchors.values[1:] != anchors.values[:-1]
            is_boundary[anchors.bounds] = True
            run_offsets = np.flatnonzero(is_boundary)
            anchor = anchors.values[run_offsets[:-1]]
            n_windows = np.diff(run_offsets)
            row, start = anchors.locate(run_offsets[:-1])
            n_halves = n_windows + halves_per_window - 1
            is_anchor = halves.values[
                concat_ranges(halves.bounds[row] + start, n_halves)
            ] == np.repeat(anchor, n_halves)
            columns = {
                "anchor": anchor.view(np.int64),
                "visits": np.diff(
                    sizes_to_offsets(is_anchor)[sizes_to_offsets(n_halves)]
                ).astype(np.int32),
                "start": start.astype(np.int32),
                "end": (start + n_windows + window_words - 1).astype(np.int32),
            }
            yield pa.record_batch(
                {name: batch[name].take(row) for name in _ROW_KEY} | columns
            )

    return map_batches(
        texts,
        find_runs,
        f"{_ROW_KEY_SCHEMA}, anchor bigint, visits int, start int, end int",
    )


def _extract_passages(texts: DataFrame) -> DataFrame:
    """Extract the text of each merged range in ``spans``, with its word offset in the document as ``origin``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"])
            row, start, size = _merge_overlapping_spans(batch["spans"], words)
            passage_words = words.flatten().take(
                concat_ranges(words.offsets.to_numpy()[row] + start, size)
            )
            text = pc.binary_join(
                to_list_array(passage_words, sizes_to_offsets(size)), " "
            )
            columns = {"origin": start.astype(np.int32), "text": text}
            yield pa.record_batch(
                {name: batch[name].take(row) for name in _ROW_KEY} | columns
            )

    return map_batches(texts, extract, f"{_ROW_KEY_SCHEMA}, origin int, text string")


def _extract_node_visits(walks: DataFrame, window_words: int) -> DataFrame:
    """Return one row per node visit in each walk. ``turn`` is a hash of the previous and next words, if any."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch["text"])
            nodes = words.windows(window_words - 1)
            row, position = nodes.locate(np.arange(len(nodes.values)))
            padded = np.insert(words.values, words.bounds, 0)
            prev_idx = words.bounds[row] + row + position
            columns = {
                "walk": batch["walk"].take(row),
                "place": position.astype(np.int32),
                "node": nodes.values.view(np.int64),
                "turn": combine(padded[prev_idx], padded[prev_idx + window_words]).view(
                    np.int64
                ),
            }
            yield pa.record_batch(columns)

    return map_batches(
        walks.select("walk", "text"),
        extract,
        "walk bigint, place int, node bigint, turn bigint",
    )


def _split_into_paths(walks: DataFrame, window_words: int) -> DataFrame:
    """Split each walk at its ``cuts`` and return the word range and text digest of each resulting path."""

    def split_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends, digests = [], [], []
            for text, split_points in zip(
                batch["text"].cast(pa.binary()).to_pylist(), batch["cuts"].to_pylist()
            ):
                spaces = np.concatenate(
                    [
                        [-1],
                        np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")),
                        [len(text)],
                    ]
                )
                boundaries = np.array(
                    sorted({0, *(split_points or ()), len(spaces) - window_words}),
                    np.int32,
                )
                starts.append(boundaries[:-1])
                ends.append(boundaries[1:] + window_words - 1)
                byte_ranges = zip(
                    (spaces[starts[-1]] + 1).tolist(), spaces[ends[-1]].tolist()
                )
                digests += [
                    hashlib.blake2b(text[start:end], digest_size=16).digest()
                    for start, end in byte_ranges
                ]
            row = np.repeat(
                np.arange(len(batch)), [len(path_starts) for path_starts in starts]
            )
            columns = {
                "start": np.concatenate(starts),
                "end": np.concatenate(ends),
                "path": pa.array(digests),
            }
            yield pa.record_batch(
                {name: batch[name].take(row) for name in ("walk", "copies")} | columns
            )

    return map_batches(
        walks.drop("digest"),
        split_walks,
        "walk bigint, copies bigint, start int, end int, path binary",
    )


def _remove_spans(texts: DataFrame) -> DataFrame:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"])
            offsets = words.offsets.to_numpy().astype(np.int64)
            row, start, size = _merge_overlapping_spans(batch["spans"], words)
            keep_mask = np.ones(offsets[-1], bool)
            keep_mask[concat_ranges(offsets[row] + start, size)] = False
            kept_offsets = sizes_to_offsets(keep_mask)[offsets]
            removed = pa.StructArray.from_arrays(
                [start, start + size], ["start", "end"]
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - kept_offsets),
                "kept_text": pc.binary_join(
                    to_list_array(words.flatten().filter(keep_mask), kept_offsets), " "
                ),
                "removed": to_list_array(
                    removed, sizes_to_offsets(np.bincount(row, minlength=len(batch)))
                ),
            }
            yield pa.record_batch(columns)

    fields = "doc_id bigint, n_words bigint, n_removed bigint"
    return map_batches(
        texts,
        remove,
        f"{fields}, kept_text string, removed array<struct<start: bigint, end: bigint>>",
    )


def _merge_overlapping_spans(
    spans: pa.ListArray, words: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping spans within each text. Return the row index, start and size of each merged span, in order."""
    row = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    row_offset = words.offsets.to_numpy().astype(np.int64)[row]
    start, end = (
        spans.flatten().field(name).to_numpy() + row_offset for name in ("start", "end")
    )
    start, end = np.sort(start), np.sort(end)
    is_new_span = start >= np.append(0, end[:-1])
    return (
        row[is_new_span],
        (start - row_offset)[is_new_span],
        end[np.roll(is_new_span, -1)] - start[is_new_span],
    )
