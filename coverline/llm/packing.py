"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

Only documents longer than the context window are split, into full windows and a remainder. Spark counts the pieces by
length, and best-fit decreasing turns that histogram into a packing plan of bounded size for the whole corpus. Each
piece is then matched to a placement step by its length and its rank among pieces of that length.

Token ids are packed as little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coverline.functions.sql import aggregate, with_columns, let, struct
from coverline.llm.best_fit import PlacementStep, best_fit_decreasing
from coverline.llm.tables import pack_rows, unpack_rows
from coverline.llm.token_ids import ID_BYTES, pack_ids, with_token_ids
from coverline.operators.relational import (
    broadcast_if_small,
    get_shuffle_partitions,
    with_prefix_sum,
)
from coverline.sources.tables import create_small_table
from coverline.workspace import stored

WINDOW = 4096
END_ID = 2


def pack_documents(
    docs: DataFrame,
    window: int = WINDOW,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences without truncation.

    Each sequence has ``sequence_id``, ``n_tokens``, ``pieces`` and ``ids`` padded to ``window`` tokens. ``pieces``
    records document boundaries for attention masking. Edge cases are handled as in :func:`split_into_pieces`.
    """
    assigned_pieces = assign_to_sequences(
        split_into_pieces(with_token_ids(docs, tokenizer), window, end_id), window
    )
    sequence_aggs = {
        "n_tokens": "sum(length)",
        "parts": "sort_array(collect_list((offset, length, doc_id, start, ids)))",
    }
    concatenated_ids = "aggregate(parts.ids, X'', (so_far, ids) -> so_far || ids)"
    return aggregate(assigned_pieces, ["sequence_id"], sequence_aggs).selectExpr(
        "sequence_id",
        "n_tokens",
        "transform(parts, part -> (part.offset, part.length, part.doc_id, part.start)) AS pieces",
        f"rpad({concatenated_ids}, {ID_BYTES * window}, {_packed_id_literal(pad_id)}) AS ids",
    )


def split_into_pieces(
    tokenized: DataFrame, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Append ``end_id`` to each document's ``ids`` and split them into full windows and a remainder.

    Each piece has ``doc_id``, its ``start`` in the document, ``length``, ``ids`` and the document's ``doc_tokens``. A
    null or empty text produces only ``end_id``. Every row is a document, even if its id is null or duplicated. Other
    columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")

    def build_pieces_expr(ids: str) -> str:
        n_tokens = f"(octet_length({ids}) DIV {ID_BYTES})"
        piece_fields = {
            "start": "first",
            "length": f"least({window}, {n_tokens} - first)",
            "ids": f"substring({ids}, int(1 + {ID_BYTES} * first), {ID_BYTES * window})",
            "doc_tokens": n_tokens,
        }
        return f"transform(sequence(0L, {n_tokens} - 1, {window}), first -> {struct(piece_fields)})"

    return tokenized.selectExpr(
        "doc_id",
        f"inline({let(f"nvl(ids, X'') || {_packed_id_literal(end_id)}", build_pieces_expr)})",
    )


def assign_to_sequences(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, both contiguous from 0. Each ``length`` must be 1 to ``window``.

    Pieces of equal length are ranked by row hash, in parallel across hash ranges. This makes the result independent of
    partitioning and avoids skew from common lengths. Identical rows get consecutive ranks.
    """
    rows = stored(pack_rows(pieces, "bigint(length) AS length", "xxhash64(*) AS draw"))
    lengths = rows.selectExpr(
        f"IF(length BETWEEN 1 AND {window}, length, NULL) AS length"
    )
    histogram = dict(lengths.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length of 1 to {window}"
        )
    schema = ", ".join(f"{name} bigint" for name in PlacementStep._fields)
    plan = broadcast_if_small(
        create_small_table(
            pieces.sparkSession, best_fit_decreasing(histogram, window), schema
        )
    )

    bucketed = with_columns(
        rows,
        {"part": f"shiftright(draw, {64 - get_shuffle_partitions(rows).bit_length()})"},
    )
    ranked = with_prefix_sum(bucketed, ["length"], "part", ["draw"], "1L")
    candidate_placements = with_columns(
        ranked.join(plan, "length"), {"turn": "preceding - first_rank"}
    )
    placement_columns = {
        "sequence_id": "first_window + turn DIV each",
        "offset": "filled + turn % each * length",
    }
    return unpack_rows(
        candidate_placements.filter("turn >= 0 AND turn < n_pieces"), placement_columns
    )


def _packed_id_literal(token_id: int) -> str:
    return f"X'{pack_ids([token_id]).hex()}'"
