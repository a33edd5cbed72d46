"""Stable sharding with weighted rendezvous hashing, using only DataFrame functions.

Each shard is scored by hashing the record key with the shard id, and the record goes to the highest-scoring shard. A
score is independent of the other shards. Adding a shard therefore only moves records into it, removing a shard only
reassigns its own records, and changing a weight only moves records to or from that shard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from coverline.functions.sql import array, with_columns, each, literal, quote, struct
from coverline.llm.tables import pack_rows, unpack_rows
from coverline.operators.relational import get_shuffle_partitions, with_prefix_sum

_RANGES_PER_TASK = 16


def equal_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shard ids 0 to ``n_shards`` - 1."""
    return dict.fromkeys(range(n_shards), 1.0)


def with_shard(
    df: DataFrame, key: str, weights: Mapping[int, float], output_col: str = "shard"
) -> DataFrame:
    """Assign each record to a shard. A shard's expected share of the keys is proportional to its weight.

    Assignment depends only on the key, cast to string, and ``weights``. Records with equal keys, including null, share
    a shard. Ties go to the higher shard id. An existing ``output_col`` is replaced; empty input produces empty output.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "sharding needs at least one shard, and positive, finite weights"
        )

    def score_shard(shard: str) -> str:
        hash_bits = (
            f"shiftrightunsigned(xxhash64(string({quote(key)}), {shard}.id), 12)"
        )
        return struct(
            {
                "score": f"ln(({hash_bits} + 0.5D) / {2**52}) / {shard}.weight",
                "id": f"{shard}.id",
            }
        )

    shards = array(
        struct({"id": literal(id_), "weight": literal(float(weight))})
        for id_, weight in weights.items()
    )
    return with_columns(df, {output_col: f"array_max({each(shards, score_shard)}).id"})


def with_slot(df: DataFrame, id_cols: Sequence[str], n_shards: int) -> DataFrame:
    """Add ``slot``, a consecutive zero-based row number within each ``shard``, in deterministic pseudorandom order.

    Rows are ordered by a hash of ``id_cols``, which may contain nulls. Each shard is split into hash ranges that are
    numbered in parallel, so no task holds a whole shard. Records with equal ``id_cols`` get adjacent slots. An existing
    ``slot`` column is replaced.
    """
    range_bits = max(
        1,
        math.ceil(math.log2(_RANGES_PER_TASK * get_shuffle_partitions(df) / n_shards)),
    )
    id_cols_sql = ", ".join(map(quote, id_cols))
    hashed = pack_rows(
        df, "shard", f"struct({id_cols_sql}) AS tie", f"xxhash64({id_cols_sql}) AS draw"
    )
    bucketed = with_columns(hashed, {"part": f"shiftright(draw, {64 - range_bits})"})
    return unpack_rows(
        with_prefix_sum(bucketed, ["shard"], "part", ["draw", "tie"], "1L"),
        {"slot": "preceding"},
    )


def write_shards(
    df: DataFrame, key: str, weights: Mapping[int, float], path: str
) -> None:
    """Write evenly sized Parquet files, partitioned by shard, to the new directory ``path``.

    All rows are written; see :func:`with_shard` for edge cases. Empty input produces a directory with no partitions.
    """
    with_shard(df, key, weights).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
