"""Skew-tolerant ranking, lookup join and running total operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from coverline.functions.sql import aggregate, with_columns, quote, struct
from coverline.workspace import stored

BROADCAST_BYTES = 32 * 2**20
# A key with at most this many rows does not cause a straggler task.
HOT_ROWS = 100_000

_ROW_OVERHEAD_BYTES = 64
_KEY_BUCKETS = 4096


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given SQL sort order, with the row number in ``rank_col``.

    Spark applies a limit on ``row_number`` in every map task, so no key sends more than ``limit`` rows
    per task into the shuffle. Unlike ``max_by`` over a struct, this also allows column pruning.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {_format_column_list(key)} ORDER BY {', '.join(order)})"
    return with_columns(df, {rank_col: rank_expr}).filter(
        f"{quote(rank_col)} <= {limit}"
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep one row per key: the one with the greatest ``precedence`` values, compared in column order."""
    return top_n_per_key(
        df, key, [f"{quote(name)} DESC" for name in precedence], 1, "_rank"
    ).drop("_rank")


def split_hot_keys(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split into rows that are safe to shuffle by key and hot-key rows, if any, that must be reduced first.

    Rows are counted per hash bucket of the key, which reads only the key columns and shuffles very little. The second
    DataFrame contains the oversized buckets, so all rows of a key end up in the same DataFrame.
    """
    bucket_expr = f"pmod(xxhash64({_format_column_list(key)}), {_KEY_BUCKETS})"
    bucket_sizes = dict(
        df.selectExpr(f"{bucket_expr} AS bucket").groupBy("bucket").count().collect()
    )
    skew_threshold = HOT_ROWS + 2 * sum(bucket_sizes.values()) // _KEY_BUCKETS
    hot_buckets = ", ".join(
        str(bucket_id)
        for bucket_id, size in sorted(bucket_sizes.items())
        if size > skew_threshold
    )
    return (
        (
            df.filter(f"{bucket_expr} NOT IN ({hot_buckets})"),
            df.filter(f"{bucket_expr} IN ({hot_buckets})"),
        )
        if hot_buckets
        else (df, df.limit(0))
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, in a way that lets Spark split a hot key.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle and nothing
    downstream relies on its partitioning. Packing the join key into one struct ensures both, and keeps
    later steps from inheriting a partitioning by league. The join is null-safe. Spark's size check decides
    whether to broadcast the lookup table.
    """
    join_key = (
        struct({f"part_{i}": quote(name) for i, name in enumerate(on)}) + " AS _key"
    )
    keyed_lookup_df = lookup_df.selectExpr(
        join_key, *(quote(name) for name in lookup_df.columns if name not in on)
    )
    return (
        rows.selectExpr("*", join_key).join(keyed_lookup_df, "_key", how).drop("_key")
    )


def fits_broadcast(keys_df: DataFrame) -> bool:
    """Check whether a DataFrame of join keys is small enough to broadcast.

    Adaptive execution would also detect this, but only after shuffling the large side.
    """
    estimated_bytes = keys_df.selectExpr(
        f"sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    ).first()[0]
    return (estimated_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the keys are small enough; otherwise joining them requires a shuffle."""
    return keys_df.hint("broadcast") if fits_broadcast(keys_df) else keys_df


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Add per-group or global aggregates to each row without shuffling a whole group into one task."""
    if by:
        return lookup_join(df, aggregate(df, by, aggregates), by)
    summary = df.selectExpr(struct(aggregates)).scalar()
    return df.withColumn("_summary", summary).selectExpr(
        "* EXCEPT (_summary)", "_summary.*"
    )


def with_prefix_sum(
    df: DataFrame, by: Sequence[str], bucket_col: str, order: Sequence[str], weight: str
) -> DataFrame:
    """Add ``preceding``, the exclusive prefix sum of ``weight`` within the group, and ``total``, the group's sum.

    ``bucket_col`` must partition each group into consecutive ranges of ``order``. Rows are sorted within
    each bucket, and only the bucket totals are accumulated across the whole group.
    """
    bucket_totals_df = aggregate(df, [*by, bucket_col], {"_weight": f"sum({weight})"})
    partition_clause = f"PARTITION BY {_format_column_list(by)}" if by else ""
    offsets_df = bucket_totals_df.selectExpr(
        *map(quote, (*by, bucket_col)),
        f"sum(_weight) OVER ({partition_clause} ORDER BY {quote(bucket_col)}) - _weight AS _offset",
        f"sum(_weight) OVER ({partition_clause}) AS total",
    )
    window = f"PARTITION BY {_format_column_list((*by, bucket_col))} ORDER BY {_format_column_list(order)} ROWS UNBOUNDED PRECEDING"
    prefix_sum_expr = f"_offset + sum({weight}) OVER ({window}) - {weight}"
    return with_columns(
        df.join(offsets_df, [*by, bucket_col]), {"preceding": prefix_sum_expr}
    ).drop("_offset")


def with_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number by the ``order`` columns. Each range partition is sorted by its own task."""
    # Range boundaries are sampled, so persist the result to keep them stable between counting and numbering.
    partitioned_df = stored(
        df.repartitionByRange(*order).selectExpr("*", "spark_partition_id() AS _range")
    )
    numbered_df = with_prefix_sum(partitioned_df, [], "_range", order, "1L")
    return numbered_df.selectExpr(
        *map(quote, df.columns), f"preceding + 1 AS {quote(name)}"
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(map(quote, columns))
