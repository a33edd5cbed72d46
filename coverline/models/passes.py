"""Single-pass aggregation of a numeric table: tasks summarize row blocks with NumPy, then tree-reduce the results."""

from __future__ import annotations

import functools
import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

import coverline
from coverline.functions.sql import quote

# Pickle task functions by value, so the executors need NumPy and PyArrow but not this library.
cloudpickle.register_pickle_by_value(coverline)

FAN_IN = 64
# Maximum number of partial sums collected to the driver by a pass that runs hundreds of times.
MAX_COLLECTED_PARTIALS = 8

_SUMMARY_SCHEMA = "summary binary"
_BLOCK_ROWS = 2_000
_SMALLEST_SHARD, _LARGEST_SHARD = 400, 1_000_000
_SMALL_SHARD_COUNT = 12


def add(left: tuple, right: tuple) -> tuple:
    """Add two tuples of numbers or arrays element-wise."""
    return tuple(a + b for a, b in zip(left, right))


def select_as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns in the given order and cast them to double, as block aggregation requires."""
    return df.selectExpr(
        *(f"double({quote(name)}) AS {quote(name)}" for name in columns)
    )


def aggregate_blocks(
    df: DataFrame, summarize: Callable[[np.ndarray], Any], merge: Callable = add
) -> Any:
    """Summarize each block of rows as a matrix and merge the results. Return ``None`` for an empty table."""
    return _merge_partition_summaries(df, lambda blocks: map(summarize, blocks), merge)


def aggregate_in_single_task(
    df: DataFrame, summarize: Callable[[np.ndarray], Any]
) -> Any:
    """Summarize the table as one matrix in a single task. The table must be non-empty and of bounded size."""
    return _merge_partition_summaries(
        df.coalesce(1), lambda blocks: [summarize(np.concatenate(list(blocks)))], add
    )


@contextmanager
def cached_blocks(df: DataFrame, block_rows: int) -> Iterator[RDD]:
    """Cache the rows as an RDD of float32 matrices, for learners that make hundreds of short passes.

    Using an RDD avoids query planning and data conversion, which would otherwise dominate the cost of each pass.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_rows):
            yield pa.record_batch({"summary": [pickle.dumps(block.astype(np.float32))]})

    blocks = df.mapInArrow(serialize_blocks, _SUMMARY_SCHEMA).rdd.map(
        lambda row: pickle.loads(row.summary)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def sum_over_partitions(
    blocks: RDD, summarize: Callable[[np.ndarray], tuple]
) -> tuple | None:
    """Sum the summaries of all :func:`cached_blocks`. Return ``None`` if there are no blocks.

    Partial sums are added in partition order, so floating-point rounding does not depend on task completion order.
    """

    def sum_partials(
        partition_id: int, parts: Iterable[tuple]
    ) -> list[tuple[int, tuple]]:
        total = _merge_partials(parts, add)
        return [] if total is None else [(partition_id, total)]

    def summarize_partition(
        partition_id: int, partition_blocks: Iterator[np.ndarray]
    ) -> list[tuple[int, tuple]]:
        # Workers run garbage collection after every task. Excluding imported modules halves a short task's runtime.
        if not gc.get_freeze_count():
            gc.freeze()
        return sum_partials(partition_id, map(summarize, partition_blocks))

    def merge(
        partition_id: int, partials: Iterator[tuple[int, tuple]]
    ) -> list[tuple[int, tuple]]:
        return sum_partials(partition_id, (total for _, total in sorted(partials)))

    sums = blocks.mapPartitionsWithIndex(summarize_partition)
    while (num_partitions := sums.getNumPartitions()) > min(
        MAX_COLLECTED_PARTIALS, FAN_IN
    ):
        sums = sums.partitionBy(
            math.ceil(num_partitions / FAN_IN), lambda i: i // FAN_IN
        ).mapPartitionsWithIndex(merge)
    return _merge_partials((total for _, total in sums.collect()), add)


def repartition_deterministically(
    df: DataFrame, key: str, rows: int, limit_shards: bool = False
) -> DataFrame:
    """Repartition about ``rows`` rows into bounded-size shards, based only on the row count and the keys.

    Learners that draw random numbers per row are reproducible only with the same partitioning and row order, so neither
    depends on the cluster. Shard count and size grow together until the maximum size is reached. Set ``limit_shards``
    for learners with high per-task overhead: the count is then capped at 12 until the shards reach the maximum size.
    """
    exponent = math.isqrt(max(1, rows // _SMALLEST_SHARD)).bit_length() - 1
    num_shards = max(
        min(2**exponent, _SMALL_SHARD_COUNT) if limit_shards else 2**exponent,
        math.ceil(rows / _LARGEST_SHARD),
    )
    shuffled = df.repartition(num_shards, key).selectExpr(
        "*", f"xxhash64({quote(key)}) AS _order"
    )
    return shuffled.sortWithinPartitions("_order", key).drop("_order")


def _merge_partition_summaries(
    df: DataFrame,
    summarize: Callable[[Iterator[np.ndarray]], Iterable],
    merge: Callable,
) -> Any:
    def merge_and_serialize(parts: Iterable) -> Iterator[pa.RecordBatch]:
        total = _merge_partials(parts, merge)
        if total is not None:
            yield pa.record_batch({"summary": [pickle.dumps(total)]})

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(summarize(_iter_blocks(batches)))

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            pickle.loads(pickled.as_py())
            for batch in batches
            for pickled in batch["summary"]
        )

    partials, num_partitions = (
        df.mapInArrow(summarize_partition, _SUMMARY_SCHEMA),
        df.rdd.getNumPartitions(),
    )
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partials = partials.repartition(num_partitions).mapInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    return _merge_partials(
        (pickle.loads(row.summary) for row in partials.collect()), merge
    )


def _merge_partials(parts: Iterable, merge: Callable) -> Any:
    parts = iter(parts)
    return functools.reduce(merge, parts, next(parts, None))


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], rows: int = _BLOCK_ROWS
) -> Iterator[np.ndarray]:
    """Yield the rows as matrices small enough for intermediate results to fit in the CPU cache."""
    for batch in batches:
        matrix = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        for start in range(0, len(matrix), rows):
            yield matrix[start : start + rows]
