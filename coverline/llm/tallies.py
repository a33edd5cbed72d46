"""Aggregate per-task counts over a dense range of integer keys without shuffling one row per key and task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverline.llm.tables import map_batches
from coverline.llm.words import to_binary_array, sizes_to_offsets

PACKED_COUNTS_SCHEMA = "block int, gaps binary, counts binary"

_KEYS_PER_TASK = 2**21


@dataclass(frozen=True)
class PartitionedCounter:
    """A counter for keys below ``n_keys``, in blocks of ``size``. Each task sends one row per block to its reducer."""

    n_keys: int
    size: int

    @classmethod
    def of(cls, n_keys: int, n_tasks: int) -> PartitionedCounter:
        """Create a counter with one block per task, or more if the blocks would be too large to fit in memory."""
        return cls(n_keys, min(-(-n_keys // n_tasks), _KEYS_PER_TASK))

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
        """Build the ``PACKED_COUNTS_SCHEMA`` columns for ascending keys, which are delta-encoded to compress well."""
        blocks, local_keys = np.divmod(keys.astype(np.int64), self.size)
        unique_blocks, sizes = np.unique(blocks, return_counts=True)
        deltas = np.diff(local_keys, prepend=0)
        offsets = sizes_to_offsets(sizes)
        deltas[offsets[:-1]] = local_keys[offsets[:-1]]
        packed = (
            to_binary_array(values.astype(np.uint32), offsets)
            for values in (deltas, counts)
        )
        return dict(
            zip(
                ("block", "gaps", "counts"),
                (pa.array(unique_blocks, pa.int32()), *packed),
            )
        )

    def totals(self, packed: DataFrame, min_count: int) -> DataFrame:
        """Return each ``key`` with its total count ``n``, keeping only totals of at least ``min_count``."""

        def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block_totals = defaultdict(lambda: np.zeros(self.size, np.int64))
            for batch in batches:
                for block, deltas, counts in zip(
                    *(column.to_pylist() for column in batch.columns)
                ):
                    block_totals[block][
                        np.frombuffer(deltas, np.uint32).cumsum()
                    ] += np.frombuffer(counts, np.uint32)
            for block, counts in block_totals.items():
                local_keys = np.flatnonzero(counts >= min_count)
                yield pa.record_batch(
                    {"key": block * self.size + local_keys, "n": counts[local_keys]}
                )

        partitioned = packed.select("block", "gaps", "counts").repartitionById(
            -(-self.n_keys // self.size), "block"
        )
        return map_batches(partitioned, sum_counts, "key bigint, n bigint")
