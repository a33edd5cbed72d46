"""Streaming file sources and a runner that applies their micro-batches to a table store exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from coverline.schema import TABLE_SCHEMAS
from coverline.sources.folders import Folder
from coverline.sources.store import TableStore
from coverline.sources.tables import (
    conform_to_schema,
    read_table,
    create_small_table,
    get_table_path,
)

MAX_FILES = 256
MAX_BYTES = 2**30

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def create_stream_reader(
    spark: SparkSession, max_files: int | None, max_bytes: int = MAX_BYTES
) -> DataStreamReader:
    """Create a reader limited to ``max_files`` per batch, or ``max_bytes`` if unset, that accepts files of any age."""
    # By default Spark launches one task per file in a batch just to look up its size. Preserve any explicit setting.
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, str(4 * spark.sparkContext.defaultParallelism)
        )
    rate_limit = (
        {"maxBytesPerTrigger": max_bytes}
        if max_files is None
        else {"maxFilesPerTrigger": max_files}
    )
    # By default Spark ignores files modified more than a week before the latest file it has seen.
    return spark.readStream.options(maxFileAge="36500d", **rate_limit)


def get_files_per_batch(num_files: int, num_batches: int, max_files: int | None) -> int:
    """Return the batch size that spreads ``num_files`` over ``num_batches``, capped at ``max_files``."""
    files_per_batch = max(1, math.ceil(num_files / num_batches))
    return files_per_batch if max_files is None else min(max_files, files_per_batch)


def read_table_stream(
    store: TableStore,
    data_dir: str,
    table: str,
    num_batches: int,
    max_files: int,
    follow: bool,
) -> DataFrame:
    """Read a declared table as a stream with at most ``max_files`` files per micro-batch.

    A directory is read in place, and files added later are picked up. Without ``follow``, even a small backlog is
    spread over ``num_batches`` batches. Spark cannot stream a single file, so a single-file table is first split
    into staging files, which are kept in the store.
    """
    spark = store.spark
    source_path = get_table_path(data_dir, table)
    schema = TABLE_SCHEMAS[table]
    if not Folder(spark, source_path).is_folder():
        source_path = _stage_batch_files(store, data_dir, table, num_batches)
    input_files = spark.read.schema(schema).parquet(source_path).inputFiles()
    if input_files:
        conform_to_schema(spark.read.parquet(unquote(input_files[0])), schema)
    files_per_batch = (
        max_files
        if follow
        else get_files_per_batch(len(input_files), num_batches, max_files)
    )
    return (
        create_stream_reader(spark, files_per_batch).schema(schema).parquet(source_path)
    )


def run_batches(
    name: str,
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], None],
    follow: bool,
) -> None:
    """Process and commit each micro-batch until the stream has caught up, or indefinitely with ``follow``.

    The batch ID is recorded in the commit. If Spark replays a batch after a restart, it is skipped if it was
    already committed and reprocessed otherwise.
    """
    last_batch_ids = store.notes.setdefault("last_batch", {})

    def process_and_commit(batch: DataFrame, batch_id: int) -> None:
        if batch_id > last_batch_ids.get(name, -1):
            process_batch(batch)
            last_batch_ids[name] = batch_id
            store.commit()
            store.discard_superseded()

    writer = stream.writeStream.foreachBatch(process_and_commit).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if name not in last_batch_ids:
        # No data has arrived yet. Process an empty batch so that the tables exist for downstream readers.
        process_batch(create_small_table(store.spark, [], stream.schema))
        store.commit()


def _stage_batch_files(
    store: TableStore, data_dir: str, table: str, num_batches: int
) -> str:
    staging_table = f"{table}_deliveries"
    path = get_table_path(data_dir, table)
    fingerprint = Folder(store.spark, path).fingerprint()
    if store.notes.setdefault(staging_table, fingerprint) != fingerprint:
        raise ValueError(
            f"{path} has changed since it was streamed; keep a table that grows as a folder of files"
        )
    if not store.has(staging_table):
        df = read_table(store.spark, data_dir, table)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(store.new_location(staging_table))
        store.commit()
    return store.location(staging_table)
