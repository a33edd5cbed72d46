"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coverline.sources.folders import Folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = threading.Lock()
# For each session with a write in progress: the number of active writers and the original config value.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _new_folder(spark, tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary directory under the shared root. It is deleted when the application exits."""
    return _new_folder(spark, get_shared_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, for results reused by several downstream steps."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared directory, for large results that are read selectively.

    Unlike a checkpoint, the table is compressed and supports column pruning, as well as partition pruning on
    ``split_by``. Upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/table"
    with _enable_shuffle_cleanup(spark):
        # Without rebalancing, every task would write a small file for every partition value.
        (df.hint("rebalance", *split_by) if split_by else df).write.parquet(
            path, partitionBy=list(split_by)
        )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for repeated passes and unpersist it on exit. Lost blocks are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The config is session-wide, so the first thread sets it and the last restores it."""
    with _shuffle_cleanup_lock:
        num_writers, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        _shuffle_cleanup_state[spark] = num_writers + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            num_writers, original_value = _shuffle_cleanup_state.pop(spark)
            if num_writers > 1:
                _shuffle_cleanup_state[spark] = num_writers - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def _new_folder(spark: SparkSession, parent_dir: str) -> str:
    folder = Folder(spark, f"{parent_dir.rstrip('/')}/coverline-{uuid.uuid4().hex}")
    folder.create_until_exit()
    return folder.path
