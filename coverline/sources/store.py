"""A job output store that commits tables, exports and metadata atomically.

Spark cannot overwrite a folder it is reading, and a job that fails during an overwrite loses the old data.
The store therefore never overwrites. Every write goes to a new folder, and a small commit manifest lists the
current folders::

    output/games/write=000002-9f3c51d0/season=2016/part-....parquet
    output/games/write=000003-07b2e6c4/part-....parquet                 (a patch)
    output/_commits/000003.json
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverline.functions.sql import quote
from coverline.sources import patches
from coverline.sources.folders import Folder
from coverline.sources.tables import create_small_table
from coverline.workspace import create_scratch_folder

_COMMITS_DIR = "_commits"
_SMALL_PATCH_BYTES = 2**20
_logger = logging.getLogger(__name__)


class TableStore:
    """A single-writer output store in which the writer can read its own uncommitted writes."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at its latest commit. Without ``root``, use a temporary folder deleted on application exit."""
        self.spark = spark
        self._root = Folder(spark, root or create_scratch_folder(spark))
        commit_files = [
            name for name in self._root.names(_COMMITS_DIR) if name.endswith(".json")
        ]
        self.version = max(
            (int(name.removesuffix(".json")) for name in commit_files), default=0
        )
        manifest = (
            json.loads(self._root.read_text(_get_commit_path(self.version)))
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._schemas: dict[str, dict] = manifest.get("schemas", {})
        self._patches: dict[str, dict] = manifest.get("patches", {})
        self._last_listed: dict[str, int] = {}

    @property
    def root(self) -> str:
        """The root path of the store."""
        return self._root.path

    def has(self, name: str) -> bool:
        """Return whether a table or export with this name has been written."""
        return name in self._folders

    def read(
        self, name: str, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current rows of a table. Filtering on the partition column enables partition pruning.

        ``key_filter`` filters rows by key before patches are applied.
        """
        schema = StructType.fromJson(self._schemas[name])
        base_df = key_filter(self._read_parquet(name, self._folders[name], schema))
        if name not in self._patches:
            return base_df
        patches_df = self._read_parquet(
            name, self._patches[name]["folders"], patches.get_patch_schema(schema)
        )
        is_large = sum(self.patch_sizes(name)) > _SMALL_PATCH_BYTES
        return patches.apply_patches(
            base_df, key_filter(patches_df), self._patches[name]["key"], is_large
        )

    def splits(self, name: str) -> list[int]:
        """Return the sorted partition values of a partitioned table."""
        return sorted(int(folder.rpartition("=")[2]) for folder in self._folders[name])

    def size(self, name: str) -> int:
        """Return the size of a table in bytes, excluding patches."""
        return sum(map(self._root.size, self._folders[name]))

    def patch_sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each of a table's patches, oldest first."""
        return [
            self._root.size(folder)
            for folder in self._patches.get(name, {}).get("folders", [])
        ]

    def fingerprint(self, name: str) -> str:
        """Return a hash that changes on every write to the table."""
        return hashlib.sha256(
            json.dumps([self._folders.get(name), self._patches.get(name)]).encode()
        ).hexdigest()

    def write(
        self,
        name: str,
        df: DataFrame,
        split_by: str | None = None,
        key: Sequence[str] = (),
    ) -> None:
        """Replace a table, optionally partitioned by the integer column ``split_by`` and range-clustered by ``key``."""
        if key:
            df = df.repartitionByRange(split_by, *key).sortWithinPartitions(
                split_by, *key
            )
        elif split_by:
            # Rebalance for even file sizes: small partitions are coalesced and large ones are split across tasks.
            df = df.hint("rebalance", split_by)
        self.write_in_place(name, df, split_by)

    def write_in_place(
        self, name: str, df: DataFrame, split_by: str | None = None
    ) -> None:
        """Replace a table with rows already balanced by a shuffle. Each task writes one file per partition value."""
        self._folders[name], self._schemas[name] = (
            self._write_parquet(name, df, split_by),
            df.schema.jsonValue(),
        )
        self._patches.pop(name, None)

    def patch(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` by key and remove the ``deleted`` keys without rewriting the rest of the table."""
        patch_state = self._patches.get(
            name, {"key": list(key), "made": 0, "folders": []}
        )
        new_folders = self._write_parquet(
            name,
            patches.build_patch(
                rows, deleted, patch_state["made"]
            ).sortWithinPartitions(*key),
        )
        self._patches[name] = patch_state | {
            "made": patch_state["made"] + 1,
            "folders": patch_state["folders"] + new_folders,
        }

    def merge_patches(self, name: str, count: int) -> None:
        """Compact the latest ``count`` patches of a table into one."""
        folders = self._patches[name]["folders"]
        schema = StructType.fromJson(self._schemas[name])
        patches_df = self._read_parquet(
            name, folders[-count:], patches.get_patch_schema(schema)
        )
        folders[-count:] = self._write_parquet(
            name, patches.newest(patches_df, self._patches[name]["key"])
        )

    def quarantine(
        self, name: str, rejected_df: DataFrame, append: bool = False
    ) -> None:
        """Replace or append to a quarantine table. Rejected rows are sparse, so rebalance to avoid small files."""
        existing_folders = self._folders.get(name, []) if append else []
        self._folders[name] = existing_folders + self._write_parquet(
            name, rejected_df.hint("rebalance")
        )
        self._schemas[name] = rejected_df.schema.jsonValue()

    def quarantine_new(
        self, name: str, rejected_df: DataFrame, key: Sequence[str]
    ) -> None:
        """Append the rejected rows whose keys are not already in the quarantine table."""
        new_rows_df = (
            rejected_df.join(self.read(name), list(key), "left_anti")
            if self.has(name)
            else rejected_df
        )
        self.quarantine(name, new_rows_df.select(*rejected_df.columns), append=True)

    def new_location(self, name: str) -> str:
        """Allocate a new path for an export or model, superseding any previous one with this name."""
        self._folders[name] = [self._new_folder(name)]
        return self.location(name)

    def location(self, name: str) -> str:
        """Return the current path of the named export or model."""
        (folder,) = self._folders[name]
        return f"{self.root}/{folder}"

    def report(self, **metrics: Any) -> None:
        """Log run metrics and record them in ``notes``."""
        self.notes.update(metrics)
        for name, value in metrics.items():
            _logger.info("%s: %s", name, value)

    def commit(self) -> None:
        """Atomically publish all writes and notes since the last commit."""
        manifest = {
            "notes": self.notes,
            "folders": self._folders,
            "schemas": self._schemas,
            "patches": self._patches,
        }
        self._root.publish_text(
            _get_commit_path(self.version + 1), json.dumps(manifest, indent=1)
        )
        self.version += 1
        referenced_folders = set().union(
            *self._folders.values(),
            *(patch_state["folders"] for patch_state in self._patches.values()),
        )
        self._last_listed.update(
            dict.fromkeys(referenced_folders & self._last_listed.keys(), self.version)
        )

    def discard_superseded(self, grace_commits: int = 10) -> None:
        """Delete table folders written by this instance and last referenced more than ``grace_commits`` commits ago."""
        for folder, version in list(self._last_listed.items()):
            if version < self.version - grace_commits:
                self._root.remove(folder)
                del self._last_listed[folder]

    def _read_parquet(
        self, name: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not folders:
            return create_small_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        ).selectExpr(*map(quote, schema.names))

    def _write_parquet(
        self, name: str, df: DataFrame, split_by: str | None = None
    ) -> list[str]:
        folder = self._new_folder(name)
        if split_by is None:
            df.write.parquet(f"{self.root}/{folder}")
            new_folders = [folder]
        else:
            df.write.partitionBy(split_by).parquet(f"{self.root}/{folder}")
            new_folders = [
                f"{folder}/{partition}"
                for partition in self._root.names(folder)
                if partition.startswith(f"{split_by}=")
            ]
        self._last_listed.update(dict.fromkeys(new_folders, self.version + 1))
        return new_folders

    def _new_folder(self, name: str) -> str:
        return f"{name}/write={self.version + 1:06d}-{uuid.uuid4().hex[:8]}"


def publish_table(
    df: DataFrame, name: str, output: str | None, **metrics: Any
) -> DataFrame:
    """Replace one table in an output store, commit it with the given metrics and return the stored table."""
    store = TableStore(df.sparkSession, output)
    store.write(name, df)
    store.report(**metrics)
    store.commit()
    return store.read(name)


def _get_commit_path(version: int) -> str:
    return f"{_COMMITS_DIR}/{version:06d}.json"
