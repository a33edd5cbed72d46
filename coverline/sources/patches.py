"""Merge-on-read updates: small patches are stored alongside a table and applied on read to avoid rewriting it.

A patch holds the full set of replacement rows for each key it changes. Deleted keys are marked with a tombstone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coverline.operators.relational import fits_broadcast

_PATCH_METADATA_SCHEMA = "_patch int, _deleted boolean"


def build_patch(
    upserts_df: DataFrame, deleted_keys_df: DataFrame | None, patch_number: int
) -> DataFrame:
    """Build a numbered patch of upserts and tombstones. If a key appears in both inputs, its upserts are kept."""
    patch_df = upserts_df.selectExpr(
        "*", f"{patch_number} AS _patch", "false AS _deleted"
    )
    if deleted_keys_df is None:
        return patch_df
    return patch_df.unionByName(
        deleted_keys_df.selectExpr(
            "*", f"{patch_number} AS _patch", "true AS _deleted"
        ),
        True,
    )


def get_patch_schema(table_schema: StructType) -> StructType:
    """Return the table schema with the patch metadata columns appended."""
    return StructType([*table_schema, *StructType.fromDDL(_PATCH_METADATA_SCHEMA)])


def newest(patches_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Merge patches, keeping the rows from the latest patch for each key."""
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY _patch DESC) AS _age"
    return patches_df.selectExpr("*", rank_expr).filter("_age = 1").drop("_age")


def apply_patches(
    base_df: DataFrame,
    patches_df: DataFrame,
    key_columns: Sequence[str],
    is_large: bool = False,
) -> DataFrame:
    """Apply patches to the base table. Keys must not be null.

    Large patches would make Spark shuffle the whole table, so ``is_large`` broadcasts their distinct keys if they fit.
    If they do not, the table is treated as the oldest patch, so each task holds one sort and no extra join sorts.
    """
    keys_df = patches_df.select(*key_columns)
    if is_large:
        if not fits_broadcast(keys_df.distinct()):
            return _get_upserts(
                build_patch(base_df, None, -1).unionByName(patches_df), key_columns
            ).select(*base_df.columns)
        keys_df = keys_df.distinct().hint("broadcast")
    unchanged_df = base_df.join(keys_df, list(key_columns), "left_anti").select(
        *base_df.columns
    )
    return unchanged_df.union(
        _get_upserts(patches_df, key_columns).select(*base_df.columns)
    )


def _get_upserts(patches_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return newest(patches_df, key_columns).filter("NOT _deleted")
