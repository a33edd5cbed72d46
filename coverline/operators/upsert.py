"""Incremental upserts whose cost scales with the incoming batch rather than the target table.

Tables are partitioned by season and clustered by key, so looking up a batch's keys skips most of the data. Changes are
written as patches, which are merged periodically and compacted into the table only once they reach half its size. Each
row is therefore rewritten a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coverline.operators.relational import (
    deduplicate_by_key,
    broadcast_if_small,
    fits_broadcast,
    split_hot_keys,
)
from coverline.sources.store import TableStore
from coverline.sources.tables import SchemaMismatchError
from coverline.workspace import materialize

MAX_PATCHES = 8

# Up to this many key values are pushed down to the Parquet reader as an IN list; more use a range predicate.
_MAX_IN_LIST_VALUES = 100


@dataclass(frozen=True)
class ChangeSet:
    """The changes made by an upsert, used to refresh derived tables incrementally.

    ``written`` holds the new rows with two location structs: ``place`` for the new row and ``displaced`` for the row it
    replaced, if any. ``seasons`` lists the seasons of both, and ``base`` is the table's fingerprint before the change.
    """

    written: DataFrame
    seasons: Sequence[int]
    base: str

    def places(self) -> DataFrame:
        """Return the locations that gained or lost a row, including duplicates."""
        return _affected_locations(self.written)


def upsert(
    store: TableStore,
    table: str,
    source_df: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
    location_cols: Sequence[str] = ("season",),
) -> ChangeSet:
    """Upsert the highest-precedence row per key, unless the stored row has equal or greater ``precedence`` values.

    The operation is therefore idempotent and independent of the order in which rows arrive.
    Matching reads only the key, precedence and location columns of the target table, and does not
    shuffle them when the batch is small.
    """
    deduplicated_df = deduplicate_by_key(source_df, key, precedence)
    base_fingerprint = store.fingerprint(table)
    precedence_expr, location_expr = (
        f"struct({', '.join(columns)})" for columns in (precedence, location_cols)
    )
    if not store.has(table):
        store.write_in_place(
            table,
            _deduplicate_and_cluster(source_df, key, precedence),
            split_by="season",
        )
        written_df = store.read(table).selectExpr(
            "*",
            f"{location_expr} AS place",
            f"IF(false, {location_expr}, NULL) AS displaced",
        )
        return ChangeSet(written_df, store.splits(table), base_fingerprint)

    target_df = store.read(table, make_coarse_key_filter(source_df.selectExpr(*key)))
    if set(target_df.columns) != set(source_df.columns):
        raise SchemaMismatchError(
            f"{store.root} holds a table {table} from another kind of source"
        )
    target_df = target_df.selectExpr(
        *key, f"{precedence_expr} AS _rival", f"{location_expr} AS displaced"
    )
    changes_df = deduplicated_df.join(target_df, list(key), "left").filter(
        f"_rival IS NULL OR {precedence_expr} > _rival"
    )
    written_df = materialize(
        changes_df.selectExpr(
            *source_df.columns, f"{location_expr} AS place", "displaced"
        )
    )
    seasons = collect_seasons(_affected_locations(written_df))
    if seasons:
        replace_rows(store, table, written_df.selectExpr(*source_df.columns), key)
    return ChangeSet(written_df, seasons, base_fingerprint)


def replace_rows(
    store: TableStore,
    table: str,
    source_df: DataFrame,
    key: Sequence[str],
    deleted: DataFrame | None = None,
) -> None:
    """Replace stored rows by key with ``source_df``, and delete the rows of any other keys in ``deleted``."""
    store.patch(table, source_df, key, deleted)
    patch_sizes = store.patch_sizes(table)
    if len(patch_sizes) < MAX_PATCHES:
        return
    if 2 * sum(patch_sizes) >= store.size(table):
        store.write(table, store.read(table), split_by="season", key=key)
        return
    merge_count = 2
    while merge_count < len(patch_sizes) and patch_sizes[-merge_count - 1] <= 2 * sum(
        patch_sizes[-merge_count:]
    ):
        merge_count += 1
    store.merge_patches(table, merge_count)


def make_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that filters a stored table to these keys, with predicate pushdown on the first key column."""
    predicate = _pushdown_predicate(keys_df)
    join_keys_df = broadcast_if_small(keys_df)
    return lambda df: df.filter(predicate).join(
        join_keys_df, keys_df.columns, "left_semi"
    )


def make_coarse_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Like :func:`make_key_filter`, for callers that tolerate extra rows. Large key sets use only predicate pushdown.

    Joining a large key set would re-sort it for the table and for its patches, and one task would hold all those sorts.
    """
    predicate = _pushdown_predicate(keys_df)
    if not fits_broadcast(keys_df):
        return lambda df: df.filter(predicate)
    return lambda df: df.filter(predicate).join(
        keys_df.hint("broadcast"), keys_df.columns, "left_semi"
    )


def filter_seasons(df: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Filter to the given seasons. On a stored table, the other season partitions are pruned."""
    return df.filter(df["season"].isin(list(seasons)))


def collect_seasons(df: DataFrame) -> list[int]:
    """Collect the distinct seasons to the driver. They are calendar years, so the list stays short."""
    return df.selectExpr("sort_array(collect_set(season))").first()[0]


def _pushdown_predicate(keys_df: DataFrame) -> Column:
    """Build a predicate on the first key column that covers all the keys and can be pushed down to Parquet."""
    leading_col = col(keys_df.columns[0])
    values = [
        value
        for (value,) in keys_df.select(leading_col)
        .distinct()
        .orderBy(leading_col)
        .take(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) <= _MAX_IN_LIST_VALUES:
        return leading_col.isin(values)
    return leading_col.between(values[0], keys_df.select(F.max(leading_col)).first()[0])


def _deduplicate_and_cluster(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the highest-precedence row per key and cluster the result for writing. Both steps share one shuffle."""
    regular_df, hot_df = split_hot_keys(df, key)
    partitioned_df = regular_df.union(
        deduplicate_by_key(hot_df, key, precedence)
    ).repartitionByRange(*key)
    return deduplicate_by_key(partitioned_df, key, precedence).sortWithinPartitions(
        "season", *key
    )


def _affected_locations(written_df: DataFrame) -> DataFrame:
    return written_df.selectExpr("inline(array(place, coalesce(displaced, place)))")
