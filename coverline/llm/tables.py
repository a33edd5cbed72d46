"""Corpus table readers and DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

import coverline
from coverline.functions.sql import quote
from coverline.operators.relational import repartition_if_small
from coverline.sources.tables import get_table_path
from coverline.workspace import stored

# Pickle task functions by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(coverline)

BATCH_BYTES = 2 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory without transforming it."""
    return spark.read.parquet(get_table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use every core."""
    return repartition_if_small(read(spark, data_dir, "documents"), "doc_id")


def to_valid_utf8(column: str = "text") -> str:
    """Build SQL that converts null to an empty string and invalid UTF-8 bytes to replacement characters."""
    return f"make_valid_utf8(coalesce(string({quote(column)}), ''))"


def fingerprint(text: str) -> str:
    """Build SQL for a 128-bit text fingerprint (truncated SHA-256)."""
    return f"unhex(left(sha2({text}, 256), 32))"


def with_struct_fields(df: DataFrame, struct_expr: str) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    A generator avoids recomputation, because the optimizer inlines a plain projection into every filter that uses it.
    """
    return df.selectExpr("*", f"inline(array({struct_expr}))")


def pack_rows(df: DataFrame, *exprs: str) -> DataFrame:
    """Select ``exprs`` along with the full input row, nested in a ``_row`` struct to avoid column name collisions."""
    return df.selectExpr("struct(*) AS _row", *exprs)


def unpack_rows(
    df: DataFrame, extra_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Restore the rows nested by :func:`pack_rows`. ``extra_cols`` replace columns of the same name or are appended."""
    columns = {
        name.lower(): f"_row.{quote(name)} AS {quote(name)}"
        for name in df.schema["_row"].dataType.names
    }
    columns |= {
        name.lower(): f"{expression} AS {quote(name)}"
        for name, expression in (extra_cols or {}).items()
    }
    return df.selectExpr(*columns.values())


def filter_groups(df: DataFrame, key: str, condition: str) -> DataFrame:
    """Keep the rows whose ``key`` group satisfies an aggregate condition.

    Uses map-side aggregation, followed by a semi join that Spark can split on skewed keys.
    """
    matching_keys = (
        df.groupBy(key).agg(expr(condition).alias("_met")).filter("_met").select(key)
    )
    return df.join(stored(matching_keys), key, "left_semi")


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a single-column Arrow UDF that applies ``func`` to batches of a few megabytes."""

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    _limit_arrow_batch_size(spark)
    return arrow_udf(apply, return_type)


def make_block_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int,
) -> Callable[..., Column]:
    """Like :func:`make_batch_udf`, but buffer about ``block_bytes`` for functions that benefit from larger inputs."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer, buffered_bytes = [], 0
        for values in batches:
            buffer.append(values)
            buffered_bytes += values.nbytes
            if buffered_bytes >= block_bytes:
                yield func(pa.concat_arrays(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield func(pa.concat_arrays(buffer))

    _limit_arrow_batch_size(spark)
    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, using batches of a few megabytes."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless already set, since workers need tens of bytes of memory per byte of text."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
