"""Read Parquet tables from a data directory and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from coverline.schema import TABLE_SCHEMAS
from coverline.sources.folders import Folder

_TYPE_FAMILIES = (IntegralType, FractionalType, (TimestampType, TimestampNTZType))


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def get_table_path(data_dir: str, table: str) -> str:
    """Where a data folder keeps a table, as a single file or as a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists in the data directory."""
    return Folder(spark, get_table_path(data_dir, table)).exists()


def get_table_fingerprint(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a fingerprint that changes whenever the table's files change."""
    return Folder(spark, get_table_path(data_dir, table)).fingerprint()


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(get_table_path(data_dir, table)), TABLE_SCHEMAS[table]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in ``schema``. Input types may differ only in numeric width or time zone."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _is_same_type_family(actual_types[field.name], field.dataType):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    if list(actual_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    return df.selectExpr(
        *(f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema)
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, such as fitted weights. NaN is converted to null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), schema)


def _is_same_type_family(actual: DataType, expected: DataType) -> bool:
    return actual == expected or any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in _TYPE_FAMILIES
    )
