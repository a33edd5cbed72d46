"""CSV exports that round-trip losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from coverline.operators.relational import get_shuffle_partitions
from coverline.schema import GAME_EXPORT_SCHEMA, LINE_EXPORT_SCHEMA

LINE_SORT_COLUMNS = ("game_date", "game_id")

# Use RFC 4180 quoting. By default, Spark escapes with backslashes and trims whitespace on write.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
# Spark zero-pads part file numbers to five digits, so any more files would not sort correctly by name.
_MAX_PART_FILES = 100_000


def sort_for_export(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Sort rows so that concatenating the output part files in name order gives a globally sorted file.

    Each task writes one range partition. A unique last sort column lets skewed leading values span multiple tasks.
    """
    partition_args = (
        [_MAX_PART_FILES] if get_shuffle_partitions(df) > _MAX_PART_FILES else []
    )
    return df.repartitionByRange(*partition_args, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def write_csv(
    df: DataFrame, path: str, header: bool, compression: str | None = None
) -> None:
    """Write CSV files to a new folder. Nulls and empty strings are both written as empty fields."""
    df.write.options(header=header, **_CSV_OPTIONS).csv(path, compression=compression)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool
) -> DataFrame:
    """Read the output of :func:`write_csv`, failing if a header or row does not match the schema."""
    # Only string columns can contain line breaks, and multiLine mode makes files unsplittable.
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    reader = spark.read.options(
        header=header,
        multiLine=has_strings,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    return reader.schema(schema).csv(path)


def write_games(games_df: DataFrame, path: str, header: bool = True) -> None:
    """Export games with their identifiers and 33 fields."""
    write_csv(games_df.selectExpr(*GAME_EXPORT_SCHEMA.names), path, header)


def read_games(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a games export."""
    return read_csv(spark, path, GAME_EXPORT_SCHEMA, header)


def write_lines(games_df: DataFrame, path: str) -> None:
    """Export game dates and home betting lines without a header, globally sorted by date and then ``game_id``."""
    sorted_df = sort_for_export(
        games_df.select("game_id", *LINE_EXPORT_SCHEMA.names), LINE_SORT_COLUMNS
    )
    write_csv(sorted_df.drop("game_id"), path, header=False)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export of game dates and home betting lines."""
    return read_csv(spark, path, LINE_EXPORT_SCHEMA, header=False)
