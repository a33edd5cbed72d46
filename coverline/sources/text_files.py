"""Read text files as numbered lines with their file's header, and write tables of files to directories.

Two entry points produce the same lines. :func:`read_text_files` reads files of any size, splitting each across tasks;
streams call its two steps, :func:`read_text_lines` and :func:`from_splits`, separately. :func:`load_files_from_table`
handles tables that already hold each file's contents in a single value.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from coverline.functions import delimited
from coverline.functions.sql import aggregate, with_columns, literal
from coverline.operators.relational import broadcast_if_small
from coverline.sources.folders import Folder
from coverline.workspace import stored

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_LINES_PER_RUN = 256
_COMPRESSED_FILE_PATTERN = literal(r"\.(bz2|deflate|gz|lz4|snappy|zst)\z")

# Spark's reader strips the byte order mark (BOM) and does not report a missing trailing newline. Both are inferred from
# ``surplus``, the byte size of the LF-terminated lines minus the file size: 1 for a missing newline, -3 for a BOM.
_RAW_LINE_EXPR = f"""concat(
    IF(line_no = 1 AND surplus IN (-3, -2), '{BYTE_ORDER_MARK}', ''),
    IF(endswith(value, '\\r') AND NOT (line_no = n_lines AND surplus IN (1, -2)),
        left(value, length(value) - 1), value))"""


@dataclass(frozen=True)
class TextFiles:
    """One row per file, with its first line as ``header``, and a function that expands those rows into lines."""

    files: DataFrame
    expand: Callable[[DataFrame], DataFrame]

    def described(self, **columns: str) -> TextFiles:
        """Return a copy with additional columns, computed once per file."""
        return replace(self, files=with_columns(self.files, columns))

    def lines(self) -> DataFrame:
        """Return one row per ``line``, with a 1-based ``line_no`` and the file-level columns.

        Lines end with LF or CRLF. A trailing newline does not produce an extra line.
        """
        return self.expand(self.files)


def load_files_from_table(files: DataFrame) -> TextFiles:
    """Load text files from a table with ``file_id`` and ``file_text`` columns."""
    return TextFiles(
        with_columns(files, {"header": delimited.extract_first_line("file_text")}),
        numbered_lines,
    )


def read_text_files(spark: SparkSession, path: str) -> TextFiles:
    """Read a file or all files under a directory, with ``file_path`` and ``modified_at``. Empty files are skipped."""
    return from_splits(read_text_lines(spark.read, path))


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read unnumbered lines with their file and input split metadata. A file never spans two micro-batches."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_size AS file_size",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS split",
        "value",
    )


def from_splits(lines: DataFrame) -> TextFiles:
    """Build ``TextFiles`` from :func:`read_text_lines` output, which must retain its partitioning and row order.

    Each task numbers the lines of its own input splits. File-level line numbers are then derived from the line counts
    of the preceding splits, so the lines are never sorted and no task holds a whole file. The files are scanned once.
    """
    raw_lines = stored(with_columns(lines, {"serial": "monotonically_increasing_id()"}))
    split_aggs = {
        "first": "min(serial)",
        "n": "count(*)",
        "size": "sum(octet_length(value) + 1L)",
    }
    splits = stored(
        aggregate(
            raw_lines, ["file_path", "file_size", "modified_at", "split"], split_aggs
        ).selectExpr(
            "file_path",
            "modified_at",
            "split",
            "sum(n) OVER (PARTITION BY file_path ORDER BY split) - n + 1 - first AS to_line_no",
            "sum(n) OVER (PARTITION BY file_path) AS n_lines",
            f"IF(file_path RLIKE {_COMPRESSED_FILE_PATTERN}, 0, sum(size) OVER (PARTITION BY file_path) - file_size) AS surplus",
        )
    )
    first_splits = with_columns(
        splits.filter("split = 0"), {"serial": "1 - to_line_no", "line_no": "1"}
    )
    first_lines = (
        raw_lines.filter("split = 0")
        .select("serial", "value")
        .join(broadcast_if_small(first_splits), "serial")
    )

    def expand_to_lines(files: DataFrame) -> DataFrame:
        split_metadata = broadcast_if_small(
            splits.drop("modified_at").join(files, "file_path")
        )
        joined_lines = raw_lines.select("file_path", "split", "serial", "value").join(
            split_metadata, ["file_path", "split"]
        )
        numbered = with_columns(joined_lines, {"line_no": "serial + to_line_no"})
        return numbered.selectExpr(
            *files.columns, "line_no", f"{_RAW_LINE_EXPR} AS line"
        )

    return TextFiles(
        stored(
            first_lines.selectExpr(
                "file_path", "modified_at", f"{_RAW_LINE_EXPR} AS header"
            )
        ),
        expand_to_lines,
    )


def write_files(files: DataFrame, output_dir: str) -> None:
    """Write each row's ``file_text`` byte for byte to ``file_name`` in ``output_dir``, skipping existing files.

    Spark's text writer cannot set file names, so it would need a subdirectory per file and move them sequentially
    at job commit. Instead, each task writes to a hidden temporary file and renames it once complete, so a stream
    watching the directory never sees a partial file. File names must be unique.
    """
    target = Folder(files.sparkSession, output_dir)
    target.create()
    # Arrow uses the s3:// scheme instead of Hadoop's s3a://.
    uri = target.uri().replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            target_paths = [f"{path.rstrip('/')}/{name}" for name in batch["file_name"]]
            for file_info, text in zip(
                fs.get_file_info(target_paths), batch["file_text"]
            ):
                if not file_info.is_file:
                    temp_path = f"{path.rstrip('/')}/.{uuid.uuid4().hex}.draft"
                    with fs.open_output_stream(temp_path, compression=None) as stream:
                        stream.write(text.as_buffer())
                    fs.move(temp_path, file_info.path)
        yield from ()

    files.select("file_name", "file_text").mapInArrow(
        write_partition, "nothing int"
    ).count()


def numbered_lines(files: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per ``line``, with a 1-based ``line_no``.

    Splitting text into lines is cheap but parsing them is not, so the lines are repartitioned by line range across
    all tasks. This prevents one very large file from causing skew.
    """
    return partition_by_line_range(files, "file_id").drop("stretch")


def partition_by_line_range(
    files: DataFrame, key: str, min_partitions: int = 1
) -> DataFrame:
    """Explode files like :func:`numbered_lines`, partitioning by ``key`` and ``stretch``, the ``line_no`` range index."""
    explode_expr = f"posexplode({delimited.lines('file_text')}) AS (line_no, line)"
    exploded = files.selectExpr("* EXCEPT (file_text)", explode_expr)
    num_partitions = max(
        min_partitions,
        files.rdd.getNumPartitions(),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    numbered = with_columns(
        exploded,
        {"line_no": "line_no + 1L", "stretch": f"line_no DIV {_LINES_PER_RUN}"},
    )
    return numbered.repartition(num_partitions, key, "stretch")
