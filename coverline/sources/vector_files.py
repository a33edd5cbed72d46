"""Read and write backtests stored as single-column files, where line number is the only join key for a game's values."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from coverline.functions import betting, numbers
from coverline.functions.sql import aggregate, with_columns, literal
from coverline.operators.relational import deduplicate_by_key, get_shuffle_partitions
from coverline.sources.exports import sort_for_export
from coverline.sources.folders import Folder
from coverline.sources.text_files import partition_by_line_range
from coverline.workspace import materialize

INPUT_VECTORS = ("home_score", "away_score", "market_line", "model_line")
GRADED_VECTORS = ("pick", "cover", "hit")

# The partition value that Spark reads back as null.
_NULL_RUN_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def grade_vector_lines(files: DataFrame) -> DataFrame:
    """Pivot the latest version of each run's four input vectors into one row per run and line number, and grade it."""
    input_files = files.filter(files["vector_name"].isin(*INPUT_VECTORS))
    latest_files = materialize(
        deduplicate_by_key(input_files, ["run_id", "vector_name"], ["file_id"])
    )
    # Matching lines of a run's vectors are co-partitioned, so the pivot needs no additional shuffle.
    lines = partition_by_line_range(
        latest_files, "run_id", get_shuffle_partitions(files)
    )
    parsed_lines = with_columns(
        lines,
        {"line_no": "int(line_no)", "value": numbers.decimal_number("trim(line)")},
    )
    pivot_aggs = {
        name: f"max(IF(vector_name = {literal(name)}, value, NULL))"
        for name in INPUT_VECTORS
    }
    pick = betting.pick("model_line", "market_line")
    cover = betting.cover("home_score", "away_score", "market_line")
    grade_exprs = {"pick": pick, "cover": cover, "hit": betting.hit(pick, cover)}
    return with_columns(
        aggregate(parsed_lines, ["run_id", "stretch", "line_no"], pivot_aggs).drop(
            "stretch"
        ),
        grade_exprs,
    )


def write_graded_vectors(lines: DataFrame, output_dir: str) -> None:
    """Write each run's picks, covers and hits as single-column text in line order, with ``nan`` for nulls.

    Each vector goes to ``run_id=<run>/vector=<name>``. Large vectors span several part files, ordered by file name.
    Spark's writer would move these directories sequentially on the driver, so it is used only where Arrow cannot write.
    """
    target = Folder(lines.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(output_dir)
    try:
        FileSystem.from_uri(target.uri())
    except (pa.ArrowException, OSError):
        _write_with_spark(lines, output_dir)
    else:
        _write_in_tasks(lines, target.uri())
        target.publish_text("_SUCCESS", "")


def _write_in_tasks(lines: DataFrame, uri: str) -> None:
    """Write part files with Arrow. Each is named by partition ID and hidden until complete, so retries are idempotent."""

    def slice_by_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in itertools.pairwise(
                [0, *pc.run_end_encode(batch["run"]).run_ends.to_pylist()]
            ):
                yield batch[start:end]

    def write_run(
        fs: FileSystem, path: str, run_batches: Iterable[pa.RecordBatch]
    ) -> None:
        vector_dirs = [f"{path}/vector={name}" for name in GRADED_VECTORS]
        temp_name = f".{uuid.uuid4().hex}.draft"
        for vector_dir in vector_dirs:
            fs.create_dir(vector_dir)
        with ExitStack() as stack:
            streams = [
                stack.enter_context(fs.open_output_stream(f"{vector_dir}/{temp_name}"))
                for vector_dir in vector_dirs
            ]
            for batch in run_batches:
                for name, stream in zip(GRADED_VECTORS, streams):
                    text = pc.binary_join(
                        pa.ListArray.from_arrays(
                            [0, len(batch)], batch[name].cast(pa.string())
                        ),
                        "",
                    )
                    stream.write(text[0].as_buffer())
        for vector_dir in vector_dirs:
            fs.move(
                f"{vector_dir}/{temp_name}",
                f"{vector_dir}/part-{TaskContext.get().partitionId():05d}.txt",
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for run_id, run_batches in itertools.groupby(
            slice_by_run(batches), lambda batch: batch["run"][0].as_py()
        ):
            write_run(fs, f"{root.rstrip('/')}/run_id={run_id}", run_batches)
        yield from ()

    sorted_lines = sort_for_export(
        lines.select("run_id", "line_no", *GRADED_VECTORS), ["run_id", "line_no"]
    )
    text_exprs = (
        f"concat(nvl(string({name}), 'nan'), chr(10)) AS {name}"
        for name in GRADED_VECTORS
    )
    sorted_lines.selectExpr(
        f"nvl(string(run_id), '{_NULL_RUN_PARTITION}') AS run", *text_exprs
    ).mapInArrow(write_partition, "nothing int").collect()


def _write_with_spark(lines: DataFrame, output_dir: str) -> None:
    # Materialize first: if Spark can infer that ``run_id`` is constant, its writer drops ``line_no`` from the sort below.
    grades = materialize(lines.select("run_id", "line_no", *GRADED_VECTORS))
    unpivoted_grades = grades.unpivot(
        ["run_id", "line_no"], list(GRADED_VECTORS), "vector", "grade"
    )
    sorted_grades = sort_for_export(unpivoted_grades, ["run_id", "vector", "line_no"])
    output_lines = sorted_grades.selectExpr(
        "run_id", "vector", "nvl(string(grade), 'nan')"
    )
    output_lines.write.partitionBy("run_id", "vector").text(output_dir)
