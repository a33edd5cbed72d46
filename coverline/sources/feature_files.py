"""Parse delimited files of numeric training examples, with one label column and a set of input columns.

Files are read from a table with one row per file, or from a folder. In a folder, a file name may encode metadata as
``file<file_id>_sep<separator in hexadecimal>.txt``. Any other file uses the default separator and is
identified by a hash of its path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coverline.functions import delimited, numbers
from coverline.functions.sql import with_columns, literal, struct
from coverline.sources.text_files import TextFiles, write_files

LABEL_FIELD = "class"
DEFAULT_INPUT_COLUMNS = tuple(f"x{number}" for number in range(1, 9))

_RESERVED_COLUMNS = ("file_id", "line_no", "label")
_FILE_NAME_PATTERN = literal(r"/file(-?[0-9]+)_sep([0-9A-F]*)\.txt\z")


def add_file_metadata(files: TextFiles, separator: str = ",") -> TextFiles:
    """Derive ``file_id`` and ``field_sep`` from file paths to match the columns of the feature files table."""
    file_id, hex_separator = (
        f"regexp_extract(file_path, {_FILE_NAME_PATTERN}, {group})" for group in (1, 2)
    )
    return files.described(
        file_id=f"coalesce(try_cast({file_id} AS BIGINT), xxhash64(file_path))",
        field_sep=f"IF({file_id} = '', {literal(separator)}, string(unhex({hex_separator})))",
    )


def unpack_feature_files(files_df: DataFrame, folder: str) -> None:
    """Write a table of feature files to a folder, encoding the file ID and separator in each file name."""
    write_files(
        with_columns(
            files_df,
            {"file_name": "concat('file', file_id, '_sep', hex(field_sep), '.txt')"},
        ),
        folder,
    )


def infer_input_columns(files: TextFiles, label: str = LABEL_FIELD) -> tuple[str, ...]:
    """Return the named non-label columns, in header order, of the first file by path that has the label column."""
    labelled_df = _add_header_names(files).files.filter(
        f"array_contains(names, {literal(label)})"
    )
    header_names = labelled_df.selectExpr("min_by(names, file_path)").first()[0] or ()
    input_columns = tuple(
        name for name in dict.fromkeys(header_names) if name not in ("", label)
    )
    if not input_columns:
        raise ValueError(
            f"no header has the column {label} and another one; is the separator right?"
        )
    return input_columns


def validate_examples(
    files: TextFiles,
    input_columns: Sequence[str] = DEFAULT_INPUT_COLUMNS,
    label: str = LABEL_FIELD,
) -> DataFrame:
    """Parse each non-empty line after the header into an ``example``, setting ``reject_reason`` if it is invalid.

    Only values in the label and input columns are validated.
    """
    if len({name.lower() for name in (*_RESERVED_COLUMNS, *input_columns)}) < len(
        _RESERVED_COLUMNS
    ) + len(input_columns):
        raise ValueError(
            f"inputs must differ in more than case from each other and from {', '.join(_RESERVED_COLUMNS)}"
        )
    with_positions = _add_header_names(files).described(
        positions=delimited.find_column_indices("names", (label, *input_columns)),
        width="size(names)",
    )
    lines_df = with_columns(
        with_positions.lines().filter("line_no > 1 AND line <> ''"),
        {"fields": "split(line, pattern)"},
    )
    value_exprs = {
        f"value_{index}": numbers.decimal_number(
            f"trim(get(fields, positions[{index}]))"
        )
        for index in range(1 + len(input_columns))
    }
    reason_expr = f"""CASE
        WHEN array_contains(positions, -1) THEN 'missing_column'
        WHEN size(fields) <> width THEN 'field_count'
        WHEN {" OR ".join(f"{name} IS NULL" for name in value_exprs)} THEN 'not_a_number' END"""
    example_expr = struct(dict(zip(("label", *input_columns), value_exprs)))
    return with_columns(
        with_columns(lines_df, value_exprs), {"reject_reason": reason_expr}
    ).selectExpr(
        "file_id",
        "line_no",
        f"{example_expr} AS example",
        "reject_reason",
        "IF(reject_reason IS NULL, NULL, line) AS line",
    )


def get_valid_examples(lines_df: DataFrame) -> DataFrame:
    """Return the valid examples as ``file_id``, ``line_no`` and ``label``, followed by the input columns."""
    return lines_df.filter("reject_reason IS NULL").select(
        "file_id", "line_no", "example.*"
    )


def get_rejected_examples(lines_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, for quarantine."""
    return lines_df.filter("reject_reason IS NOT NULL").selectExpr(
        "file_id", "line_no", "reject_reason AS reason", "line"
    )


def _add_header_names(files: TextFiles) -> TextFiles:
    with_pattern = files.described(pattern=delimited.separator_pattern("field_sep"))
    return with_pattern.described(
        names="transform(split(header, pattern), name -> trim(name))"
    )
