"""Parse raw CSV game exports from a crawler, handling arbitrary column order, repeated headers and malformed lines.

Files are read from a table with one row per file, or from a folder. In a folder, a file name may encode metadata as
``league<league_id>_file<file_id>_at<export time in epoch microseconds>.csv``. Any other file is assigned the default
league, is identified by a hash of its path and uses its modification time as the export time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StringType

from coverline.functions import delimited, numbers
from coverline.functions.sql import aggregate, with_columns, literal, struct
from coverline.operators.games import nullify_unplayed_stats, validate_records
from coverline.operators.relational import deduplicate_by_key, lookup_join
from coverline.schema import GAME_FIELDS, GAME_RECORD_SCHEMA, RESULT_FIELDS
from coverline.sources.text_files import TextFiles, write_files
from coverline.workspace import materialize

GAME_KEY = ("league_id", "game_date", "home_team", "away_team")
LINE_PRECEDENCE = ("played", "exported_at", "file_id", "line_no")
GAME_COLUMNS = (
    *GAME_KEY,
    "season",
    *LINE_PRECEDENCE,
    "vegasline",
    "overunder",
    *RESULT_FIELDS,
)

_FILE_NAME_PATTERN = literal(r"/league(-?[0-9]+)_file(-?[0-9]+)_at(-?[0-9]+)\.csv\z")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_VALUE_PARSERS = {
    IntegerType(): numbers.whole_number,
    DoubleType(): numbers.decimal_number,
    StringType(): lambda expr: f"nullif({expr}, '')",
}


def identified(files: TextFiles, default_league_id: int = 0) -> TextFiles:
    """Add the game files table's metadata columns to files read from a folder, using the path as ``file_name``."""
    league_id, file_id, exported_micros = (
        f"try_cast(regexp_extract(file_path, {_FILE_NAME_PATTERN}, {group}) AS BIGINT)"
        for group in (1, 2, 3)
    )
    return files.described(
        file_id=f"coalesce({file_id}, xxhash64(file_path))",
        league_id=f"coalesce({league_id}, {literal(default_league_id)})",
        file_name="file_path",
        exported_at=f"timestampadd(MICROSECOND, coalesce({exported_micros}, unix_micros(modified_at)), {_EPOCH})",
    )


def unpack_game_files(files_df: DataFrame, folder: str) -> None:
    """Write a table of exports to a folder, encoding the league ID, file ID and export time in each file name."""
    exported_micros = (
        f"bigint(CAST(exported_at - {_EPOCH} AS DECIMAL(19, 6)) * 1000000)"
    )
    file_name_expr = f"concat('league', league_id, '_file', file_id, '_at', {exported_micros}, '.csv')"
    write_files(with_columns(files_df, {"file_name": file_name_expr}), folder)


def validate_lines(files: TextFiles) -> DataFrame:
    """Parse each line into typed fields and classify its ``kind`` as empty, header, rejected or valid.

    Columns are matched by the names in the file's first line. ``reject`` holds a rejected line's reason and raw text.
    """
    with_header = files.described(names=delimited.parse_csv_fields("header"))
    lines_df = with_header.described(
        positions=delimited.find_column_indices("names", GAME_FIELDS),
        width="array_size(names)",
    ).lines()
    lines_df = with_columns(lines_df, {"fields": delimited.parse_csv_fields("line")})
    value_exprs = {
        field.name: _VALUE_PARSERS[field.dataType](
            f"trim(get(fields, positions[{index}]))"
        )
        for index, field in enumerate(GAME_RECORD_SCHEMA)
    }
    reason_expr = """CASE
        WHEN fields IS NULL THEN 'unclosed_quote'
        WHEN NOT size(fields) <=> width THEN 'field_count'
        ELSE reject_reason END"""
    kind_expr = """CASE
        WHEN line = '' THEN 'empty'
        WHEN line = header THEN 'header'
        WHEN reject_reason IS NOT NULL THEN 'rejected'
        ELSE 'valid' END"""
    validated_df = with_columns(
        validate_records(with_columns(lines_df, value_exprs)),
        {"reject_reason": reason_expr},
    )
    reject_expr = struct(
        {"file_name": "file_name", "reason": "reject_reason", "line": "line"}
    )
    classified_df = nullify_unplayed_stats(
        with_columns(validated_df, {"kind": kind_expr})
    )
    return classified_df.selectExpr(
        *GAME_COLUMNS, "kind", f"IF(kind = 'rejected', {reject_expr}, NULL) AS reject"
    )


def get_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that contain a valid game record."""
    return lines_df.filter("kind = 'valid'").selectExpr(*GAME_COLUMNS)


def rejected_lines(
    lines_df: DataFrame, file_names_df: DataFrame | None = None
) -> DataFrame:
    """Return the rejected lines for quarantine, with their file, line number, reason and raw text.

    ``file_names_df`` maps each ``file_id`` to its original ``file_name``, which is not subject to file system limits.
    """
    rejected_df = lines_df.filter("kind = 'rejected'").selectExpr(
        "league_id", "file_id", "line_no", "reject.*"
    )
    if file_names_df is None:
        return rejected_df
    joined_df = lookup_join(
        rejected_df,
        file_names_df.selectExpr("file_id", "file_name AS own_name"),
        ["file_id"],
        "left",
    )
    return with_columns(joined_df, {"file_name": "coalesce(own_name, file_name)"}).drop(
        "own_name"
    )


def audit_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Count each file's lines by outcome: empty, header, rejected, superseded or retained (played or unplayed)."""
    lines_df = materialize(lines_df.selectExpr(*GAME_KEY, *LINE_PRECEDENCE, "kind"))
    deduplicated_df = deduplicate_by_key(
        lines_df.filter("kind = 'valid'"), GAME_KEY, LINE_PRECEDENCE
    )
    events_df = (
        files_df.selectExpr("file_id", "league_id", "'file' AS kind")
        .unionByName(lines_df.selectExpr("file_id", "league_id", "kind"))
        .unionByName(
            deduplicated_df.selectExpr(
                "file_id", "league_id", "IF(played, 'played', 'unplayed') AS kind"
            )
        )
    )
    kinds = ("empty", "header", "rejected", "valid", "played", "unplayed")
    counts_df = aggregate(
        events_df,
        ["file_id", "league_id"],
        {kind: f"count_if(kind = '{kind}')" for kind in kinds},
    )
    return counts_df.selectExpr(
        "file_id",
        "league_id",
        "empty + header + rejected + valid AS total_lines",
        "empty AS empty_lines",
        "header AS header_lines",
        "rejected AS rejected_lines",
        "valid - played - unplayed AS superseded_lines",
        "played AS played_lines",
        "unplayed AS unplayed_lines",
    )
